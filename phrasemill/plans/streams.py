"""Streaming jobs over the data folder's tables, run until the input is drained."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators import ranking as rk
from phrasemill.operators.serving import LIST_HEAD_STOP
from phrasemill.plans.keywords import listings, stop_words
from phrasemill.plans.serving import city_words_head
from phrasemill.sources.tables import table_path
from phrasemill.sources.workspace import materialize, run_folder
from phrasemill.streaming.ingest import stream_ingest
from phrasemill.streaming.keywords import stream_weighted_index
from phrasemill.streaming.lookups import stream_find_keywords


def streaming_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response pages ingested as a stream into the listing table, upserted per city line."""
    return stream_ingest(spark, table_path(data_dir, "response_pages"), run_folder(spark, "streaming_ingest"))


def streaming_weighted_city_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted city index kept current while listing rows stream in."""
    return stream_weighted_index(spark, table_path(data_dir, "event_listings"), stop_words(spark, data_dir),
                                 run_folder(spark, "streaming_weighted_index"))


def streaming_find_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-topics requests answered from a stream of the request log, each request once."""
    out = run_folder(spark, "streaming_find_keywords")
    head = city_words_head(listings(spark, data_dir), stop_words(spark, data_dir))
    stored_head = materialize(head, os.path.join(out, "city_words_head"))
    return stream_find_keywords(spark, table_path(data_dir, "lookup_requests"), stored_head, out)
