"""Jobs on current listings: what they are about, when, where, and what goes together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators import topics as tp
from phrasemill.operators.ingest import KEY_COLUMNS, page_listings
from phrasemill.operators.keywords import FIELD_WEIGHTS
from phrasemill.operators.page_store import PageStore
from phrasemill.operators.phrase_store import PhraseStore, weekly_texts
from phrasemill.operators.serving import utc_week
from phrasemill.plans.keywords import listings, stop_words
from phrasemill.plans.serving import city_keys, weighted_scores
from phrasemill.sources.pages import decode_pages
from phrasemill.sources.schemas import LISTING_COLUMNS
from phrasemill.sources.tables import read_table, table_path
from phrasemill.sources.versions import VersionedFolder, content_label, lasting_folder


def _page_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> PageStore:
    """The store of received pages, with the folder's pages in it.

    Without a `store_dir` it is named by the content of the page table, so
    jobs over the same pages share one and other pages never mix in.
    """
    label = content_label(spark, [table_path(data_dir, "response_pages")])
    store = PageStore(spark, store_dir or lasting_folder(spark, f"received-pages/{label}"))
    store.add(read_table(spark, data_dir, "response_pages"), label)
    return store


def current_listings(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """One current row per listing, however many city lines, pages and crawls returned it.

    The result is published as the table `listings` beside the page store.
    With one `store_dir` for all crawls, later pages update it, and pages that
    were stored before change nothing.
    """
    store = _page_store(spark, data_dir, store_dir)
    current = store.current().select(*KEY_COLUMNS, "fetched_at", *LISTING_COLUMNS)
    table = VersionedFolder(spark, f"{store.log.path}-current")
    table.publish(lambda folder: current.write.mode("overwrite").parquet(f"{folder}/listings"))
    return table.table("listings", current.schema)


def topic_trends(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Listings per city, topic and calendar week of the event, and the change from the week before."""
    return tp.topic_trends(_page_store(spark, data_dir, store_dir).current(), stop_words(spark, data_dir))


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six words most closely tied to each word across listings."""
    return tp.related_topics(listings(spark, data_dir), stop_words(spark, data_dir))


def nearby_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics popular within 100 km of each city."""
    rows = listings(spark, data_dir)
    return tp.nearby_topics(weighted_scores(rows, stop_words(spark, data_dir)), city_keys(rows), tp.city_places(rows))


def phrase_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Texts, new texts and their phrases per week; phrases are extracted once for every text ever seen."""
    stops = stop_words(spark, data_dir)
    # The phrases depend on the stop list, so each list has its own store.
    label = content_label(spark, [table_path(data_dir, "stop_list")])
    store = PhraseStore(spark, store_dir or lasting_folder(spark, f"phrases/{label}"))
    rows = page_listings(decode_pages(read_table(spark, data_dir, "response_pages")))
    texts = rows.select(utc_week("fetched_at").alias("week"), F.explode(F.array(*FIELD_WEIGHTS)).alias("text"))
    store.add(texts, stops)
    return weekly_texts(texts, store)
