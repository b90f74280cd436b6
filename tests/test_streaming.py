"""Streaming jobs equal their batch jobs whatever the arrival order, batching or restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from phrasemill.operators import ingest as ig
from phrasemill.operators.keywords import weighted_occurrences
from phrasemill.operators.ranking import ranked_scores
from phrasemill.sources.stoplist import stoplist_scan
from phrasemill.streaming import keywords as stream_kw
from phrasemill.streaming.ingest import stream_ingest
from phrasemill.streaming.lookups import stream_find_keywords


def split_into_files(df, folder, parts, seed):
    """Write `df` as `parts` Parquet files in a shuffled order, one folder per part."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"in/p{i}"))
    return [os.path.join(folder, f"in/p{i}") for i in range(parts)]


def land(spark, parts, target):
    """Copy landed part folders into the single folder a stream watches."""
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.makedirs(target, exist_ok=True)
                os.link(os.path.join(p, f), os.path.join(target, f"{os.path.basename(p)}-{f}"))


def test_streaming_ingest_matches_batch_after_restart(spark, data_root, scratch):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "response_pages.parquet"))
    parts = split_into_files(pages, scratch, 5, seed=7)
    watched = os.path.join(scratch, "watched")
    out = os.path.join(scratch, "out")
    land(spark, parts[:3], watched)
    stream_ingest(spark, watched, out, max_files_per_trigger=1)
    land(spark, parts[3:], watched)
    got = stream_ingest(spark, watched, out, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(ig.ingest_listings(pages))


def test_streaming_weighted_index_matches_batch(spark, data_root, scratch):
    listings = spark.read.parquet(os.path.join(data_root, "sf0.001", "event_listings.parquet"))
    stops = stoplist_scan(spark.read.parquet(os.path.join(data_root, "sf0.001", "stop_list.parquet")))
    parts = split_into_files(listings, scratch, 3, seed=3)
    watched = os.path.join(scratch, "watched")
    out = os.path.join(scratch, "out")
    land(spark, parts[:2], watched)
    stream_kw.stream_weighted_index(spark, watched, stops, out, max_files_per_trigger=1)
    land(spark, parts[2:], watched)
    got = stream_kw.stream_weighted_index(spark, watched, stops, out, max_files_per_trigger=1)
    want = ranked_scores(weighted_occurrences(listings, stops), "city", "word", F.col("n") * F.col("weight"))
    assert spark_rows(got) == spark_rows(want.select("city", "word", "score", "rank"))


def test_replayed_batch_counts_once(spark, data_root, scratch):
    listings = spark.read.parquet(os.path.join(data_root, "sf0.001", "event_listings.parquet"))
    stops = stoplist_scan(spark.read.parquet(os.path.join(data_root, "sf0.001", "stop_list.parquet")))
    stream_kw._apply_batch(listings, 0, stops, scratch)
    once = spark_rows(stream_kw.read_index(spark, scratch))
    stream_kw._apply_batch(listings, 0, stops, scratch)
    assert spark_rows(stream_kw.read_index(spark, scratch)) == once


def test_streaming_lookups_answer_each_request_once(spark, scratch):
    head = spark.createDataFrame([("raleigh", 0, "tea"), ("raleigh", 1, "yoga")], "city string, pos int, word string")
    # Made-up request log rows for the test; request 1 arrives again in a later file.
    reqs = [(1, "/findevents", "raleigh"), (2, "/findevents", "Raleigh"), (3, "/findcities", "raleigh")]
    schema = "request_id bigint, route string, param string"
    watched = os.path.join(scratch, "watched")
    spark.createDataFrame(reqs, schema).coalesce(1).write.parquet(os.path.join(watched))
    out = os.path.join(scratch, "out")
    stream_find_keywords(spark, watched, head, out)
    spark.createDataFrame([reqs[0]], schema).coalesce(1).write.mode("append").parquet(watched)
    got = stream_find_keywords(spark, watched, head, out)
    assert sorted(map(tuple, got.collect())) == [(1, 0, "tea"), (1, 1, "yoga")]


def test_latest_totals_take_the_newest_version_before_the_batch(spark, scratch):
    path = os.path.join(scratch, "totals")
    rows = [(1, 0, "raleigh", "tea", 1.0), (1, 2, "raleigh", "tea", 3.5), (1, 2, "raleigh", "yoga", 2.0),
            (4, 1, "durham", "jazz", 1.5)]
    df = spark.createDataFrame(rows, "bucket int, version int, city string, word string, score double")
    df.write.partitionBy("bucket", "version").parquet(path)
    touched = spark.createDataFrame([(1,)], "bucket int")

    def latest(before):
        got = stream_kw._latest_totals(spark, path, touched, before)
        return sorted((r.city, r.word, r.score) for r in got.collect())

    # A replay of batch 2 must see version 0, never its own earlier output.
    assert latest(2) == [("raleigh", "tea", 1.0)]
    assert latest(3) == [("raleigh", "tea", 3.5), ("raleigh", "yoga", 2.0)]
    assert latest(0) == []
    assert stream_kw._latest_totals(spark, os.path.join(scratch, "absent"), touched, 1) is None
