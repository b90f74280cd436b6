"""Streaming weighted index: the city-to-words ranking kept current as listings land.

Every arriving listing row counts, repeated rows included. The state is a
totals table of (city, word, score) partitioned by (bucket, version): for
each city bucket a micro-batch touches, it adds the batch's weighted word
contributions to that bucket's latest totals from earlier batches and writes
the sums as version `batch_id`, with dynamic partition overwrite. A replayed
batch reads only versions before its own and rewrites its own version, so a
restart counts no row twice. A batch reads the current totals of the buckets
it touches, never the whole arrival history, so its cost follows the index
size, not the number of batches so far. The touched buckets are then
re-ranked and rewritten in the index table. Field weights are multiples of
one half, so the running sums are exact and the result equals the batch
ranking over all rows that arrived, whatever the arrival order or batching.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.keywords import weighted_occurrences
from phrasemill.operators.ranking import rank_within
from phrasemill.sources.tables import read_if_written
from phrasemill.streaming.common import bucket_of, replace_buckets, read_parquet_stream, run_available


def _latest_totals(spark: SparkSession, totals_path: str, touched: DataFrame, before: int) -> DataFrame | None:
    """(bucket, city, word, score): the newest version before `before` of each touched bucket."""
    stored = read_if_written(spark, totals_path)
    if stored is None:
        return None
    earlier = stored.where(F.col("version") < before).join(touched, "bucket", "left_semi")
    # At most one row per bucket, so the join below stays a broadcast of a bounded table.
    latest = earlier.groupBy("bucket").agg(F.max("version").alias("version"))
    return earlier.join(F.broadcast(latest), ["bucket", "version"]).select("bucket", "city", "word", "score")


def _apply_batch(batch: DataFrame, batch_id: int, stop_words: DataFrame, out_dir: str) -> None:
    spark = batch.sparkSession
    totals_path = os.path.join(out_dir, "totals")
    index_path = os.path.join(out_dir, "index")
    occ = weighted_occurrences(batch, stop_words)
    contrib = (
        occ.groupBy("city", "word").agg(F.sum(F.col("n") * F.col("weight")).cast("double").alias("score"))
        .select(bucket_of("city").alias("bucket"), "city", "word", "score")
        .checkpoint()
    )
    if contrib.isEmpty():
        return
    touched = contrib.select("bucket").distinct()
    prev = _latest_totals(spark, totals_path, touched, batch_id)
    both = contrib if prev is None else contrib.unionByName(prev)
    (
        both.groupBy("bucket", "city", "word").agg(F.sum("score").alias("score"))
        .withColumn("version", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "version")
        .parquet(totals_path)
    )
    current = (
        spark.read.parquet(totals_path).where(F.col("version") == batch_id)
        .join(touched, "bucket", "left_semi")
        .select("city", "word", "score")
    )
    ranked = rank_within(current, "city", "word")
    replace_buckets(ranked.select("city", "word", "score", "rank", bucket_of("city").alias("bucket")), index_path)


def read_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed index: (city, word, score, rank)."""
    return spark.read.parquet(os.path.join(out_dir, "index")).select("city", "word", "score", "rank")


def stream_weighted_index(spark: SparkSession, listings_path: str, stop_words: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the weighted city index under `out_dir` from the listings under `listings_path`."""
    stream = read_parquet_stream(spark, listings_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, stop_words, out_dir))
    run_available(writer, os.path.join(out_dir, "_checkpoint"))
    return read_index(spark, out_dir)
