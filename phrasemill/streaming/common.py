"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_BUCKETS = 32


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files.

    `path` is a folder of Parquet files (new files are picked up as they
    land) or a single Parquet file. The schema is taken from the files now
    present, as streaming sources need a fixed schema.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, asked of the file system that Spark reads it with."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def bucket_of(col: str, buckets: int = STATE_BUCKETS):
    """Hash bucket of a key column; state tables are partitioned by it."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def replace_buckets(df: DataFrame, path: str) -> None:
    """Rewrite only the `bucket` partitions present in `df` (dynamic partition overwrite).

    `df` is checkpointed first, so the write never reads the files it
    replaces, and the lineage of every micro-batch stays short.
    """
    (
        df.checkpoint()
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def run_available(query_builder, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
