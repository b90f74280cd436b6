"""Streaming lookups: top-topics requests answered as the request log grows.

The request log is read as a stream and joined with the stored head of the
city-to-words lists (a static table). `dropDuplicates` on request_id keeps
every seen id in the streaming state store, so a request logged again,
however late, is answered once. The Parquet file sink commits each batch
with the checkpoint, so a restart neither loses nor repeats answers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.streaming.common import read_parquet_stream, run_available


def stream_find_keywords(spark: SparkSession, requests_path: str, list_head: DataFrame, out_dir: str,
                         route: str = "/findevents", max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer the requests under `requests_path` into `out_dir`/answers: (request_id, pos, word).

    `list_head` holds (city, pos, word) for pos 0..5; params match keys verbatim.
    """
    requests = read_parquet_stream(spark, requests_path, max_files_per_trigger)
    once = (
        requests.where(F.col("route") == route)
        .select("request_id", "param")
        .dropDuplicates(["request_id"])
        .where(F.col("param").isNotNull())
    )
    head = list_head.select(F.col("city").alias("param"), F.col("pos").cast("int").alias("pos"), "word")
    answers = once.join(head, "param").select("request_id", "pos", "word")
    path = os.path.join(out_dir, "answers")
    writer = answers.writeStream.format("parquet").option("path", path).outputMode("append")
    run_available(writer, os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(path)
