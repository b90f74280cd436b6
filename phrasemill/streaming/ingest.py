"""Streaming ingest: the listing table kept equal to the batch ingest as pages land.

Responses arrive in any order, late and retried. Each micro-batch adds its
pages to a store that only ever grows, under the batch's number. A batch that
failed at any point leaves nothing visible and runs again; one that was
stored before changes nothing. The listing table is read from the store: a
later version of a page replaces the earlier one's listings, a page above a
gap counts once the gap is filled, and pages after a stop page never count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from phrasemill.operators.page_store import PageStore
from phrasemill.streaming.common import read_parquet_stream, run_available

# After so many micro-batches their folders are joined into one.
COMPACT_EVERY = 100


def _apply_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    store = PageStore(batch.sparkSession, os.path.join(out_dir, "pages"))
    store.add(batch, f"batch{batch_id}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        store.compact()


def read_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The streamed listing table: key (city_pos, page_no, pos) and the 16 columns."""
    return PageStore(spark, os.path.join(out_dir, "pages")).listings()


def stream_ingest(spark: SparkSession, pages_path: str, out_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the response pages under `pages_path` as a stream into `out_dir`.

    Runs over everything available, then stops; rerunning with the same
    `out_dir` continues from the checkpoint.
    """
    stream = read_parquet_stream(spark, pages_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, out_dir))
    run_available(writer, os.path.join(out_dir, "_checkpoint"))
    return read_listings(spark, out_dir)
