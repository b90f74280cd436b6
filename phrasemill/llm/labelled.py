"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
SAMPLE_CHARS = 20_000


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fixed fold, 0 to folds - 1, that a document belongs to by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    target: str,
    rows: int = SAMPLE_ROWS,
    chars: int = SAMPLE_CHARS,
    learn_from: Column | None = None,
) -> pa.Table:
    """Texts and labels (columns text, label) to fit a classifier on, at most `rows` of them.

    Rows come in the order of a hash of doc_id, from labelled documents of at
    most `chars` characters; `learn_from` is a condition on the labels table.
    Null labels and null ids are left out. Both bounds hold whatever the size
    of the tables, so the sample fits on the driver.
    """
    known = labels.where(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.select("doc_id", F.col(target).cast("int").alias("label"))
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= chars)
    # Twice the rows are drawn, as some texts are too long.
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(2 * rows)
    chosen = short.join(F.broadcast(drawn), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return chosen.select("text", "label").toArrow()
