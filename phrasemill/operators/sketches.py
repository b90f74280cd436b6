"""Bounded-cost estimates for very large listing volumes.

* Distinct counts per key use HyperLogLog sketches, fixed-size partial
  aggregates: no shuffle of distinct (key, item) pairs. Small sets are counted
  exactly by the sketch itself.
* The top words per key keep exact scores but bound the ranking work: a rank
  filter with a literal limit plans as a partial per-partition top-k before
  the shuffle by key, so a key with a huge vocabulary ships only k rows per
  partition instead of its whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Base-2 logarithm of a sketch's registers; the error is about 1 %.
SKETCH_BITS = 14


def distinct_estimate(pairs: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """(key, estimated number of distinct items) for every key of `pairs`."""
    sketch = F.hll_sketch_agg(item, F.lit(SKETCH_BITS))
    return pairs.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(name))


def top_k(scores: DataFrame, key: str, item: str, score: str, k: int) -> DataFrame:
    """(key, item, score, rank) for the k best items of each key (score desc, item asc)."""
    w = Window.partitionBy(key).orderBy(F.desc(score), F.asc(item))
    ranked = scores.select(key, item, score, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= F.lit(k)).select(key, item, score, F.col("rank").cast("int").alias("rank"))
