"""Counting, ranking and list shapes over (key, item, score) rows.

All counts are pre-aggregated by (key, item) before anything is grouped by
key alone, so a key with a huge share of the occurrences costs its number of
distinct items, never its number of occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.sources.workspace import materialize, run_folder


def sum_by(df: DataFrame, keys: list[str], value, name: str) -> DataFrame:
    """groupBy(keys).sum(value) with map-side partial aggregation."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def rank_within(df: DataFrame, key: str, item: str, score: str = "score", cluster: Column | None = None) -> DataFrame:
    """Adds `rank` (INT, from 1): score descending, then item ascending by code point.

    `df` holds one row per (key, item). A window over `key` would put a key's
    whole item list into one task. Instead the rows are sorted over all
    partitions by (key, score, item), so that a hot key spans many of them. A
    row's place in its partition, less the place where its key starts there,
    plus the key's rows in earlier partitions, is its rank. Only one row per
    key and partition is grouped for that.

    With `cluster`, a function of the key, rows with equal values of it lie
    together, which suits a table that is stored by it.
    """
    cols = df.columns
    folder = run_folder(df.sparkSession, "ranking")
    # Finding the sort's ranges reads the rows once more, so they are saved first.
    rows = materialize(df, f"{folder}/rows")
    order = [*([] if cluster is None else [cluster]), F.asc(key), F.desc(score), F.asc(item)]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(placed.select("*", F.monotonically_increasing_id().alias("_at")), f"{folder}/sorted")
    # The upper bits of the id number the partition, the lower 33 the row in it.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    runs = placed.groupBy(key, "_part").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_start") + 1
    runs = runs.select(F.col(key).alias("_key"), F.col("_part").alias("_run"), shift.alias("_shift"))
    joined = placed.join(runs, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_run")))
    return joined.select(*cols, (F.col("_at") + F.col("_shift")).cast("int").alias("rank"))


def rank_window(df: DataFrame, key: str, item: str, score: str = "score") -> DataFrame:
    """`rank` by one window per key; for small keys or a literal top-k filter after it.

    Followed by `rank <= k` with a literal k, Spark plans a per-partition
    top-k before the shuffle, so a key ships at most k rows per partition.
    """
    w = Window.partitionBy(key).orderBy(F.desc(score), F.asc(item))
    return df.select("*", F.row_number().over(w).cast("int").alias("rank"))


def top_items(occurrences: DataFrame, key: str, item: str, amount, k: int) -> DataFrame:
    """(key, item, score, rank) of the k best items per key, with a partial top-k."""
    sums = occurrences.groupBy(key, item).agg(F.sum(amount).cast("double").alias("score"))
    return rank_window(sums, key, item).where(F.col("rank") <= k)


def ranked_scores(occurrences: DataFrame, key: str, item: str, amount, cluster: Column | None = None) -> DataFrame:
    """(key, item, score DOUBLE, rank): summed amounts ranked within key."""
    sums = occurrences.groupBy(key, item).agg(F.sum(amount).cast("double").alias("score"))
    return rank_within(sums, key, item, cluster=cluster)


def list_rows(ranked: DataFrame, key: str, item: str, value_name: str | None = None) -> DataFrame:
    """The serving list shape: (key, pos = rank - 1, value), best first."""
    return ranked.select(
        F.col(key),
        (F.col("rank") - 1).cast("int").alias("pos"),
        F.col(item).alias(value_name or item),
    )


def reversed_list_rows(ranked: DataFrame, key: str, item: str) -> DataFrame:
    """The list as a head-pushing store leaves it: pos = n - rank, worst first.

    The list lengths are a per-key aggregate joined back, so no task has to
    buffer a whole key; adaptive execution splits a skewed join partition.
    """
    n = ranked.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(n, key).select(F.col(key), (F.col("_n") - F.col("rank")).cast("int").alias("pos"), F.col(item))


def ordered_lists(ranked: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """(key, array of items in rank order); one row per key with items."""
    return ranked.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", item))), lambda x: x[item]).alias(name)
    )


def bags(counts: DataFrame, key: str, item: str, name: str) -> DataFrame:
    """(key, sorted array of items with duplicates) from (key, item, n) counts."""
    per_key = counts.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(item, "n"))).alias("_c"))
    return per_key.select(
        key,
        F.flatten(F.transform("_c", lambda x: F.array_repeat(x[item], x["n"].cast("int")))).alias(name),
    )


def count_map(counts: DataFrame, key: str, item: str) -> DataFrame:
    """(key, MAP item -> n) from (key, item, n) counts, entries sorted by item."""
    return counts.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(item, "n")))).alias("counts")
    )


def head(lists: DataFrame, start: int = 0, stop: int = 5) -> DataFrame:
    """List entries at positions start..stop inclusive."""
    return lists.where(F.col("pos").between(start, stop))


def lengths(lists: DataFrame, key: str) -> DataFrame:
    """(key, n): the length of every stored list."""
    return lists.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
