"""The tables the dashboard reads, and the lookups it answers from them.

* A list table holds ordered lists as rows (key, pos, value), pos from 0.
* A document table holds one (city, events array) row per city key.

The tables of the index are stored by a hash bucket of the key and sorted by
key inside it. Lookups open only the buckets of the keys they ask for, and in
those only the row groups that can hold them.

Lookups are joins of the request log with these tables, never loops over
requests in one process. A popular key holds many requests but at most six list
entries, and adaptive execution splits such a skewed join partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasemill.operators.ranking import reversed_list_rows
from phrasemill.sources.tables import read_if_written

LIST_HEAD_STOP = 5  # the dashboard shows list positions 0..5 inclusive
UPSERT_BUCKETS = 32
INDEX_BUCKETS = 32


def documents(keys: DataFrame, ranked: DataFrame, key: str = "city", item: str = "word") -> DataFrame:
    """(city, events): every key of `keys`, its items in rank order; [] when it has none."""
    entries = ranked.select(key, F.struct("rank", item).alias("entry"))
    # A key's own row has no entry, and collect_list leaves it out. Joining the keys to finished lists would sort the lists.
    own = keys.select(key).distinct().select(key, F.lit(None).cast(entries.schema["entry"].dataType).alias("entry"))
    lists = entries.unionByName(own).groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list("entry")), lambda x: x[item]).alias("events"),
        F.bool_or(F.col("entry").isNull()).alias("_known"),
    )
    return lists.where("_known").select(key, "events")


def write_documents(docs: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the documents; 'overwrite' replaces the table at `path`, 'append' adds beside it."""
    docs.write.mode(mode).parquet(path)
    return docs.sparkSession.read.parquet(path)


def write_list_table(lists: DataFrame, path: str, key: str, value: str, mode: str = "overwrite") -> DataFrame:
    """Write (key, pos, value) rows, returning the stored table.

    'overwrite' replaces the table at `path`. 'append' pushes each new list
    onto the tail of the stored list of its key: positions continue after
    the stored length, so writing a ranking twice leaves it doubled.
    """
    spark = lists.sparkSession
    rows = lists.select(key, "pos", value)
    if mode == "append":
        stored = read_if_written(spark, path)
        if stored is not None:
            lengths = stored.groupBy(key).agg((F.max("pos") + 1).alias("_len"))
            rows = (
                rows.join(lengths, key, "left")
                .select(key, (F.col("pos") + F.coalesce("_len", F.lit(0))).cast("int").alias("pos"), value)
                .checkpoint()
            )
    rows.write.mode(mode).parquet(path)
    return spark.read.parquet(path)


def push_lists(ranked: DataFrame, path: str, key: str, item: str, push: int) -> DataFrame:
    """Push each key's ranked items, best first, onto the head of its stored list.

    Each push is a folder of its own with its number, so earlier ones are never
    rewritten, and repeating a push changes nothing. Returns the whole lists.
    """
    reversed_list_rows(ranked, key, item).write.mode("overwrite").parquet(f"{path}/push={push}")
    return read_pushed_lists(ranked.sparkSession, path, key, item)


def read_pushed_lists(spark: SparkSession, path: str, key: str, item: str) -> DataFrame:
    """(key, pos, item) over all pushes; the items of later pushes stand before those of earlier ones."""
    stored = spark.read.parquet(path)
    later = Window.partitionBy(key).orderBy(F.desc("push")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy(key, "push").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(key, "push", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    return stored.join(before, [key, "push"]).select(key, (F.col("pos") + F.col("_before")).cast("int").alias("pos"), item)


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def index_bucket(key: str) -> Column:
    """Where the rows of a key lie in a table of the index."""
    return _bucket(key, INDEX_BUCKETS)


def write_clustered(rows: DataFrame, path: str, key: str, *order: str) -> DataFrame:
    """Write a table of the index at `path`, replacing what is there, and return it as stored.

    Rows stay in their tasks, so tasks that hold whole buckets make few files.
    """
    placed = rows.withColumn("bucket", index_bucket(key)).sortWithinPartitions("bucket", key, *order)
    placed.write.mode("overwrite").partitionBy("bucket").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def rows_that_can_match(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The part of an index table whose buckets hold the keys in the only column of `keys`; others are not read."""
    # At most one number for each bucket.
    asked = [r[0] for r in keys.select(index_bucket(keys.columns[0])).distinct().collect()]
    return table.where(F.col("bucket").isin(asked)).drop("bucket")


def write_keyed_lists(lists: DataFrame, keys: DataFrame, path: str, key: str, value: str,
                      buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Write a list table that supports per-key upserts.

    The table is partitioned by a hash bucket of the key. Every key of `keys`
    also gets one marker row (pos -1, null value), so a key whose list is
    empty still owns its bucket; readers take pos >= 0.
    """
    markers = keys.select(key).distinct().select(key, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias(value))
    rows = lists.select(key, F.col("pos").cast("int").alias("pos"), value).unionByName(markers)
    rows.select("*", _bucket(key, buckets).alias("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
    return read_keyed_lists(lists.sparkSession, path, key, value)


def read_keyed_lists(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The list entries of a keyed list table, markers left out."""
    return spark.read.parquet(path).where(F.col("pos") >= 0).select(key, "pos", value)


def upsert_keyed_lists(batch_lists: DataFrame, batch_keys: DataFrame, path: str, key: str, value: str,
                       buckets: int = UPSERT_BUCKETS) -> DataFrame:
    """Replace, in place, the whole list of every key of `batch_keys`.

    Keys of the batch get the batch's list (possibly empty); every other key
    keeps its stored list. Only the buckets holding batch keys are
    rewritten, with dynamic partition overwrite; the merged rows are
    checkpointed first so the rewrite never reads the files it replaces.
    Applying the same batch twice gives the same table.
    """
    spark = batch_lists.sparkSession
    bkeys = batch_keys.select(key).distinct().select(key, _bucket(key, buckets).alias("bucket"))
    stored = spark.read.parquet(path)
    touched = stored.join(bkeys.select("bucket").distinct(), "bucket", "left_semi")
    kept = touched.join(bkeys.select(key), key, "left_anti").select(key, "pos", value, "bucket")
    fresh = batch_lists.select(key, F.col("pos").cast("int").alias("pos"), value).unionByName(
        bkeys.select(key, F.lit(-1).alias("pos"), F.lit(None).cast("string").alias(value))
    ).select("*", _bucket(key, buckets).alias("bucket"))
    merged = kept.unionByName(fresh).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )
    return read_keyed_lists(spark, path, key, value)


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    """Distinct logged requests of one route (a request logged twice is one).

    A request logged twice is two identical rows, so a hash aggregate over
    the kept columns removes the copy, combining map-side before its shuffle.
    """
    return (
        requests.where(F.col("route") == route)
        .select("request_id", "param")
        .distinct()
    )


def answer_from_lists(requests: DataFrame, lists: DataFrame, key: str, value: str,
                      stop: int = LIST_HEAD_STOP, normalize=None) -> DataFrame:
    """(request_id, pos, value): the head of the list whose key equals the request's param.

    `normalize` maps the param Column before matching; by default the match
    is verbatim. Null params and unknown keys give no rows.
    """
    probe = F.col("param") if normalize is None else normalize(F.col("param"))
    reqs = requests.select("request_id", probe.alias("_probe")).where(F.col("_probe").isNotNull())
    top = lists.where(F.col("pos").between(0, stop)).select(F.col(key).alias("_probe"), "pos", value)
    return reqs.join(top, "_probe").select("request_id", F.col("pos").cast("int").alias("pos"), value)


def list_heads(lists: DataFrame, key: str, value: str, stop: int = LIST_HEAD_STOP) -> DataFrame:
    """(key, answer): the head of each list as an array."""
    top = lists.where(F.col("pos").between(0, stop)).select(F.col(key).alias("key"), F.struct("pos", value).alias("entry"))
    return top.groupBy("key").agg(F.array_sort(F.collect_list("entry"))[value].alias("answer"))


def changed_heads(old: DataFrame, new: DataFrame, stop: int = LIST_HEAD_STOP) -> DataFrame:
    """What differs between the list heads of two indexes: (index, key, value, old_pos, new_pos).

    Both have rows (index, key, pos, value). A position is null where a
    version's head doesn't hold the value. Only the heads are compared.
    """
    keys = ["index", "key", "value"]
    heads = [rows.where(F.col("pos") <= stop).select(*keys, F.col("pos").alias(name)) for rows, name in ((old, "old_pos"), (new, "new_pos"))]
    return heads[0].join(heads[1], keys, "full").where(~F.col("old_pos").eqNullSafe(F.col("new_pos")))


def answer_log(requests: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    """(request_id, route, answer) of each distinct request on the routes in `answers`.

    Each route has a table (key, answer); requests match its keys verbatim.
    """
    stored = [rows.select(F.lit(route).alias("route"), F.col("key").alias("param"), "answer") for route, rows in answers.items()]
    asked = requests.where(F.col("route").isin(list(answers))).select("request_id", "route", "param").distinct()
    found = asked.join(reduce(DataFrame.unionByName, stored), ["route", "param"], "left")
    return found.select("request_id", "route", F.coalesce("answer", F.array().cast("array<string>")).alias("answer"))


def answer_from_documents(requests: DataFrame, docs: DataFrame, key: str = "city") -> DataFrame:
    """(request_id, city, events): the document whose city equals the request's param.

    A document can be as long as a city's vocabulary, so the requests are the
    side that is held in memory, and the documents pass by unsorted.
    """
    reqs = requests.select("request_id", F.col("param").alias(key)).where(F.col(key).isNotNull())
    return reqs.hint("shuffle_hash").join(docs, key).select("request_id", key, "events")


def lookup_misses(requests: DataFrame, answered: DataFrame) -> DataFrame:
    """(route, param, misses): requests whose answer is empty, per route and param.

    `answered` holds (route, key) for every key that has an answer on that
    route. Requests are the distinct request ids; null params always miss.
    Requests are counted per (route, param) before the join, so a param
    asked for by a large share of the log is one row on the join.
    """
    reqs = requests.select("request_id", "route", "param").distinct()
    asked = reqs.groupBy("route", "param").agg(F.count(F.lit(1)).alias("misses"))
    cond = (asked.route == answered.route) & (asked.param == answered.key)
    return asked.join(answered, cond, "left_anti")


def request_volume(requests: DataFrame, answered: DataFrame) -> DataFrame:
    """(route, day, requests, answered, missed) over the distinct request ids.

    `day` is the UTC calendar day of requested_at, computed from the epoch so
    it does not depend on the session time zone. A request is answered when
    its param is a key of `answered` for its route. Requests are counted per
    (route, param, day) before the join, so a popular param is one row per
    day on the join.
    """
    reqs = requests.select("request_id", "route", "param", "requested_at").distinct()
    hit = answered.select("route", F.col("key").alias("param"), F.lit(True).alias("_hit"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86400000000)).cast("int"))
    asked = reqs.groupBy("route", "param", day.alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    joined = asked.join(hit, ["route", "param"], "left")
    return joined.groupBy("route", "day").agg(
        F.sum("_n").alias("requests"),
        F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("answered"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("missed"),
    )


def utc_week(ts: str = "requested_at"):
    """Monday of the UTC calendar week of a timestamp, independent of the session time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86400000000)).cast("int")
    # Day 0 (1970-01-01) was a Thursday, three days after a Monday.
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def topic_impressions(requests: DataFrame, lists: DataFrame, key: str, value: str,
                      stop: int = LIST_HEAD_STOP) -> DataFrame:
    """(week, value, impressions, keys): how often each value was shown, per UTC week.

    `requests` are the logged requests of one route (request_id, param,
    requested_at); each distinct request id whose param equals a list key
    verbatim shows that key's list head. `impressions` counts the requests
    that showed a value, `keys` the distinct requested keys that did.
    Requests are counted per (week, param) before the join, so a key asked
    for by a large share of the log becomes one row per week.
    """
    reqs = requests.select("request_id", "param", "requested_at").distinct()
    asked = (
        reqs.where(F.col("param").isNotNull())
        .groupBy(utc_week("requested_at").alias("week"), F.col("param").alias("_probe"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    top = lists.where(F.col("pos").between(0, stop)).select(F.col(key).alias("_probe"), value)
    return asked.join(top, "_probe").groupBy("week", value).agg(
        F.sum("_n").alias("impressions"),
        F.count(F.lit(1)).alias("keys"),
    )
