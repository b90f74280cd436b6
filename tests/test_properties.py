"""Properties that hold on the real tables: transposes, dense ranks, partition invariance."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from phrasemill.operators import keywords as kw
from phrasemill.operators import ranking as rk
from phrasemill.operators import serving as sv
from phrasemill.sources.stoplist import stoplist_scan


def load(spark, data_root, folder="odd"):
    d = os.path.join(data_root, folder)
    listings = spark.read.parquet(os.path.join(d, "event_listings.parquet"))
    stops = stoplist_scan(spark.read.parquet(os.path.join(d, "stop_list.parquet")))
    return listings, stops


def weighted(listings, stops, **options):
    occ = kw.weighted_occurrences(listings, stops, **options)
    return rk.ranked_scores(occ, "city", "word", F.col("n") * F.col("weight"))


def test_counts_are_transposes(spark, data_root):
    listings, stops = load(spark, data_root)
    occ = kw.unweighted_occurrences(listings, stops)
    by_city = rk.sum_by(occ, ["city", "word"], "n", "n")
    by_word = rk.sum_by(occ, ["word", "city"], "n", "n")
    assert spark_rows(by_city) == spark_rows(by_word.select("city", "word", "n"))


def test_ranks_are_one_to_n(spark, data_root):
    listings, stops = load(spark, data_root)
    ranked = weighted(listings, stops)
    per_key = ranked.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"),
                                         F.max("rank").alias("hi"), F.countDistinct("rank").alias("d"))
    assert per_key.where("lo <> 1 OR hi <> n OR d <> n").count() == 0


def test_no_description_equals_two_field_weights(spark, data_root):
    listings, stops = load(spark, data_root)
    two = weighted(listings, stops, weights={"event_name": 2.0, "group_name": 1.5}, top_k={})
    blanked = weighted(listings.withColumn("description", F.lit(None).cast("string")), stops)
    assert spark_rows(two) == spark_rows(blanked)


def test_partitioning_and_order_do_not_matter(spark, data_root):
    listings, stops = load(spark, data_root)
    base = spark_rows(weighted(listings, stops))
    shuffled = listings.repartition(5, F.rand(11)).orderBy(F.rand(3))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = spark_rows(weighted(shuffled, stops))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_documents_append_beside_old(spark, scratch):
    docs = spark.createDataFrame([("raleigh", ["tea"])], "city string, events array<string>")
    path = os.path.join(scratch, "documents")
    sv.write_documents(docs, path)
    assert sv.write_documents(docs, path, mode="append").count() == 2
    assert sv.write_documents(docs, path).count() == 1


def test_topic_impressions_equal_a_per_request_count(spark, data_root):
    import datetime as dt
    from collections import Counter, defaultdict

    from phrasemill.plans.serving import city_words_head

    listings, stops = load(spark, data_root)
    requests = spark.read.parquet(os.path.join(data_root, "odd", "lookup_requests.parquet"))
    asked = requests.where(F.col("route") == "/findevents")
    head = city_words_head(listings, stops)
    got = {(r.week, r.word): (r.impressions, r.keys)
           for r in sv.topic_impressions(asked, head, "city", "word").collect()}

    # Every distinct request on its own: its Monday, then one impression per shown word.
    shown = defaultdict(list)
    for r in head.collect():
        shown[r.city].append(r.word)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    seen, hits, keys = set(), Counter(), defaultdict(set)
    for r in asked.select("request_id", "param", F.unix_micros("requested_at").alias("us")).collect():
        if r.request_id in seen or r.param is None:
            continue
        seen.add(r.request_id)
        day = (epoch + dt.timedelta(microseconds=r.us)).date()
        week = day - dt.timedelta(days=day.weekday())
        for word in shown.get(r.param, []):
            hits[(week, word)] += 1
            keys[(week, word)].add(r.param)
    assert got, "the odd tables hold answered top-topics requests"
    assert got == {k: (n, len(keys[k])) for k, n in hits.items()}
