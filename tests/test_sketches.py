"""Estimates stay within their error bounds; small keys are exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from phrasemill.operators import sketches as sk


def test_distinct_estimate(spark):
    big = spark.range(200000).select(F.lit("big").alias("k"), (F.col("id") % 40000).cast("string").alias("v"))
    small = spark.range(5000).select(F.lit("small").alias("k"), (F.col("id") % 100).cast("string").alias("v"))
    est = {r.k: r.n for r in sk.distinct_estimate(big.unionByName(small), "k", "v", "n").collect()}
    assert est["small"] == 100.0
    assert abs(est["big"] - 40000) <= 0.05 * 40000


def test_top_k(spark):
    rows = [("a", f"w{i}", float(i % 7)) for i in range(50)] + [("b", "x", 1.0)]
    df = spark.createDataFrame(rows, "city string, word string, score double")
    got = sk.top_k(df, "city", "word", "score", 10)
    a = [(r.word, r.score) for r in got.where("city = 'a'").orderBy("rank").collect()]
    assert len(a) == 10 and a[0] == ("w13", 6.0) and all(s == 6.0 for _, s in a[:7])
    assert got.where("city = 'b'").count() == 1
