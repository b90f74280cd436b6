"""Plan checks: the keyword jobs stay in the JVM and never funnel into one partition."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from phrasemill.operators import ingest as ig
from phrasemill.operators import keywords as kw
from phrasemill.operators import ranking as rk
from phrasemill.plans import keywords
from phrasemill.sources.stoplist import stoplist_scan


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    listings = spark.read.parquet(os.path.join(d, "event_listings.parquet"))
    stops = stoplist_scan(spark.read.parquet(os.path.join(d, "stop_list.parquet")))
    pages = spark.read.parquet(os.path.join(d, "response_pages.parquet"))
    return listings, stops, pages


def assert_distributed(plan: str):
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SinglePartition" not in plan


def test_weighted_and_unweighted_rankings(tables):
    listings, stops, _ = tables
    weighted = rk.ranked_scores(kw.weighted_occurrences(listings, stops), "city", "word", F.col("n") * F.col("weight"))
    unweighted = rk.ranked_scores(kw.unweighted_occurrences(listings, stops), "word", "city", "n")
    for df in (weighted, unweighted):
        assert_distributed(plan_of(df))


def test_scan_reads_only_needed_columns(tables):
    listings, stops, _ = tables
    plan = plan_of(kw.weighted_occurrences(listings, stops))
    assert "struct<event_name:string,description:string,city:string,group_name:string>" in plan
    assert "IsNotNull(city)" in plan


def test_ingest_and_heads(tables):
    listings, stops, pages = tables
    assert_distributed(plan_of(ig.ingest_listings(pages)))
    assert_distributed(plan_of(ig.ingest_listings_carry_forward(pages)))
    head = rk.top_items(kw.weighted_occurrences(listings, stops), "city", "word", F.col("n") * F.col("weight"), 6)
    plan = plan_of(head)
    assert_distributed(plan)
    assert "WindowGroupLimit" in plan


def test_city_bags_are_made_without_a_join(spark, scratch):
    listings = [("Bonn", "red fox", None, None), ("Ulm", "the", None, None), (None, "cat", None, None), ("Bonn", "red fox", None, None)]
    spark.createDataFrame(listings, "city string, event_name string, description string, group_name string").write.parquet(
        f"{scratch}/event_listings.parquet")
    spark.createDataFrame([(1, "the")], "line_no long, line string").write.parquet(f"{scratch}/stop_list.parquet")
    bags = keywords.city_word_bag(spark, scratch)
    assert sorted(map(tuple, bags.collect())) == [("Bonn", ["fox", "fox", "red", "red"]), ("Ulm", [])]
    assert "Join" not in bags._jdf.queryExecution().executedPlan().toString()
