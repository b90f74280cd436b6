"""Inputs that the sample tables do not hold: odd JSON, numbers, headers, markup and URI paths."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from phrasemill.functions.text import strip_html
from phrasemill.sources.crawl import paged_source
from phrasemill.sources.listings_csv import listing_csv_scan, plain_number
from phrasemill.sources.pages import decode_pages
from phrasemill.sources.schemas import LISTING_COLUMNS
from phrasemill.streaming.common import read_parquet_stream


def test_body_with_trailing_text_is_no_json_object(spark):
    bodies = ['{"a":1}', ' {"a":1} \n', '{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}] [{"b":1}', '{"a":1}} {"b":{}', "[1]"]
    rows = decode_pages(spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "page_id long, body string")).collect()
    assert [r.is_json for r in sorted(rows, key=lambda r: r.page_id)] == [True, True, False, False, False, False, False]


def test_every_double_survives_as_plain_text(spark):
    values = [0.0009123456789012346, -1e-30, 1.5e21, 1.2345678901234567e8, 12345678.0, 0.0, -7.25, 5e-324, 1.7976931348623157e308]
    texts = [r.t for r in spark.createDataFrame([(v,) for v in values], "x double").select(plain_number(F.col("x")).alias("t")).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts)


def test_csv_columns_go_by_the_header(spark, scratch):
    names = [LISTING_COLUMNS[1], LISTING_COLUMNS[0], *LISTING_COLUMNS[2:]]
    spark.range(1).select(*[F.lit(n).alias(n) for n in names]).write.option("header", True).csv(f"{scratch}/csv")
    row = listing_csv_scan(spark, f"{scratch}/csv").first()
    assert row.asDict() == {n: n for n in LISTING_COLUMNS}


def test_script_attribute_may_hold_an_angle_bracket(spark):
    row = spark.createDataFrame([('<script data-x="a>b">t</script>z',)], "h string").select(strip_html("h").alias("t")).first()
    assert row.t == "tz"


def test_table_folder_given_as_uri_streams_all_rows(spark, scratch):
    spark.range(10).repartition(2).write.parquet(f"{scratch}/t.parquet")
    query = read_parquet_stream(spark, f"file://{scratch}/t.parquet").writeStream.format("memory").queryName("uri_rows")
    query.trigger(availableNow=True).start().awaitTermination()
    assert spark.table("uri_rows").count() == 10


def test_crawl_continues_at_the_next_page_without_a_cap(spark):
    def fetch(params: dict) -> str:
        return json.dumps({"results": [], "meta": {"count": int(params["offset"] < 1203)}})

    seeds = spark.createDataFrame([(1, "a", "b", 1200)], "city_pos long, city string, state string, next_page int")
    assert sorted(r.page_no for r in paged_source(seeds, fetch).collect()) == [1200, 1201, 1202, 1203]
