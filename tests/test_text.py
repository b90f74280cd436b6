"""Column text functions on small rows built here, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from phrasemill.functions import text as tx


def one(spark, fn, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, key",
    [
        ("Austin 78701", "austin "),
        (" RALEIGH27601", "raleigh"),
        ("12345", ""),
        ("\tNew York\r\n", "new york"),
        ("Café 2", "café "),
        ("Delhi १२", "delhi "),  # Devanagari digits are decimal digits too
    ],
)
def test_normalize_city(spark, raw, key):
    assert one(spark, tx.normalize_city, raw) == key


def test_normalize_city_retrim(spark):
    assert one(spark, lambda c: tx.normalize_city(c, retrim=True), "Austin 78701") == "austin"


@pytest.mark.parametrize("word, keep", [
    ("c++", False), ("don't", False), ("wi-fi", False), ("3d", False), ("ab", False),
    ("café", True), ("2026", True), ("x86", True), ("abc", True), ("", False),
])
def test_keep_word(spark, word, keep):
    assert one(spark, tx.keep_word, word) is keep


@pytest.mark.parametrize("html, text", [
    ("<p>a</p><p>b</p>", "ab"),
    ("Tea &amp; cake", "Tea  cake"),
    ("x <!-- note --> y", "x  y"),
    ('<a href="x>y">link</a>', "link"),
    ("<script>var a = '<b>';</script>after", "var a = '<b>';after"),
    ("<STYLE>p {}</STYLE><B>bold</B>", "p {}bold"),
    ("a < b and c > d", "a < b and c > d"),
    ("text <unfinished", "text <unfinished"),
    ("&#39;q&#39; &x1;", "q "),
    (None, None),
])
def test_strip_html(spark, html, text):
    assert one(spark, tx.strip_html, html) == text


def test_strip_html_long_unclosed_tag(spark):
    # A made-up tag that never closes: the pattern must not exhaust the stack.
    html = "<div " + "a" * 200000
    assert one(spark, tx.strip_html, html) == html


def test_drop_non_ascii_and_commas(spark):
    assert one(spark, tx.drop_non_ascii, "Café, Code \U0001F600") == "Caf, Code "
    assert one(spark, tx.replace_commas, "a,b,,c") == "a b  c"
    assert one(spark, tx.clean_text, "Café, Code") == "Caf  Code"


def test_flatten_newlines(spark):
    assert one(spark, tx.flatten_newlines, "a\r\nb\nc\rd") == "a b cd"


def test_concat_text_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None), ("", "", "x")], "n string, d string, g string")
    got = [r[0] for r in df.select(tx.concat_text("n", "d", "g")).collect()]
    assert got == ["a c", "", "  x"]


def test_normalize_word(spark):
    assert one(spark, tx.normalize_word, " \tVelmora\n") == "velmora"
