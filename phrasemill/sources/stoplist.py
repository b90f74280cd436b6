"""The stop-word file: words that end a key phrase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.functions.text import strip_ws


def stoplist_scan(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Stop words of a raw stop-word file, one row per distinct word.

    A line that is empty, only white space, or whose first non-blank character
    is '#' is skipped. Every other line is split on runs of white space and
    each piece, lower-cased, is a stop word.
    """
    body = strip_ws(F.col(line_col))
    kept = lines.select(body.alias("body")).where((F.col("body") != "") & ~F.col("body").startswith("#"))
    words = kept.select(F.explode(F.split("body", r"[ \t\n\x0B\f\r]+")).alias("word"))
    return words.select(F.lower("word").alias("word")).where(F.col("word") != "").distinct()


def read_stop_words(path: str, spark) -> DataFrame:
    """Stop words of a plain text file, one or more words per line."""
    return stoplist_scan(spark.read.text(path), line_col="value")
