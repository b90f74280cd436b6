"""Estimates of the keyword indexes that stay cheap at very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators import keywords as kw
from phrasemill.operators import sketches as sk
from phrasemill.plans.keywords import listings, stop_words

TOP_WORDS = 10


def approx_city_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten best weighted words per city key, with bounded ranking work."""
    occ = kw.weighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir))
    scores = occ.groupBy("city", "word").agg(F.sum(F.col("n") * F.col("weight")).cast("double").alias("est_score"))
    return sk.top_k(scores, "city", "word", "est_score", TOP_WORDS)


def approx_city_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct topic words of every city key."""
    occ = kw.weighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir)).select("city", "word")
    return sk.distinct_estimate(occ, "city", "word", "est_words")


def approx_keyword_city_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct raw cities each word occurs in."""
    occ = kw.unweighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir)).select("word", "city")
    return sk.distinct_estimate(occ, "word", "city", "est_cities")
