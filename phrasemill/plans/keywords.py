"""Keyword jobs over the landed listing table.

Each public function takes a SparkSession and a data folder holding the
Parquet tables (`event_listings`, `stop_list`, ...) and returns a DataFrame.
Jobs whose purpose includes storing an index write it into a fresh folder
under the session's checkpoint directory and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions.text import keep_word, normalize_city as normalize_city_col
from phrasemill.operators import keywords as kw
from phrasemill.operators import ranking as rk
from phrasemill.operators import serving as sv
from phrasemill.operators.ingest import ingest_listings
from phrasemill.operators.rake import score_phrases
from phrasemill.sources.schemas import ANALYTICS_COLUMNS
from phrasemill.sources.stoplist import stoplist_scan as scan_stop_lines
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_listings")


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_stop_lines(read_table(spark, data_dir, "stop_list"))


# ---------------------------------------------------------------- inputs


def stoplist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased stop words of the raw stop-word file."""
    return stop_words(spark, data_dir)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five listing columns the keyword jobs use, verbatim."""
    return listings(spark, data_dir).select(*ANALYTICS_COLUMNS)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table with every null text value replaced by one space."""
    return kw.fill_missing(listings(spark, data_dir))


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """event_id, city and the title-description-group text of every listing row."""
    return kw.concat_texts(listings(spark, data_dir))


def field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three (field, text) rows per listing row: title, group name, description."""
    return kw.field_texts(listings(spark, data_dir), ["event_name", "group_name", "description"])


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null raw city with its index key."""
    cities = listings(spark, data_dir).where(F.col("city").isNotNull()).select("city").distinct()
    return cities.select("city", normalize_city_col("city").alias("city_key"))


def city_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city key: distinct raw spellings, listing rows, smallest and largest spelling."""
    per_city = (
        listings(spark, data_dir).where(F.col("city").isNotNull())
        .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_city.groupBy(normalize_city_col("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").cast("bigint").alias("listings"),
        F.min("city").alias("shortest"),
        F.max("city").alias("longest"),
    )


# ---------------------------------------------------------------- phrases


def _field_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.field_texts(listings(spark, data_dir)).select("field", F.col("text").alias("source_text"))


def rake_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every RAKE phrase of every distinct text of each listing field, scored and ranked."""
    phrases = score_phrases(_field_rows(spark, data_dir), "source_text", ["field", "source_text"],
                            stop_words(spark, data_dir))
    return phrases.select(
        "field", F.col("source_text").alias("text"), "phrase", "score",
        F.col("rank").cast("int").alias("rank"), "rows",
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best RAKE phrases of every distinct field text."""
    phrases = score_phrases(_field_rows(spark, data_dir), "source_text", ["field", "source_text"],
                            stop_words(spark, data_dir), limit=5)
    return phrases.select(
        "field", F.col("source_text").alias("text"), "phrase", "score",
        F.col("rank").cast("int").alias("rank"), "rows",
    )


def word_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct phrase token with the weighted jobs' keep decision."""
    phrases = score_phrases(_field_rows(spark, data_dir), "source_text", ["field"], stop_words(spark, data_dir))
    tokens = phrases.select(kw.split_words().alias("word")).distinct()
    return tokens.select("word", keep_word("word").alias("keep"))


# ---------------------------------------------------------------- unweighted


def _unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.unweighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir))


def city_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, word, n): occurrences of each word in each raw city's top phrases."""
    return rk.sum_by(_unweighted(spark, data_dir), ["city", "word"], "n", "n")


def word_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, city, n): the transpose of city_word_counts."""
    return rk.sum_by(_unweighted(spark, data_dir), ["word", "city"], "n", "n")


def invert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (word, city) row per word occurrence of the unweighted jobs."""
    return kw.expand(_unweighted(spark, data_dir), ["word", "city"])


def city_word_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct raw city, all its word occurrences sorted, duplicates kept; [] for none."""
    counts = rk.sum_by(_unweighted(spark, data_dir), ["city", "word"], "n", "n")
    # A word that occurs no times gives cities without words their empty bag.
    cities = listings(spark, data_dir).where(F.col("city").isNotNull()).select("city").distinct()
    none = cities.select("city", F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("n"))
    return rk.bags(counts.unionByName(none), "city", "word", "words")


def word_city_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the raw city of each of its occurrences, sorted, duplicates kept."""
    counts = rk.sum_by(_unweighted(spark, data_dir), ["word", "city"], "n", "n")
    return rk.bags(counts, "word", "city", "cities")


def _city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.ranked_scores(_unweighted(spark, data_dir), "city", "word", "n")


def _keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rk.ranked_scores(_unweighted(spark, data_dir), "word", "city", "n")


def city_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each raw city ranked by occurrences; also stores one document per city."""
    out = run_folder(spark, "city_keywords")
    ranked = materialize(_city_ranking(spark, data_dir), os.path.join(out, "ranking"))
    cities = listings(spark, data_dir).where(F.col("city").isNotNull()).select("city")
    sv.write_documents(sv.documents(cities, ranked), os.path.join(out, "documents"))
    return ranked.select("city", "word", "score", "rank")


def city_keywords_reversed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unweighted city lists stored worst first (pos = n - rank)."""
    out = run_folder(spark, "city_keywords_reversed")
    rows = rk.reversed_list_rows(_city_ranking(spark, data_dir), "city", "word")
    return sv.write_list_table(rows, os.path.join(out, "city_words"), "city", "word")


def keyword_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cities of each word ranked by occurrences; also stores the word-to-cities list."""
    out = run_folder(spark, "keyword_cities")
    ranked = materialize(_keyword_ranking(spark, data_dir), os.path.join(out, "ranking"))
    sv.write_list_table(rk.list_rows(ranked, "word", "city"), os.path.join(out, "word_cities"), "word", "city")
    return ranked.select("word", "city", "score", "rank")


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, its cities as one ordered array without scores."""
    return rk.ordered_lists(_keyword_ranking(spark, data_dir), "word", "city", "cities")


def list_sink_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-to-cities lists appended twice to an empty table: every list doubled."""
    out = run_folder(spark, "list_sink_tail")
    path = os.path.join(out, "word_cities")
    ranked = materialize(_keyword_ranking(spark, data_dir), os.path.join(out, "ranking"))
    rows = rk.list_rows(ranked, "word", "city")
    sv.write_list_table(rows, path, "word", "city", mode="append")
    return sv.write_list_table(rows, path, "word", "city", mode="append")


def list_sink_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city rankings of the listing table, then those of a new crawl, pushed onto the heads of the stored lists."""
    out = run_folder(spark, "list_sink_head")
    path = os.path.join(out, "city_words")
    crawl = materialize(ingest_listings(read_table(spark, data_dir, "response_pages")), os.path.join(out, "listings"))
    for push, rows in enumerate([listings(spark, data_dir), crawl]):
        ranked = rk.ranked_scores(kw.unweighted_occurrences(rows, stop_words(spark, data_dir)), "city", "word", "n")
        lists = sv.push_lists(ranked, path, "city", "word", push)
    return lists


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both count maps of the single-machine job, nulls filled with ' ' first."""
    occ = kw.unweighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir), fill=True)
    occ = materialize(rk.sum_by(occ, ["city", "word"], "n", "n"), os.path.join(run_folder(spark, "keyword_counts"), "counts"))
    city_words = rk.count_map(occ.select(F.col("city").alias("key"), F.col("word").alias("item"), "n"), "key", "item")
    word_cities = rk.count_map(occ.select(F.col("word").alias("key"), F.col("city").alias("item"), "n"), "key", "item")
    return city_words.select(F.lit("city_words").alias("direction"), "key", "counts").unionByName(
        word_cities.select(F.lit("word_cities").alias("direction"), "key", "counts")
    )


# ---------------------------------------------------------------- weighted


def _weighted(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return kw.weighted_occurrences(listings(spark, data_dir), stop_words(spark, data_dir), **options)


def _weighted_ranking(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    occ = _weighted(spark, data_dir, **options)
    return rk.ranked_scores(occ, "city", "word", F.col("n") * F.col("weight"))


def union_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (city, field, word, weight) row per weighted word occurrence."""
    return kw.expand(_weighted(spark, data_dir), ["city", "field", "word", "weight"])


def field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, field, word, score): each field's weighted count before the fields are merged."""
    occ = _weighted(spark, data_dir)
    return occ.groupBy("city", "field", "word").agg(F.sum(F.col("n") * F.col("weight")).cast("double").alias("score"))


def weighted_city_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each city key ranked by 2 x title + 1.5 x group + 1 x description.

    Also stores the city documents (keys without words get []) and the
    city-to-words list table.
    """
    out = run_folder(spark, "weighted_city_keywords")
    ranked = materialize(_weighted_ranking(spark, data_dir), os.path.join(out, "ranking"))
    keys = listings(spark, data_dir).where(F.col("city").isNotNull()).select(normalize_city_col("city").alias("city"))
    sv.write_documents(sv.documents(keys, ranked), os.path.join(out, "documents"))
    sv.write_list_table(rk.list_rows(ranked, "city", "word"), os.path.join(out, "city_words"), "city", "word")
    return ranked.select("city", "word", "score", "rank")


def weighted_city_keywords_no_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted ranking from titles and group names only; stores the list table."""
    out = run_folder(spark, "weighted_city_keywords_no_desc")
    options = {"weights": {"event_name": 2.0, "group_name": 1.5}, "top_k": {}}
    ranked = materialize(_weighted_ranking(spark, data_dir, **options), os.path.join(out, "ranking"))
    sv.write_list_table(rk.list_rows(ranked, "city", "word"), os.path.join(out, "city_words"), "city", "word")
    return ranked.select("city", "word", "score", "rank")


def weighted_city_keywords_retrim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted ranking with city keys stripped again after digit removal."""
    return _weighted_ranking(spark, data_dir, retrim=True).select("city", "word", "score", "rank")


def weighted_city_keywords_as_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted index's pairs with every score recounted to 1, ranked by word."""
    pairs = _weighted(spark, data_dir).select("city", "word").distinct()
    return rk.rank_within(pairs.select("city", "word", F.lit(1.0).alias("score")), "city", "word").select(
        "city", "word", "score", "rank"
    )


def document_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored document per city key with its ranked words; [] for keys without words."""
    out = run_folder(spark, "document_sink")
    ranked = _weighted_ranking(spark, data_dir)
    keys = listings(spark, data_dir).where(F.col("city").isNotNull()).select(normalize_city_col("city").alias("city"))
    return sv.write_documents(sv.documents(keys, ranked), os.path.join(out, "documents"))


def list_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first six words (pos 0..5) of every city key's weighted list."""
    occ = _weighted(spark, data_dir)
    top = rk.top_items(occ, "city", "word", F.col("n") * F.col("weight"), sv.LIST_HEAD_STOP + 1)
    return rk.list_rows(top, "city", "word")


def list_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of words in every city key's weighted list."""
    pairs = _weighted(spark, data_dir).select("city", "word").distinct()
    return pairs.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
