"""Serving jobs: build the dashboard's tables and answer its logged requests.

The dashboard shows the first six words of a city's weighted list
(`/findevents`), the first six cities of a word's list (`/findcities`) and a
city's stored document (`/:msg`). These jobs build those tables and answer
the request log with joins.

The dashboard's index has one lasting place, which `dashboard_index` names for
every session. The lookup jobs ask the index of a data folder's own listing
table. It is stored, too, and built anew only when that table or the stop list
has changed, so a lookup extracts no phrases.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions.text import normalize_city, normalize_word as normalize_word_col
from phrasemill.operators import ingest as ig
from phrasemill.operators import keywords as kw
from phrasemill.operators import ranking as rk
from phrasemill.operators import serving as sv
from phrasemill.plans.keywords import listings, stop_words
from phrasemill.sources.schemas import LISTING_COLUMNS
from phrasemill.sources.tables import read_table, table_path
from phrasemill.sources.versions import VersionedFolder, content_label, lasting_folder
from phrasemill.sources.workspace import materialize, run_folder

ROUTE_TOPICS = "/findevents"
ROUTE_CITIES = "/findcities"
ROUTE_DOCUMENT = "/:msg"

# Part of a stored index's label; a new number makes every index be built anew after a change of its rules or layout.
INDEX_FORMAT = 1
INDEX_TABLES = {
    "word_cities": "word string, pos int, city string, bucket int",
    "city_words": "city string, pos int, word string, bucket int",
    "documents": "city string, events array<string>, bucket int",
}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def weighted_scores(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """(city, word, score) of the weighted index, without ranks."""
    occ = kw.weighted_occurrences(rows, stops)
    return occ.groupBy("city", "word").agg(F.sum(F.col("n") * F.col("weight")).cast("double").alias("score"))


def weighted_ranking(rows: DataFrame, stops: DataFrame, cluster: Column | None = None) -> DataFrame:
    """(city, word, score, rank) of the weighted index over listing rows."""
    occ = kw.weighted_occurrences(rows, stops)
    return rk.ranked_scores(occ, "city", "word", F.col("n") * F.col("weight"), cluster)


def keyword_ranking(rows: DataFrame, stops: DataFrame, cluster: Column | None = None) -> DataFrame:
    """(word, city, score, rank) of the unweighted inverted index over listing rows."""
    return rk.ranked_scores(kw.unweighted_occurrences(rows, stops), "word", "city", "n", cluster)


def city_keys(rows: DataFrame) -> DataFrame:
    """Distinct city keys of the listing rows with a city."""
    return rows.where(F.col("city").isNotNull()).select(normalize_city("city").alias("city")).distinct()


def build_serving_index(rows: DataFrame, stops: DataFrame, out_dir: str) -> None:
    """Write everything the dashboard reads under `out_dir`, replacing earlier output.

    Writes `word_cities` (word -> ranked cities), `city_words` (city key ->
    ranked words) and `documents` (one per city key, [] for keys without
    words). Each ranking goes straight into its list table, and the documents
    are made from the stored lists.
    """
    by_word = keyword_ranking(rows, stops, sv.index_bucket("word"))
    sv.write_clustered(rk.list_rows(by_word, "word", "city"), os.path.join(out_dir, "word_cities"), "word", "pos")
    by_city = weighted_ranking(rows, stops, sv.index_bucket("city"))
    city_words = sv.write_clustered(rk.list_rows(by_city, "city", "word"), os.path.join(out_dir, "city_words"), "city", "pos")
    documents = sv.documents(city_keys(rows), city_words.withColumnRenamed("pos", "rank"))
    documents = documents.repartition(sv.INDEX_BUCKETS, sv.index_bucket("city"))
    sv.write_clustered(documents, os.path.join(out_dir, "documents"), "city")


def list_tables(index: VersionedFolder) -> DataFrame:
    """Both list tables of the published index as (index, key, pos, value)."""

    def rows(name: str, key: str, value: str) -> DataFrame:
        stored = index.table(name, INDEX_TABLES[name])
        return stored.select(F.lit(name).alias("index"), F.col(key).alias("key"), "pos", F.col(value).alias("value"))

    return rows("word_cities", "word", "city").unionByName(rows("city_words", "city", "word"))


def dashboard_index(spark: SparkSession, place: str | None = None) -> VersionedFolder:
    """The index the dashboard reads, by default in the lasting folder `dashboard-index`."""
    return VersionedFolder(spark, place or lasting_folder(spark, "dashboard-index"))


def _publish_listings(index: VersionedFolder, data_dir: str) -> None:
    rows, stops = listings(index.spark, data_dir), stop_words(index.spark, data_dir)
    index.publish(lambda folder: build_serving_index(rows, stops, folder))


def _publish_pages(index: VersionedFolder, data_dir: str) -> None:
    spark = index.spark
    pages, stops = read_table(spark, data_dir, "response_pages"), stop_words(spark, data_dir)

    def build(folder: str) -> None:
        ig.ingest_listings(pages).write.mode("overwrite").parquet(f"{folder}/listings")
        build_serving_index(spark.read.parquet(f"{folder}/listings").select(*LISTING_COLUMNS), stops, folder)

    index.publish(build)


# ---------------------------------------------------------------- builds


def serving_index_build(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Nightly build of both serving lists and the city documents from the listing table.

    The build replaces the dashboard's index; returned are its two lists.
    """
    index = dashboard_index(spark, place)
    _publish_listings(index, data_dir)
    index.keep_only_current()
    return list_tables(index)


def pages_to_serving_index(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """From raw responses straight to the dashboard's index; the ingested listings are stored beside it."""
    index = dashboard_index(spark, place)
    _publish_pages(index, data_dir)
    index.keep_only_current()
    return list_tables(index)


def dashboard_refresh(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Replace the stored index by that of a new crawl and answer the request log from it.

    Returns (request_id, route, answer): an array of the first six list
    values, or all words of a city's document. Requests that find nothing get
    an empty array.
    """
    index = dashboard_index(spark, place)
    _publish_listings(index, data_dir)
    _publish_pages(index, data_dir)
    index.keep_only_current()
    requests = _requests(spark, data_dir)
    asked = requests.select("param")
    found = {name: sv.rows_that_can_match(index.table(name, schema), asked) for name, schema in INDEX_TABLES.items()}
    answers = sv.answer_log(requests, {
        ROUTE_TOPICS: sv.list_heads(found["city_words"], "city", "word"),
        ROUTE_CITIES: sv.list_heads(found["word_cities"], "word", "city"),
        ROUTE_DOCUMENT: found["documents"].toDF("key", "answer"),
    })
    # Stored apart, so that the next refresh does not change these answers.
    return materialize(answers, run_folder(spark, "dashboard_answers"))


def index_release(spark: SparkSession, data_dir: str, place: str | None = None) -> DataFrame:
    """Publish a new crawl's index beside the one before and report what changes for the dashboard's readers.

    One row per index, key and value that only one version shows, or that both
    show at different positions: (index, key, value, old_pos, new_pos). Both
    versions stay stored, and `VersionedFolder.go_back` returns to the first.
    """
    index = VersionedFolder(spark, place or lasting_folder(spark, "index-releases"))
    _publish_listings(index, data_dir)
    old = list_tables(index)
    _publish_pages(index, data_dir)
    return materialize(sv.changed_heads(old, list_tables(index)), run_folder(spark, "index_changes"))


def city_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a newly ingested batch into the stored city-to-words list, per city key."""
    out = run_folder(spark, "city_index_upsert")
    path = os.path.join(out, "city_words")
    stops = stop_words(spark, data_dir)
    stored_rows = listings(spark, data_dir)
    stored = materialize(weighted_ranking(stored_rows, stops), os.path.join(out, "_stored_ranking"))
    sv.write_keyed_lists(rk.list_rows(stored, "city", "word"), city_keys(stored_rows), path, "city", "word")

    batch_rows = materialize(ig.ingest_listings(read_table(spark, data_dir, "response_pages")),
                             os.path.join(out, "batch_listings"))
    batch = weighted_ranking(batch_rows, stops)
    return sv.upsert_keyed_lists(rk.list_rows(batch, "city", "word"), city_keys(batch_rows), path, "city", "word")


# ---------------------------------------------------------------- lookups


def normalize_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted topic words, trimmed and lower-cased like the indexed words."""
    reqs = sv.requests_for(_requests(spark, data_dir), ROUTE_CITIES).where(F.col("param").isNotNull())
    return reqs.select("request_id", "param", normalize_word_col("param").alias("word"))


def city_words_head(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """(city, pos, word) for pos 0..5 of the weighted lists, with a partial top-k."""
    occ = kw.weighted_occurrences(rows, stops)
    top = rk.top_items(occ, "city", "word", F.col("n") * F.col("weight"), sv.LIST_HEAD_STOP + 1)
    return rk.list_rows(top, "city", "word")


def listing_index(spark: SparkSession, data_dir: str) -> VersionedFolder:
    """The stored index of a folder's listing table, built if that table or the stop list has changed since."""
    index = VersionedFolder(spark, lasting_folder(spark, f"listing-index/{zlib.crc32(data_dir.encode()):08x}"))
    label = content_label(spark, [table_path(data_dir, name) for name in ("event_listings", "stop_list")])
    label = f"{label}x{INDEX_FORMAT}x{sv.INDEX_BUCKETS}"
    if index.label() != label:
        rows, stops = listings(spark, data_dir), stop_words(spark, data_dir)
        index.publish(lambda folder: build_serving_index(rows, stops, folder), label)
    return index


def _stored(spark: SparkSession, data_dir: str, name: str, asked: DataFrame | None = None) -> DataFrame:
    """A table of the stored index, or only its part that can match the keys asked for."""
    table = listing_index(spark, data_dir).table(name, INDEX_TABLES[name])
    return table.drop("bucket") if asked is None else sv.rows_that_can_match(table, asked)


def find_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-topics requests answered with the first six words of the city's list, matched verbatim."""
    reqs = sv.requests_for(_requests(spark, data_dir), ROUTE_TOPICS)
    return sv.answer_from_lists(reqs, _stored(spark, data_dir, "city_words", reqs.select("param")), "city", "word")


def find_keywords_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-topics requests with the submitted city normalised like the index keys."""
    reqs = sv.requests_for(_requests(spark, data_dir), ROUTE_TOPICS)
    lists = _stored(spark, data_dir, "city_words", reqs.select(normalize_city("param").alias("param")))
    return sv.answer_from_lists(reqs, lists, "city", "word", normalize=normalize_city)


def find_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-cities requests answered with the first six cities of the word's list."""
    reqs = sv.requests_for(_requests(spark, data_dir), ROUTE_CITIES)
    return sv.answer_from_lists(reqs, _stored(spark, data_dir, "word_cities", reqs.select("param")), "word", "city")


def find_city_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-page requests answered with the stored document of exactly that city."""
    reqs = sv.requests_for(_requests(spark, data_dir), ROUTE_DOCUMENT)
    return sv.answer_from_documents(reqs, _stored(spark, data_dir, "documents", reqs.select("param")))


def answered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(route, key) for every key that has an answer on that route: the first entry of every list, and the documents."""
    first = {ROUTE_TOPICS: ("city_words", "city"), ROUTE_CITIES: ("word_cities", "word")}
    lists = [_stored(spark, data_dir, table).where("pos = 0").select(F.lit(route).alias("route"), F.col(key).alias("key"))
             for route, (table, key) in first.items()]
    documents = _stored(spark, data_dir, "documents").select(F.lit(ROUTE_DOCUMENT).alias("route"), F.col("city").alias("key"))
    return lists[0].unionByName(lists[1]).unionByName(documents)


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted cities and words that find nothing, counted per route and param."""
    return sv.lookup_misses(_requests(spark, data_dir), answered_keys(spark, data_dir))


def request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and UTC day: distinct requests, how many found an answer, how many missed."""
    return sv.request_volume(_requests(spark, data_dir), answered_keys(spark, data_dir))


def weekly_topic_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC week and word: top-topics requests whose answer showed the word, and how many cities."""
    reqs = _requests(spark, data_dir).where(F.col("route") == ROUTE_TOPICS)
    shown = sv.topic_impressions(reqs, _stored(spark, data_dir, "city_words", reqs.select("param")), "city", "word")
    return shown.withColumnRenamed("keys", "cities")
