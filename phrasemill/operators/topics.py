"""Topics compared over time, over distance and with one another.

A listing's topics are the words of its key phrases, by the same rule as in
the weighted city index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.text import normalize_city
from phrasemill.operators.keywords import FIELD_WEIGHTS, field_words
from phrasemill.operators.ranking import rank_within
from phrasemill.sources.workspace import materialize, run_folder

DAY_MS = 86_400_000
EARTH_KM = 6371.0
RELATED = 6


def monday(day: Column) -> Column:
    """The Monday of a day, both counted from 1970-01-01, a Thursday."""
    return day - F.pmod(day + 3, F.lit(7))


def topic_trends(listings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(city, week, word, listings, change): listings per topic and week, and the difference to the week before.

    `listings` has page_id and pos as its key, starts_ms and the listing
    columns. Weeks are UTC weeks from Monday, whatever the session's time
    zone. Listings without a city or a start are left out.
    """
    day = F.floor(F.col("starts_ms") / F.lit(DAY_MS)).try_cast("int")
    rows = listings.where("city is not null").select(
        "page_id", "pos", normalize_city("city").alias("city"), monday(day).alias("week"), *FIELD_WEIGHTS).where("week is not null")
    words = field_words(rows, ["page_id", "pos", "city", "week"], stop_words).select("page_id", "pos", "city", "week", "word").distinct()
    counts = words.groupBy("city", "week", "word").agg(F.count(F.lit(1)).alias("listings"))
    before = Window.partitionBy("city", "word").orderBy("week")
    last = F.when(F.lag("week").over(before) == F.col("week") - 7, F.lag("listings").over(before))
    return counts.select("city", F.date_from_unix_date("week").alias("week"), "word", "listings",
                         (F.col("listings") - F.coalesce(last, F.lit(0))).alias("change"))


def related_topics(listings: DataFrame, stop_words: DataFrame, top: int = RELATED) -> DataFrame:
    """(word, related, both, similarity, rank): the words that share the largest part of their listings with each word.

    Words that occur in exactly the same listings are one class and are
    compared with others once. So a long text full of words found nowhere else
    adds one class, not all pairs of its words. Equal listings are one row
    with a count. Pairs are counted before they are grouped by word, so no
    task holds all listings of a frequent word.
    """
    spark = listings.sparkSession
    folder = run_folder(spark, "related-topics")
    fields = list(FIELD_WEIGHTS)
    ident = [*fields, *[F.col(c).isNull() for c in fields]]
    keyed = listings.select(*fields, F.xxhash64(*ident).alias("h1"), F.xxhash64(*reversed(ident)).alias("h2"))
    texts = keyed.groupBy("h1", "h2").agg(*[F.first(c).alias(c) for c in fields], F.count(F.lit(1)).alias("copies"))
    words = field_words(texts, ["h1", "h2", "copies"], stop_words).select("h1", "h2", "copies", "word").distinct()
    words = materialize(words, f"{folder}/words")

    per_word = words.groupBy("word").agg(F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"),
                                         F.count(F.lit(1)).alias("texts"), F.sum("copies").alias("total"))
    same = ["x1", "x2", "texts", "total"]
    heads = per_word.groupBy(*same).agg(F.min("word").alias("head"))
    # A word's class is named by its first word by code point.
    classes = materialize(per_word.join(heads, same).select("word", "head", "total"), f"{folder}/classes")

    head_rows = words.join(classes.where("word = head").select("word", "total"), "word")
    left = head_rows.select("h1", "h2", "copies", F.col("word").alias("a"), F.col("total").alias("total_a"))
    right = head_rows.select("h1", "h2", F.col("word").alias("b"), F.col("total").alias("total_b"))
    pairs = left.join(right, ["h1", "h2"]).where("a < b").groupBy("a", "b", "total_a", "total_b").agg(F.sum("copies").alias("both"))
    similarity = (F.col("both") / (F.col("total_a") + F.col("total_b") - F.col("both"))).alias("similarity")
    pairs = materialize(pairs.select("a", "b", "both", similarity), f"{folder}/pairs")
    both_ways = pairs.union(pairs.select("b", "a", "both", "similarity"))
    # Among classes as similar, the first words come from those with the first heads.
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    others = both_ways.withColumn("k", F.row_number().over(best)).where(F.col("k") <= top).drop("k")
    own = classes.where("word = head").select(F.col("head").alias("a"), F.col("head").alias("b"), F.col("total").alias("both"),
                                              F.lit(1.0).alias("similarity"))

    members = classes.select(F.col("head").alias("b"), F.col("word").alias("related"))
    members = members.withColumn("k", F.row_number().over(Window.partitionBy("b").orderBy("related"))).where(F.col("k") <= top + 1)
    listed = others.union(own).join(members.drop("k"), "b")
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "related")
    # One more than asked for, as a word is in the list of its own class.
    listed = listed.withColumn("k", F.row_number().over(order)).where(F.col("k") <= top + 1)
    found = classes.select("word", F.col("head").alias("a")).join(listed, "a").where("word <> related")
    order = Window.partitionBy("word").orderBy(F.desc("similarity"), "related")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("word", "related", "both", "similarity", "rank")


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value): the smallest value that at least half of a key's values do not exceed.

    Equal values are counted first, so a key costs its distinct values.
    """
    counts = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    upward = Window.partitionBy(key).orderBy(value)
    total = F.sum("_n").over(Window.partitionBy(key))
    placed = counts.select(key, value, F.sum("_n").over(upward).alias("_upto"), total.alias("_all"))
    return placed.where("2 * _upto >= _all").groupBy(key).agg(F.min(value).alias(value))


def city_places(listings: DataFrame) -> DataFrame:
    """(city, longitude, lattitude): each city key's median coordinates, without those that are missing, impossible or 0, 0."""
    valid = "longitude between -180 and 180 and lattitude between -90 and 90 and not (longitude = 0 and lattitude = 0)"
    rows = listings.where("city is not null").where(valid).select(normalize_city("city").alias("city"), "longitude", "lattitude")
    return medians(rows, "city", "longitude").join(medians(rows, "city", "lattitude"), "city")


def _xyz(lon: Column, lat: Column) -> list[Column]:
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.cos(lat) * F.cos(lon) * EARTH_KM, F.cos(lat) * F.sin(lon) * EARTH_KM, F.sin(lat) * EARTH_KM]


def places_within(places: DataFrame, km: float) -> DataFrame:
    """(city, other): all pairs of places at most `km` apart on the sphere, each with itself.

    Places lie in cubes of that edge length in space, so near ones are in the
    same or a neighbouring cube, also at the poles and across the 180th meridian.
    """
    points = places.select("city", F.array(*_xyz(F.col("longitude"), F.col("lattitude"))).alias("at"))
    points = points.withColumn("cube", F.transform("at", lambda c: F.floor(c / F.lit(km))))
    around = points.select("city", "at", "cube")
    for axis in range(3):
        own = F.get("cube", F.lit(axis))
        around = around.withColumn(f"c{axis}", F.explode(F.array(own - 1, own, own + 1)))
    others = points.select(F.col("city").alias("other"), F.col("at").alias("there"), *[F.get("cube", F.lit(k)).alias(f"c{k}") for k in range(3)])
    chord = F.sqrt(F.aggregate(F.zip_with("at", "there", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    arc = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0)))
    return around.join(others, ["c0", "c1", "c2"]).where((arc <= km) | (F.col("city") == F.col("other"))).select("city", "other")


def nearby_topics(scores: DataFrame, cities: DataFrame, places: DataFrame, km: float = 100.0) -> DataFrame:
    """(city, word, score, cities, rank): topics ranked by their scores in all cities within `km`.

    `scores` has (city, word, score), `cities` all city keys. A city without a
    place is near itself only.
    """
    alone = cities.join(places, "city", "left_anti").select("city", F.col("city").alias("other"))
    near = places_within(places, km).union(alone)
    sums = near.join(scores.withColumnRenamed("city", "other"), "other").groupBy("city", "word").agg(
        F.sum("score").alias("score"), F.count(F.lit(1)).alias("cities"))
    return rank_within(sums, "city", "word").select("city", "word", "score", "cities", "rank")
