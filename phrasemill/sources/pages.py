"""Decoding received API response pages.

A response body is normally a JSON object with `results` and `meta`; a
refusal has a `problem` key, and some bodies are cut off or not JSON at all.
Decoding never fails on a bad body: it is flagged instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.sources.schemas import PAGE_SCHEMA

PAGE_KEYS = ["page_id", "city_pos", "page_no", "fetched_at"]


# A key that no body has; it shows whether a body ends where its first JSON value ends.
_AFTER = "after the body"


def _is_json_object(body: Column) -> Column:
    # Spark's JSON functions ignore what follows the first value. Behind the
    # body, another key is only found if the body is that value and no more.
    around = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit(f',"{_AFTER}":0}}')))
    whole = F.coalesce(around == F.array(F.lit("body"), F.lit(_AFTER)), F.lit(False))
    return F.json_object_keys(body).isNotNull() & whole


def page_flags(pages: DataFrame) -> DataFrame:
    """What the sequential crawl looks at, without parsing any listing: is_json, has_problem and is_stop."""
    body = F.col("body")
    flags = pages.select(
        *PAGE_KEYS,
        _is_json_object(body).alias("is_json"),
        F.coalesce(F.array_contains(F.json_object_keys(body), "problem"), F.lit(False)).alias("has_problem"),
        F.coalesce(F.from_json(body, "meta struct<count: bigint>")["meta"]["count"], F.lit(0)).alias("count"),
    )
    problem = F.col("is_json") & F.col("has_problem")
    stop = ~F.col("is_json") | F.col("has_problem") | (F.col("count") == 0)
    return flags.select(*PAGE_KEYS, "is_json", problem.alias("has_problem"), stop.alias("is_stop"))


def decode_good_pages(pages: DataFrame) -> DataFrame:
    """The listings of pages that are known to be JSON objects without a problem key, in the columns of `decode_pages`."""
    parsed = F.from_json("body", PAGE_SCHEMA)["results"]
    keys = F.from_json("body", "results array<map<string, string>>")["results"]
    return pages.select(
        *PAGE_KEYS, F.lit(True).alias("is_json"), F.lit(False).alias("has_problem"), parsed.alias("results"),
        F.coalesce(F.transform(keys, lambda k: F.map_keys(k)), F.array().cast("array<array<string>>")).alias("result_keys"),
    )


def decode_pages(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Page fields of every response: flags, `meta.count`, and parsed results.

    Adds is_json, has_problem (key presence, whatever the value), problem,
    meta_count, n_results, `results` (the parsed listing structs) and `result_keys` (the
    names in each listing) to the page key columns. The stop flag of the sequential crawl is `is_stop`: a
    body that is not a JSON object, has a problem key, or has no positive
    meta.count ends the crawl of its city line.
    """
    body = F.col(body_col)
    keys = F.json_object_keys(body)
    is_json = _is_json_object(body)
    parsed = F.from_json(body, PAGE_SCHEMA)
    listings = F.from_json(body, "results array<map<string, string>>")["results"]
    result_keys = F.transform(listings, lambda listing: F.map_keys(listing))
    out = pages.select(
        *[c for c in PAGE_KEYS if c in pages.columns],
        is_json.alias("is_json"),
        (is_json & F.array_contains(keys, "problem")).alias("has_problem"),
        F.when(is_json, parsed["problem"]).alias("problem"),
        F.when(is_json, parsed["meta"]["count"]).alias("meta_count"),
        F.when(is_json, parsed["results"]).alias("results"),
        F.coalesce(result_keys, F.array().cast("array<array<string>>")).alias("result_keys"),
    )
    return out.select(
        "*",
        F.when(F.col("results").isNotNull(), F.size("results")).alias("n_results"),
        (
            ~F.col("is_json")
            | F.col("has_problem")
            | F.col("meta_count").isNull()
            | (F.col("meta_count") == 0)
        ).alias("is_stop"),
    )


def page_decode(pages: DataFrame) -> DataFrame:
    """One row per response with its decoded page fields."""
    return decode_pages(pages).select(
        "page_id",
        "city_pos",
        "page_no",
        "is_json",
        "has_problem",
        "problem",
        "meta_count",
        F.col("n_results").cast("int").alias("n_results"),
    )


def good_pages(pages: DataFrame) -> DataFrame:
    """Responses that are JSON objects without a problem key, every version kept."""
    d = decode_pages(pages)
    return d.where(d.is_json & ~d.has_problem).select("page_id", "city_pos", "page_no", "fetched_at")


def exploded(decoded: DataFrame, *columns: str, body_keys: bool = False) -> DataFrame:
    """One row per listing of every good page: the given columns, pos and the parsed `listing`.

    With body_keys, `keys` has the names that the listing's JSON object has,
    also those whose value is null. This parses the bodies once more.
    """
    good = decoded.where(F.col("is_json") & ~F.col("has_problem"))
    if not body_keys:
        return good.select(*columns, F.posexplode("results").alias("pos", "listing"))
    both = good.select(*columns, F.posexplode(F.arrays_zip("results", "result_keys")).alias("pos", "both"))
    return both.select(*columns, "pos", F.col("both.results").alias("listing"), F.col("both.result_keys").alias("keys"))


def has_key(name: str) -> Column:
    return F.coalesce(F.array_contains("keys", name), F.lit(False))


def raw_results(pages: DataFrame) -> DataFrame:
    """The raw id, name and description of every listing, and whether it has a group and a venue key."""
    lst = F.col("listing")
    return exploded(decode_pages(pages), "page_id", body_keys=True).select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        lst["id"].alias("id"),
        lst["name"].alias("name"),
        lst["description"].alias("description"),
        has_key("group").alias("has_group"),
        has_key("venue").alias("has_venue"),
    )
