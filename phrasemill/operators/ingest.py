"""From received response pages to the clean 16-column listing table.

The crawl asks for pages 0, 1, 2, ... of each city line until a stop page.
Responses can arrive twice (retries) and out of order, so the ingest first
picks one version per (city_pos, page_no), then replays the sequential crawl
on page metadata only: that step never moves page bodies, so a city line with
a huge share of the pages costs one small row per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasemill.functions.text import clean_description, clean_text
from phrasemill.sources.pages import decode_good_pages, decode_pages, exploded, has_key, page_flags
from phrasemill.sources.schemas import LISTING_COLUMNS
from phrasemill.sources.workspace import materialize, run_folder

GROUP_COLUMNS = ["group_id", "group_name", "group_desc", "group_lon", "group_lat", "group_urlname"]
VENUE_COLUMNS = ["venue_id", "country", "city", "address", "location", "longitude", "lattitude"]
KEY_COLUMNS = ["city_pos", "page_no", "pos"]


def latest_versions(decoded: DataFrame) -> DataFrame:
    """One row per (city_pos, page_no): the latest fetched_at, ties to the larger page_id."""
    columns = ["fetched_at", "page_id", "is_stop", "is_json", "has_problem", "n_results"]
    best = F.max(F.struct(*[c for c in columns if c in decoded.columns]))
    return (
        decoded.where(F.col("page_no") >= 0)
        .groupBy("city_pos", "page_no")
        .agg(best.alias("v"))
        .select("city_pos", "page_no", "v.*")
    )


def crawl_runs(decoded: DataFrame) -> DataFrame:
    """Each chosen page with its place in the sequential crawl of its city line.

    `in_run` marks pages 0, 1, ... without a gap up to and including the first
    stop page; `used` marks the pages of the run before that stop page, the
    ones whose listings are ingested.
    """
    versions = latest_versions(decoded)
    line = Window.partitionBy("city_pos").orderBy("page_no")
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("is_stop").cast("int")
    return versions.select(
        "*",
        (F.col("page_no") == F.row_number().over(line) - 1).alias("_contiguous"),
        F.coalesce(F.sum(stop).over(before), F.lit(0)).alias("_stops_before"),
    ).select(
        *versions.columns,
        (F.col("_contiguous") & (F.col("_stops_before") == 0)).alias("in_run"),
        (F.col("_contiguous") & (F.col("_stops_before") == 0) & ~F.col("is_stop")).alias("used"),
    )


def flatten_listing(listing: Column) -> list[Column]:
    """The 16 clean listing columns of a parsed listing struct, in file order.

    Text fields lose non-ASCII characters and commas; the description is also
    made single-line and stripped of markup. A listing without group or venue
    has all of that object's columns null; a group without `who` gives ''.
    """
    g = listing["group"]
    v = listing["venue"]
    cols = {
        "event_id": clean_text(listing["id"]),
        "event_name": clean_text(listing["name"]),
        "description": clean_description(listing["description"]),
        "venue_id": v["id"],
        "country": clean_text(v["localized_country_name"]),
        "city": clean_text(v["city"]),
        "address": clean_text(v["address_1"]),
        "location": clean_text(v["name"]),
        "longitude": v["lon"],
        "lattitude": v["lat"],
        "group_id": g["id"],
        "group_name": clean_text(g["name"]),
        "group_desc": F.when(g.isNotNull(), F.coalesce(clean_text(g["who"]), F.lit(""))),
        "group_lon": g["group_lon"],
        "group_lat": g["group_lat"],
        "group_urlname": clean_text(g["urlname"]),
    }
    return [cols[c].alias(c) for c in LISTING_COLUMNS]


def page_listings(decoded: DataFrame, body_keys: bool = False) -> DataFrame:
    """Flattened listings of every good page, all versions.

    page_id, city_pos, page_no, pos, the 16 columns, the page's fetched_at
    and starts_ms, the event's start in milliseconds since 1970 (null unless
    it is a whole number). With body_keys, `keys` has the names that each
    listing's JSON object has.
    """
    rows = exploded(decoded, "page_id", "city_pos", "page_no", "fetched_at", body_keys=body_keys)
    keys = ["keys"] if body_keys else []
    place = F.col("pos").cast("int").alias("pos")
    time = F.col("listing.time")
    starts = F.when(time.rlike(r"\A-?[0-9]+\z"), time.try_cast("bigint")).alias("starts_ms")
    return rows.select("page_id", "city_pos", "page_no", place, *flatten_listing(F.col("listing")), "fetched_at", starts, *keys)


def _used_pages(pages: DataFrame) -> DataFrame:
    """The decoded pages that a sequential crawl would have used; the others are dropped unparsed."""
    used = crawl_runs(page_flags(pages)).where("used").select("page_id")
    return decode_good_pages(pages.join(used, "page_id", "left_semi"))


def ingest_listings(pages: DataFrame) -> DataFrame:
    """Clean listing rows of the pages a sequential crawl would have used.

    Key (city_pos, page_no, pos), then the 16 listing columns. Every listing of
    a used page stays, repeated listings included.
    """
    return page_listings(_used_pages(pages)).select(*KEY_COLUMNS, *LISTING_COLUMNS)


def ingest_listings_carry_forward(pages: DataFrame) -> DataFrame:
    """The ingest with missing fields inherited from the previous listing of the city line.

    Within one city_pos, in (page_no, pos) order, a listing without id, name
    or description takes the latest earlier value of that field; one without
    group (venue) takes all group (venue) columns of the latest earlier
    listing that had one. A key whose value is null counts as present.
    Nothing carries across city lines.

    The carry runs in two levels so that a city line with most of the
    listings is never one task: inside each page (at most a page of rows),
    and across pages on one summary row per page.
    """
    rows = page_listings(_used_pages(pages), body_keys=True)
    # A struct marks a present field, also one whose value is null.
    fields = {
        "id": ["event_id"],
        "name": ["event_name"],
        "description": ["description"],
        "group": GROUP_COLUMNS,
        "venue": VENUE_COLUMNS,
    }
    carried = {k: F.when(has_key(k), F.struct(*columns)) for k, columns in fields.items()}
    vals = rows.select(*KEY_COLUMNS, *[v.alias(k) for k, v in carried.items()])
    vals = materialize(vals, run_folder(pages.sparkSession, "carry-forward"))

    in_page = Window.partitionBy("city_pos", "page_no").orderBy("pos")
    earlier_in_page = in_page.rowsBetween(Window.unboundedPreceding, -1)
    local = vals.select(
        *KEY_COLUMNS,
        *[F.col(k).alias(f"{k}_own") for k in carried],
        *[F.last(k, ignorenulls=True).over(earlier_in_page).alias(f"{k}_local") for k in carried],
    )

    # Last present value of each field on each page, then carried over pages.
    page_last = vals.groupBy("city_pos", "page_no").agg(
        *[F.max_by(k, F.when(F.col(k).isNotNull(), F.col("pos"))).alias(k) for k in carried]
    )
    over_pages = Window.partitionBy("city_pos").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    page_carry = page_last.select(
        "city_pos",
        "page_no",
        *[F.last(k, ignorenulls=True).over(over_pages).alias(f"{k}_prev") for k in carried],
    )

    joined = local.join(page_carry, ["city_pos", "page_no"], "left")
    filled = {k: F.coalesce(f"{k}_own", f"{k}_local", f"{k}_prev") for k in carried}
    out = joined.select(*KEY_COLUMNS, *[v.alias(k) for k, v in filled.items()])
    flat = {c: F.col(k)[c] for k, columns in fields.items() for c in columns}
    return out.select(*KEY_COLUMNS, *[flat[c].alias(c) for c in LISTING_COLUMNS])


def newest_listings(rows: DataFrame) -> DataFrame:
    """One whole row per event_id: the latest fetched_at, then the larger page_id, then the larger pos.

    Rows whose event_id is null or '' cannot be matched and all stay. Only ids
    and places are grouped; texts move once, in the join back.
    """
    known = F.col("event_id") != ""
    newest = rows.where(known).groupBy("event_id").agg(F.max(F.struct("fetched_at", "page_id", "pos")).alias("v"))
    kept = rows.where(known).join(newest.select("v.page_id", "v.pos"), ["page_id", "pos"], "left_semi")
    return kept.unionByName(rows.where(~known | F.col("event_id").isNull()))


def crawl_resume_points(cities: DataFrame, pages: DataFrame) -> DataFrame:
    """How the crawl of every city line ended and where a restart continues, from the received pages."""
    return resume_points(cities, decode_pages(pages))


def resume_points(cities: DataFrame, decoded: DataFrame) -> DataFrame:
    """How the crawl of every city line ended and where a restart continues.

    status is 'done' (the run ends on an empty or count-less JSON page),
    'refused' (a problem key), 'broken' (not a JSON object), 'open' (no stop
    page yet) or 'pending' (no page 0). next_page is the page after the run
    for 'open', 0 for 'pending', else null.
    """
    runs = crawl_runs(decoded).where("in_run")
    kind = (
        F.when(~F.col("is_stop"), F.lit(None))
        .when(~F.col("is_json"), "broken")
        .when(F.col("has_problem"), "refused")
        .otherwise("done")
    )
    per_line = runs.groupBy("city_pos").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("n_results"), F.lit(0))).alias("listings"),
        F.max(kind).alias("stop_kind"),
        F.max("page_no").alias("last_page"),
    )
    lines = cities.select("city_pos", "city", "state")
    j = lines.join(per_line, "city_pos", "left")
    status = (
        F.when(F.col("pages").isNull(), "pending")
        .when(F.col("stop_kind").isNull(), "open")
        .otherwise(F.col("stop_kind"))
    )
    next_page = (
        F.when(F.col("pages").isNull(), F.lit(0))
        .when(F.col("stop_kind").isNull(), F.col("last_page") + 1)
        .cast("int")
    )
    return j.select(
        "city_pos",
        "city",
        "state",
        status.alias("status"),
        next_page.alias("next_page"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
    )


def crawl_outcomes(resume_points: DataFrame) -> DataFrame:
    """Lines, pages and listings per crawl status."""
    return resume_points.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("pages").cast("bigint").alias("pages"),
        F.sum("listings").cast("bigint").alias("listings"),
    )


def stale_lines(cities: DataFrame, pages: DataFrame, as_of_micros: int | None, max_age_seconds: int) -> DataFrame:
    """City lines due for a re-crawl: no response yet, or none newer than `max_age_seconds`.

    (city_pos, city, state, last_fetched, idle_seconds): last_fetched is the
    newest response of the line (null when it has none) and idle_seconds
    the whole seconds from it to `as_of_micros` (microseconds since the
    epoch; null when the line has no response). Responses
    are reduced to one row per line before the join with the city file.
    """
    last = pages.groupBy("city_pos").agg(F.max("fetched_at").alias("last_fetched"))
    idle = (F.lit(as_of_micros).cast("bigint") - F.unix_micros("last_fetched")) / F.lit(1000000)
    lines = cities.select("city_pos", "city", "state").join(last, "city_pos", "left")
    return lines.select(
        "city_pos", "city", "state", "last_fetched", F.floor(idle).cast("bigint").alias("idle_seconds")
    ).where(F.col("last_fetched").isNull() | (F.col("idle_seconds") >= max_age_seconds))

def page_retries(decoded: DataFrame) -> DataFrame:
    """Pages received more than once: versions, the chosen one, and listings it lost.

    One row per (city_pos, page_no) with at least two responses. The chosen
    version is the one the ingest uses (latest fetched_at, then larger
    page_id). lost_results is how many fewer listings it holds than the
    fullest version (0 when a non-JSON or refused version is counted as
    holding none).
    """
    n = F.coalesce(F.col("n_results"), F.lit(0))
    return (
        decoded.where(F.col("page_no") >= 0)
        .groupBy("city_pos", "page_no")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.struct("fetched_at", "page_id", n.alias("n"))).alias("_chosen"),
            F.max(n).alias("max_results"),
        )
        .where(F.col("versions") > 1)
        .select(
            "city_pos",
            "page_no",
            "versions",
            F.col("_chosen.page_id").alias("chosen_page_id"),
            F.col("_chosen.n").cast("int").alias("chosen_results"),
            F.col("max_results").cast("int").alias("max_results"),
            (F.col("max_results") - F.col("_chosen.n")).cast("int").alias("lost_results"),
        )
    )
