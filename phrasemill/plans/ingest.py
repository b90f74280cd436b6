"""Ingest jobs: from the crawl's city file and raw responses to the listing table.

Each public function takes a SparkSession and the data folder holding the
Parquet tables (`crawl_cities`, `response_pages`, `event_listings`) and
returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.functions import text as tx
from phrasemill.operators import ingest as ig
from phrasemill.sources import listings_csv as lc
from phrasemill.sources import pages as pg
from phrasemill.sources.schemas import LISTING_COLUMNS
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_pages")


def seed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl's city file as the crawl reads it: first two fields, verbatim."""
    return read_table(spark, data_dir, "crawl_cities").select("city_pos", "city", "state")


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with its page fields; bad bodies are flagged, never fatal."""
    return pg.page_decode(_pages(spark, data_dir))


def good_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that are JSON objects without a problem key, every version."""
    return pg.good_pages(_pages(spark, data_dir))


def explode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw row per listing object of every good page."""
    return pg.raw_results(_pages(spark, data_dir))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.raw_results(_pages(spark, data_dir))


def drop_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing titles with every non-ASCII character deleted."""
    return _raw(spark, data_dir).select("page_id", "pos", tx.drop_non_ascii("name").alias("name_ascii"))


def replace_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing titles with each comma turned into one space."""
    return _raw(spark, data_dir).select("page_id", "pos", tx.replace_commas("name").alias("name_clean"))


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw descriptions made single-line: LF becomes a space, CR vanishes."""
    return _raw(spark, data_dir).select(
        "page_id", "pos", tx.flatten_newlines("description").alias("description_flat")
    )


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw descriptions reduced to their HTML text nodes."""
    return _raw(spark, data_dir).select("page_id", "pos", tx.strip_html("description").alias("description_text"))


def flatten_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing of every good page projected onto the 16 clean columns."""
    rows = ig.page_listings(pg.decode_pages(_pages(spark, data_dir)))
    return rows.select("page_id", "pos", *LISTING_COLUMNS)


def _ingest(spark: SparkSession, data_dir: str, job: str, carry_forward: bool) -> DataFrame:
    out = run_folder(spark, job)
    pages = _pages(spark, data_dir)
    rows = ig.ingest_listings_carry_forward(pages) if carry_forward else ig.ingest_listings(pages)
    landed = materialize(rows, os.path.join(out, "listings"))
    lc.write_listing_csv(landed, os.path.join(out, "listings_csv"))
    return landed


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing rows of the pages a sequential crawl used; also written as the flat CSV."""
    return _ingest(spark, data_dir, "ingest_listings", carry_forward=False)


def ingest_listings_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest with missing fields inherited within a city line; also written as CSV."""
    return _ingest(spark, data_dir, "ingest_listings_carry_forward", carry_forward=True)


def _csv_of_ingest(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    out = run_folder(spark, job)
    path = os.path.join(out, "listings_csv")
    lc.write_listing_csv(ig.ingest_listings(_pages(spark, data_dir)), path)
    return out, path


def listing_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ingested listings as the flat CSV and return the files read back."""
    _, path = _csv_of_ingest(spark, data_dir, "listing_csv_sink")
    return lc.listing_csv_scan(spark, path)


def listing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat listing CSV with every column a string."""
    _, path = _csv_of_ingest(spark, data_dir, "listing_csv_scan")
    return lc.listing_csv_scan(spark, path)


def listing_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat listing CSV with declared types; unparsable rows are quarantined."""
    out, path = _csv_of_ingest(spark, data_dir, "listing_typed_scan")
    rows, _ = lc.listing_typed_scan(spark, path, os.path.join(out, "typed"))
    return rows


def crawl_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every city line's crawl ended and where a restart must continue."""
    return ig.crawl_resume_points(read_table(spark, data_dir, "crawl_cities"), _pages(spark, data_dir))


def crawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, pages and listings per crawl status."""
    return ig.crawl_outcomes(crawl_resume_points(spark, data_dir))


# A city line whose newest response is at least this old is due for a re-crawl.
RECRAWL_AFTER_SECONDS = 7 * 24 * 3600


def stale_city_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """City lines to crawl again: never answered, or answered last a week or more before the newest response."""
    pages = _pages(spark, data_dir).select("city_pos", "fetched_at")
    # The reference time is one scalar aggregate of the response log.
    as_of = pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    return ig.stale_lines(read_table(spark, data_dir, "crawl_cities"), pages, as_of, RECRAWL_AFTER_SECONDS)

def page_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages received more than once, the version the ingest keeps, and listings it lost."""
    return ig.page_retries(pg.decode_pages(_pages(spark, data_dir)))


def listing_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids written more than once: rows, distinct versions, distinct cities."""
    rows = read_table(spark, data_dir, "event_listings").select(*LISTING_COLUMNS)
    versions = rows.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("event_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("city").alias("cities"),
    )
    return per_id.where(F.col("rows") > 1)
