"""Every page a crawl ever received, parsed once, and the listing tables that follow from them.

Pages arrive late, again and out of order, and any of them can change which
others count. So nothing derived is kept up to date in place. A batch adds one
small row per page and the page's flattened listings. Readers replay the
sequential crawl on the small rows and take the listings of the pages it
used. A batch costs its own pages only, and the result is the same for every
order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.operators.ingest import KEY_COLUMNS, crawl_runs, newest_listings, page_listings
from phrasemill.sources.pages import decode_good_pages, page_flags
from phrasemill.sources.schemas import LISTING_COLUMNS, LISTING_FIELDS
from phrasemill.sources.versions import BatchLog

PAGES = "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, is_json boolean, has_problem boolean, is_stop boolean"
LISTINGS = ", ".join([
    "page_id bigint, city_pos bigint, page_no int, pos int",
    *(f"{name} {kind.simpleString()}" for name, kind in LISTING_FIELDS),
    "fetched_at timestamp, starts_ms bigint",
])


class PageStore:
    """The pages and listings stored under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)

    def pages(self) -> DataFrame:
        """One row per stored page, with the flags that the crawl looks at."""
        return self.log.read("pages", PAGES)

    def add(self, pages: DataFrame, name: str) -> None:
        """Stores the pages that are new; a page_id that is known, or comes twice, counts once.

        `name` (without hyphens) stands for the batch: adding it again does
        nothing, so a job that failed half-way can simply run again.
        """
        if self.log.has(name):
            return
        new = pages.where("page_id is not null").dropDuplicates(["page_id"])
        new = new.join(self.pages().select("page_id"), "page_id", "left_anti")
        flags = page_flags(new)
        good = new.join(flags.where("is_json and not has_problem").select("page_id"), "page_id", "left_semi")
        self.log.add(name, {"pages": flags, "listings": page_listings(decode_good_pages(good))})

    def used_listings(self) -> DataFrame:
        """The listings of the pages that a sequential crawl would have used, with page_id, fetched_at and starts_ms."""
        used = crawl_runs(self.pages()).where("used").select("page_id")
        return self.log.read("listings", LISTINGS).join(used, "page_id", "left_semi")

    def listings(self) -> DataFrame:
        """The listing table: city_pos, page_no, pos and the 16 columns."""
        return self.used_listings().select(*KEY_COLUMNS, *LISTING_COLUMNS)

    def current(self) -> DataFrame:
        """The newest row of each listing, with page_id, fetched_at and starts_ms."""
        return newest_listings(self.used_listings())

    def compact(self) -> None:
        """Joins all batches into one, without the listings of page versions that a later one replaced."""
        latest = self.pages().groupBy("city_pos", "page_no").agg(F.max(F.struct("fetched_at", "page_id"))["page_id"].alias("page_id"))
        listings = self.log.read("listings", LISTINGS).join(latest.select("page_id"), "page_id", "left_semi")
        self.log.compact({"pages": self.pages(), "listings": listings})
