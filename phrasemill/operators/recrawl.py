"""Continuing a crawl from the pages it has stored."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasemill.operators.ingest import resume_points
from phrasemill.operators.page_store import PageStore
from phrasemill.sources.workspace import materialize, run_folder


def continue_crawl(cities: DataFrame, store: PageStore, fetch_pages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Requests what the stored pages lack, stores the answers and lists the requests.

    `fetch_pages` gets the lines to go on with (city_pos, city, state,
    next_page) and returns one row per request: city_pos, page_no, fetched_at
    and body, null without an answer; `sources.crawl.paged_source` does that
    for a live API. A column page_id is kept if there is one.

    Returns (city_pos, page_no, city, state, page_id, listings), where
    listings counts what the answer adds to the listing table. Answers are
    stored before anything is returned, so another run asks for none of them
    again. `store.listings()` is then the completed listing table.
    """
    points = resume_points(cities, store.pages().withColumn("n_results", F.lit(None).cast("int")))
    lines = points.where("next_page is not null").select("city_pos", "city", "state", "next_page")
    answers = fetch_pages(lines)
    if "page_id" not in answers.columns:
        answers = answers.withColumn("page_id", F.xxhash64("city_pos", "page_no", "fetched_at"))
    answers = answers.withColumn("page_id", F.when(F.col("body").isNotNull(), F.col("page_id")))
    # Saved first: a request is made once, however often its answer is used.
    answers = materialize(answers, run_folder(cities.sparkSession, "answers"))
    store.add(answers.where("body is not null"), uuid.uuid4().hex)
    added = store.used_listings().groupBy("page_id").agg(F.count(F.lit(1)).alias("listings"))
    found = answers.select("city_pos", "page_no", "page_id").join(added, "page_id", "left")
    return found.join(cities.select("city_pos", "city", "state"), "city_pos").select(
        "city_pos", "page_no", "city", "state", "page_id", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"))
