"""The paged API crawl as a distributed source, around a caller-supplied fetch.

Each city line asks for pages 0, 1, 2, ... of 200 listings until a page that
is not a JSON object, has a `problem` key, or has no positive `meta.count`.
The city lines are spread over Spark tasks with `mapInPandas`; each task
runs its lines sequentially, as the API expects, with an optional delay
between requests. A line starts at its next_page, if the seeds have that column.

`fetch(params) -> str` does the I/O and is the caller's: Spark may run a task
twice, so it must be safe to repeat (a GET of a page is). Every response is
emitted, the stop page included, so refusals can be counted later.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 200
PAGE_ROWS_SCHEMA = "city_pos bigint, page_no int, fetched_at timestamp, body string"


def stops_crawl(body: str) -> bool:
    """True when a response ends its city line's crawl."""
    try:
        page = json.loads(body)
    except (TypeError, ValueError):
        return True
    if not isinstance(page, dict) or "problem" in page:
        return True
    count = (page.get("meta") or {}).get("count") if isinstance(page.get("meta"), dict) else None
    return not isinstance(count, int) or count == 0


def request_params(city: str, state: str, page_no: int, page_size: int = PAGE_SIZE) -> dict:
    """Query parameters of one page request."""
    return {"country": "us", "city": city, "state": state, "page": page_size, "offset": page_no}


def paged_source(
    seeds: DataFrame,
    fetch: Callable[[dict], str],
    page_size: int = PAGE_SIZE,
    delay_seconds: float = 0.0,
) -> DataFrame:
    """(city_pos, page_no, fetched_at, body) for every page fetched for every seed line.

    `seeds` has city_pos, city and state. Lines are hash-partitioned by
    city_pos, so the crawl runs in parallel across lines and in order within
    a line.
    """

    def crawl(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for page_no in itertools.count(int(row.next_page)):
                    body = fetch(request_params(row.city, row.state, page_no, page_size))
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    page = (row.city_pos, page_no, now, body)
                    yield pd.DataFrame([page], columns=["city_pos", "page_no", "fetched_at", "body"])
                    if stops_crawl(body):
                        break
                    if delay_seconds:
                        time.sleep(delay_seconds)

    start = F.coalesce("next_page", F.lit(0)) if "next_page" in seeds.columns else F.lit(0)
    lines = seeds.select("city_pos", "city", "state", start.alias("next_page")).repartition("city_pos")
    return lines.mapInPandas(crawl, PAGE_ROWS_SCHEMA)
