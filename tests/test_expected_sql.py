"""Every job with expected SQL returns exactly the rows its SQL states.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as
multisets, floats rounded to six places.
"""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from phrasemill.plans import approx, ingest, keywords, serving, streams
from phrasemill.plans.expected_sql import oracle_queries

MODULES = (ingest, keywords, serving, streams, approx)
SQL = oracle_queries()


def job(name: str):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(duck(data_dir), SQL[name])
    assert got == want, diff(got, want)


PAGE_JOBS = sorted(n for n in SQL if n in {
    "page_decode", "good_pages", "explode_results", "flatten_listing", "ingest_listings",
    "ingest_listings_carry_forward", "crawl_resume_points", "crawl_outcomes", "listing_csv_sink",
    "listing_typed_scan", "strip_html",
})


@pytest.mark.parametrize("name", PAGE_JOBS)
def test_page_jobs_match_sql_on_bad_bodies(spark, data_root, name):
    # The largest folder holds cut-off and non-JSON bodies and every crawl ending.
    data_dir = os.path.join(data_root, "sf0.1")
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(duck(data_dir), SQL[name])
    assert got == want, diff(got, want)
