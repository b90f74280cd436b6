"""Ingest on response pages built here: retries, gaps, stop pages, bad bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from phrasemill.operators import ingest as ig
from phrasemill.sources import pages as pg

T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def listing(i, name="Walk", city="Raleigh", group=True, venue=True, **extra):
    out = {"id": f"e{i}", "name": name, "description": f"<p>About {i}</p>"}
    if group:
        out["group"] = {"id": 7, "name": "Walkers", "who": "Hikers", "group_lon": -78.7, "group_lat": 35.9,
                        "urlname": "walkers"}
    if venue:
        out["venue"] = {"id": 3, "name": "Hub", "address_1": "1 Main St", "city": city,
                        "localized_country_name": "USA", "lon": -78.64, "lat": 35.78}
    out.update(extra)
    return out


def page(results, count=None):
    return json.dumps({"results": results, "meta": {"count": len(results) if count is None else count}})


EMPTY = json.dumps({"results": [], "meta": {"count": 0}})


@pytest.fixture()
def pages(spark):
    # Made-up responses for the test, one city line per crawl ending.
    rows = [
        # line 0: page 0 retried with a shorter list, page 1, then an empty page: done
        (1, 0, 0, T0, page([listing(1), listing(2)])),
        (2, 0, 0, T0 + dt.timedelta(hours=1), page([listing(3)])),
        (3, 0, 1, T0, page([listing(4, group=False), {"id": "e5"}])),
        (4, 0, 2, T0, EMPTY),
        # line 1: a refusal whose problem is null, then a page after the stop
        (5, 1, 0, T0, page([listing(6)])),
        (6, 1, 1, T0, json.dumps({"problem": None})),
        (7, 1, 2, T0, page([listing(7)])),
        # line 2: page 1 missing, so page 2 waits: open
        (8, 2, 0, T0, page([listing(8)])),
        (9, 2, 2, T0, page([listing(9)])),
        # line 3: cut-off body: broken
        (10, 3, 0, T0, '{"results":[{"id":"e10"'),
        # line 5: page 1 has results but no meta.count: it stops the line
        (11, 5, 0, T0, page([listing(11)])),
        (12, 5, 1, T0, json.dumps({"results": [listing(12)]})),
        # line 6: same fetch time twice: the larger page_id wins
        (13, 6, 0, T0, page([listing(13)])),
        (14, 6, 0, T0, page([listing(14), listing(15)])),
        (15, 6, 1, T0, "<html>busy</html>"),
    ]
    return spark.createDataFrame(rows, "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string")


@pytest.fixture()
def cities(spark):
    rows = [(i, f"City{i}", "NC") for i in range(7)]
    return spark.createDataFrame(rows, "city_pos bigint, city string, state string")


def test_used_listings(pages):
    got = sorted((r.city_pos, r.page_no, r.pos, r.event_id) for r in ig.ingest_listings(pages).collect())
    assert got == [
        (0, 0, 0, "e3"),
        (0, 1, 0, "e4"),
        (0, 1, 1, "e5"),
        (1, 0, 0, "e6"),
        (2, 0, 0, "e8"),
        (5, 0, 0, "e11"),
        (6, 0, 0, "e14"),
        (6, 0, 1, "e15"),
    ]


def test_missing_objects_give_nulls(pages):
    rows = {r.event_id: r for r in ig.ingest_listings(pages).collect()}
    assert rows["e4"].group_id is None and rows["e4"].group_desc is None and rows["e4"].city == "Raleigh"
    assert rows["e5"].city is None and rows["e5"].event_name is None and rows["e5"].group_desc is None
    assert rows["e3"].group_desc == "Hikers" and rows["e3"].description == "About 3"


def test_carry_forward(pages):
    rows = {(r.city_pos, r.page_no, r.pos): r for r in ig.ingest_listings_carry_forward(pages).collect()}
    e4, e5 = rows[(0, 1, 0)], rows[(0, 1, 1)]
    # e4 has no group: it takes the previous listing's (e3, on the page before).
    assert (e4.group_id, e4.group_name, e4.group_desc) == (7, "Walkers", "Hikers")
    # e5 has only an id: name and description come from e4, venue from e4, group from e3.
    assert (e5.event_id, e5.event_name, e5.description) == ("e5", "Walk", "About 4")
    assert (e5.city, e5.group_name) == ("Raleigh", "Walkers")
    # Nothing carries into another city line.
    assert rows[(1, 0, 0)].event_id == "e6"


def test_cleaning(spark):
    body = page([{
        "id": "e1", "name": "Café, Code",
        "description": "<p>Tea &amp; cake,</p>\r\n<p>then <b>talks</b></p>",
        "group": {"id": 7, "name": "Coders", "group_lon": -78.6, "group_lat": 35.8, "urlname": "coders"},
        "venue": {"id": 3, "name": "Hub", "city": "Raleigh", "lon": 0, "lat": 0},
    }])
    df = spark.createDataFrame([(1, 0, 0, T0, body), (2, 0, 1, T0, EMPTY)],
                               "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string")
    r = ig.ingest_listings(df).first()
    assert (r.event_name, r.description, r.group_desc) == ("Caf  Code", "Tea  cake  then talks", "")
    assert (r.address, r.longitude, r.lattitude) == (None, 0.0, 0.0)


def test_page_decode_flags(pages):
    got = {r.page_id: r for r in pg.page_decode(pages).collect()}
    assert got[6].is_json and got[6].has_problem and got[6].problem is None
    assert not got[10].is_json and not got[10].has_problem and got[10].n_results is None
    assert not got[15].is_json
    assert got[12].meta_count is None and got[12].n_results == 1
    assert {r.page_id for r in pg.good_pages(pages).collect()} == {1, 2, 3, 4, 5, 7, 8, 9, 11, 12, 13, 14}


def test_crawl_resume_points(cities, pages):
    got = {r.city_pos: (r.status, r.next_page, r.pages, r.listings)
           for r in ig.crawl_resume_points(cities, pages).collect()}
    assert got == {
        0: ("done", None, 3, 3),
        1: ("refused", None, 2, 1),
        2: ("open", 1, 1, 1),
        3: ("broken", None, 1, 0),
        4: ("pending", 0, 0, 0),
        5: ("done", None, 2, 2),
        6: ("broken", None, 2, 2),
    }
    outcomes = {r.status: (r.lines, r.pages, r.listings) for r in ig.crawl_outcomes(ig.crawl_resume_points(cities, pages)).collect()}
    assert outcomes["done"] == (2, 5, 5) and outcomes["pending"] == (1, 0, 0)


def test_empty_input(spark):
    df = spark.createDataFrame([], "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string")
    assert ig.ingest_listings(df).count() == 0


def test_page_retries(pages):
    got = {(r.city_pos, r.page_no): (r.versions, r.chosen_page_id, r.chosen_results, r.lost_results)
           for r in ig.page_retries(pg.decode_pages(pages)).collect()}
    # Line 0's page 0 came back shorter on retry; line 6's tie goes to the larger page_id.
    assert got == {(0, 0): (2, 2, 1, 1), (6, 0): (2, 14, 2, 0)}


def test_stale_lines_boundaries(spark):
    week = 7 * 24 * 3600
    now = dt.datetime(2026, 12, 1, 12, 0, 0)
    cities = spark.createDataFrame(
        [(0, "Raleigh", "NC"), (1, "Durham", "NC"), (2, "Cary", None), (3, "Apex", "NC")],
        "city_pos bigint, city string, state string")
    pages = spark.createDataFrame(
        [(0, now), (0, now - dt.timedelta(days=30)),  # fresh: the newest response counts
         (1, now - dt.timedelta(seconds=week)),  # exactly a week old: due
         (2, now - dt.timedelta(seconds=week - 1)),  # one second short of a week: not due
         (9, now - dt.timedelta(days=60))],  # a line the city file does not hold
        "city_pos bigint, fetched_at timestamp")
    as_of = pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    got = {(r.city_pos, r.idle_seconds) for r in ig.stale_lines(cities, pages, as_of, week).collect()}
    assert got == {(1, week), (3, None)}


def test_a_key_with_a_null_value_is_present(spark):
    # Made-up listings: the second has keys without values, the third lacks the keys.
    bare = {"id": "e2", "name": None, "description": None, "group": None, "venue": None}
    rows = [(1, 0, 0, T0, page([listing(1), bare, {"id": "e3"}]))]
    pages = spark.createDataFrame(rows, "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string")
    flags = [(r.has_group, r.has_venue) for r in pg.raw_results(pages).orderBy("pos").collect()]
    assert flags == [(True, True), (True, True), (False, False)]
    carried = ig.ingest_listings_carry_forward(pages).orderBy("pos").collect()
    assert [r.event_name for r in carried] == ["Walk", None, None]
    assert [r.group_name for r in carried] == ["Walkers", None, None]
    assert [r.city for r in carried] == ["Raleigh", None, None]
