"""Topic jobs, the page store and the recrawl against plain Python. All listings are made up for the tests.

Each title is a list of single words with commas between them, so its topics
are just these words.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest

from phrasemill.operators import topics as tp
from phrasemill.operators.ingest import ingest_listings
from phrasemill.operators.page_store import PageStore
from phrasemill.operators.phrase_store import PhraseStore, weekly_texts
from phrasemill.operators.recrawl import continue_crawl
from phrasemill.sources.crawl import paged_source
from phrasemill.sources.schemas import LISTING_COLUMNS

T0 = dt.datetime(2026, 9, 7, 12)
PAGES = "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string"
FIELDS = "event_name string, group_name string, description string"


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([("the",)], "word string")


def body(*listings):
    return json.dumps({"results": listings, "meta": {"count": len(listings)}})


def test_related_words_equal_a_comparison_of_all_pairs(spark, stops):
    rng = random.Random(6)
    names = ["yoga", "jazz", "chess", "pottery", "salsa", "hiking", "coding"]
    titles = [rng.sample(names, rng.randint(1, 4)) for _ in range(60)]
    titles += [[f"rare{k}" for k in range(12)] + ["jazz"], ["alone"], [], titles[0], titles[0]]
    rows = defaultdict(set)
    for k, title in enumerate(titles):
        for word in title:
            rows[word].add(k)
    expected = set()
    for a in rows:
        near = sorted((-len(rows[a] & rows[b]) / len(rows[a] | rows[b]), b) for b in rows if b != a and rows[a] & rows[b])
        expected |= {(a, b, len(rows[a] & rows[b]), round(-s, 9), k) for k, (s, b) in enumerate(near[:6], 1)}
    listings = spark.createDataFrame([(", ".join(t), None, None) for t in titles], FIELDS)
    found = tp.related_topics(listings, stops).collect()
    assert {(r.word, r.related, r.both, round(r.similarity, 9), r.rank) for r in found} == expected


def test_nearby_cities_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    places = {f"c{k}": (rng.uniform(-180, 180), rng.choice([89, -89, 60, 0]) + rng.uniform(-0.9, 0.9)) for k in range(300)}
    places |= {"west": (179.9, 10.0), "east": (-179.9, 10.0), "pole": (10.0, 90.0), "past": (-170.0, 89.5)}

    def km(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in places[p]] for p in (a, b))
        h = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    near = {(a, b) for a in places for b in places if a == b or km(a, b) <= 100}
    rows = spark.createDataFrame([(c, *p) for c, p in places.items()], "city string, longitude double, lattitude double")
    assert {tuple(r) for r in tp.places_within(rows, 100.0).collect()} == near and ("west", "east") in near
    scores = spark.createDataFrame([("west", "tea", 1.5), ("east", "tea", 2.0), ("nowhere", "tea", 9.0)], "city string, word string, score double")
    cities = spark.createDataFrame([*((c,) for c in places), ("nowhere",)], "city string")
    found = {r.city: (r.score, r.cities, r["rank"]) for r in tp.nearby_topics(scores, cities, rows).collect()}
    assert {found[c] for c in ("west", "east")} == {(3.5, 2, 1)} and found["nowhere"] == (9.0, 1, 1)


def test_a_median_is_one_of_the_values(spark):
    rows = [("a", float(v)) for v in (5, 1, 1, 9)] + [("b", 3.0), ("b", 7.0), ("c", -2.5)]
    found = tp.medians(spark.createDataFrame(rows, "city string, x double"), "city", "x").collect()
    assert {tuple(r) for r in found} == {("a", 1.0), ("b", 3.0), ("c", -2.5)}


def test_trends_follow_the_calendar_in_any_time_zone(spark, stops):
    def at(*day):
        return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp() * 1000)

    starts = [at(2026, 9, 6, 23, 59), at(2026, 9, 7), at(2026, 9, 7), at(2026, 9, 27), -1, None, 10**18]
    rows = [(k, 0, s, "Raleigh 1", "tea, tea, yoga", "tea", None) for k, s in enumerate(starts)]
    rows += [(90, 0, starts[0], None, "tea", None, None)]
    listings = spark.createDataFrame(rows, f"page_id bigint, pos int, starts_ms bigint, city string, {FIELDS}")
    for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = {(str(r.week), r.listings, r.change) for r in tp.topic_trends(listings, stops).collect() if r.word == "tea"}
        assert found == {("1969-12-29", 1, 1), ("2026-08-31", 1, 1), ("2026-09-07", 2, 1), ("2026-09-21", 1, 1)}


def crawled_pages():
    """Pages of three lines with retries, gaps and listings that come again."""
    rng, rows = random.Random(3), []
    for page_id in range(60):
        listings = [{"id": rng.choice(["", "a", "b", "c", "d", None]), "name": f"n{page_id}x{k}", "time": 7} for k in range(3)]
        found = rng.choice([body(*listings)] * 6 + [body(), "{", '{"problem": null}'])
        rows.append((page_id, page_id % 3, rng.randint(0, 4), T0 + dt.timedelta(hours=rng.randint(0, 9)), found))
    return rows


def test_pages_in_any_order_and_twice_give_the_same_current_listings(spark, scratch):
    rows = crawled_pages()
    ingested = {tuple(r) for r in ingest_listings(spark.createDataFrame(rows, PAGES)).collect()}
    page_of = {(p, n): max((t, i) for i, q, m, t, _ in rows if (q, m) == (p, n)) for p, n in {r[1:3] for r in rows}}
    newest = {}
    for row in ingested:
        key = row[3] or row[:3]
        newest[key] = max(newest.get(key, ()), (*page_of[row[:2]], row[2], row), key=lambda v: v[:3])
    store = PageStore(spark, f"{scratch}/pages")
    random.Random(1).shuffle(rows)
    for k, part in enumerate([rows[:35], rows[20:], rows[:5]]):
        for _ in range(2):
            store.add(spark.createDataFrame(part, PAGES), f"part{k}")
    for _ in range(2):
        assert {tuple(r) for r in store.listings().collect()} == ingested
        current = store.current().select("city_pos", "page_no", "pos", *LISTING_COLUMNS).collect()
        assert sorted(map(str, current)) == sorted(str(r) for r in current if tuple(r) in {v[3] for v in newest.values()})
        assert len(current) == len(newest)
        store.compact()


def test_a_failed_batch_leaves_nothing(spark, scratch):
    store = PageStore(spark, f"{scratch}/pages")
    broken = {"pages": spark.createDataFrame(crawled_pages(), PAGES), "listings": spark.range(1).selectExpr("raise_error('made to fail') x")}
    with pytest.raises(Exception, match="made to fail"):
        store.log.add("part", broken)
    assert store.pages().count() == 0 and not store.log.has("part")


def test_a_second_run_asks_for_no_answered_page(spark, scratch):
    cities = spark.createDataFrame([(k, f"City{k}", None) for k in range(4)], "city_pos bigint, city string, state string")
    store = PageStore(spark, f"{scratch}/pages")
    # Line 0 is done, line 1 goes on at page 1, lines 2 and 3 were never asked for.
    first = [(1, 0, 0, T0, body()), (2, 1, 0, T0, body({"id": "a"}))]
    store.add(spark.createDataFrame(first, PAGES), "first")

    answers = {(city, k): body(*[{"id": f"{city} {k}"}] * 2) if k < n else body() for city, n in (("City1", 3), ("City2", 2)) for k in range(n + 1)}

    def fetch(params):
        return answers.get((params["city"], params["offset"]))

    asked = [{(r.city_pos, r.page_no, r.listings) for r in continue_crawl(cities, store, lambda lines: paged_source(lines, fetch)).collect()}
             for _ in range(2)]
    assert asked == [{(1, 1, 2), (1, 2, 2), (1, 3, 0), (2, 0, 2), (2, 1, 2), (2, 2, 0), (3, 0, 0)}, {(3, 0, 0)}]
    assert store.listings().count() == 9


def test_phrases_are_extracted_once_for_each_text(spark, stops, scratch):
    weeks = [dt.date(2026, 9, 7), dt.date(2026, 9, 14)]
    rows = [(weeks[1], "tea, jazz"), (weeks[0], "tea, jazz"), (weeks[0], "tea, jazz"), (weeks[1], "yoga"), (weeks[1], ""), (weeks[0], None)]
    texts = spark.createDataFrame(rows, "week date, text string")
    store = PhraseStore(spark, f"{scratch}/phrases")
    assert [store.add(texts, stops), store.add(texts, stops)] == [3, 0]
    assert {tuple(r) for r in weekly_texts(texts, store).collect()} == {(weeks[0], 1, 1, 2), (weeks[1], 3, 2, 1)}
    assert Counter(r.phrase for r in store.phrases().collect()) == {"tea": 1, "jazz": 1, "yoga": 1}
