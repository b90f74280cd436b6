"""List tables, documents, upserts and lookups on rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from phrasemill.operators import ranking as rk
from phrasemill.operators import serving as sv
from phrasemill.plans import serving as plans
from phrasemill.sources.versions import VersionedFolder


def ranked(spark, rows):
    df = spark.createDataFrame(rows, "city string, word string, score double")
    return rk.rank_within(df, "city", "word")


def test_rank_ties_by_item(spark):
    r = ranked(spark, [("a", "y", 2.0), ("a", "x", 2.0), ("a", "z", 3.0), ("b", "q", 1.0)])
    assert sorted((x.city, x.word, x.rank) for x in r.collect()) == [
        ("a", "x", 2), ("a", "y", 3), ("a", "z", 1), ("b", "q", 1)]


def test_reversed_list(spark):
    r = ranked(spark, [("a", "x", 3.0), ("a", "y", 2.0), ("a", "z", 1.0)])
    got = sorted((x.pos, x.word) for x in rk.reversed_list_rows(r, "city", "word").collect())
    assert got == [(0, "z"), (1, "y"), (2, "x")]


def test_append_twice_doubles(spark, scratch):
    r = ranked(spark, [("a", "x", 3.0), ("a", "y", 2.0), ("b", "z", 1.0)])
    rows = rk.list_rows(r, "city", "word")
    path = os.path.join(scratch, "lists")
    sv.write_list_table(rows, path, "city", "word", mode="append")
    out = sv.write_list_table(rows, path, "city", "word", mode="append")
    got = sorted((x.city, x.pos, x.word) for x in out.collect())
    assert got == [("a", 0, "x"), ("a", 1, "y"), ("a", 2, "x"), ("a", 3, "y"), ("b", 0, "z"), ("b", 1, "z")]


def test_overwrite_replaces(spark, scratch):
    path = os.path.join(scratch, "lists")
    rows = rk.list_rows(ranked(spark, [("a", "x", 3.0)]), "city", "word")
    sv.write_list_table(rows, path, "city", "word")
    assert sv.write_list_table(rows, path, "city", "word").count() == 1


def test_documents_keep_empty_keys(spark):
    r = ranked(spark, [("a", "x", 1.0), ("a", "y", 2.0)])
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "city string")
    got = {x.city: x.events for x in sv.documents(keys, r).collect()}
    assert got == {"a": ["y", "x"], "b": []}


def test_upsert_replaces_whole_keys_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "keyed")
    stored = rk.list_rows(ranked(spark, [("a", "x", 2.0), ("a", "y", 1.0), ("b", "z", 1.0), ("c", "w", 1.0)]),
                          "city", "word")
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "city string")
    sv.write_keyed_lists(stored, keys, path, "city", "word", buckets=4)
    batch = rk.list_rows(ranked(spark, [("a", "n", 1.0), ("d", "m", 1.0)]), "city", "word")
    # c is in the batch but gives no word: its list becomes empty.
    bkeys = spark.createDataFrame([("a",), ("c",), ("d",)], "city string")
    first = sorted(map(tuple, sv.upsert_keyed_lists(batch, bkeys, path, "city", "word", buckets=4).collect()))
    second = sorted(map(tuple, sv.upsert_keyed_lists(batch, bkeys, path, "city", "word", buckets=4).collect()))
    assert first == second == [("a", 0, "n"), ("b", 0, "z"), ("d", 0, "m")]


def test_lookups(spark):
    lists = spark.createDataFrame(
        [("raleigh", p, f"w{p}") for p in range(8)], "city string, pos int, word string")
    # Made-up request log rows for the test, one logged twice.
    reqs = spark.createDataFrame(
        [(1, "/findevents", "raleigh"), (1, "/findevents", "raleigh"), (2, "/findevents", "Raleigh"),
         (3, "/findevents", None), (4, "/findevents", " RALEIGH27601"), (5, "/findcities", "raleigh")],
        "request_id bigint, route string, param string")
    once = sv.requests_for(reqs, "/findevents")
    verbatim = sorted((r.request_id, r.pos) for r in sv.answer_from_lists(once, lists, "city", "word").collect())
    assert verbatim == [(1, p) for p in range(6)]
    from phrasemill.functions.text import normalize_city
    norm = sv.answer_from_lists(once, lists, "city", "word", normalize=normalize_city)
    assert sorted({r.request_id for r in norm.collect()}) == [1, 2, 4]
    answered = spark.createDataFrame([("/findevents", "raleigh")], "route string, key string")
    misses = {(r.route, r.param): r.misses for r in sv.lookup_misses(reqs, answered).collect()}
    assert misses == {("/findevents", "Raleigh"): 1, ("/findevents", None): 1,
                      ("/findevents", " RALEIGH27601"): 1, ("/findcities", "raleigh"): 1}


def test_topic_impressions_per_utc_week(spark):
    lists = spark.createDataFrame(
        [("raleigh", p, f"w{p}") for p in range(8)] + [("durham", 0, "w0"), ("durham", 1, "tea")],
        "city string, pos int, word string")
    sunday_late = dt.datetime(2026, 9, 6, 23, 59, 59)  # Sunday, last second of the week of Aug 31
    monday = dt.datetime(2026, 9, 7, 0, 0, 0)
    # Made-up request log rows for the test: one logged twice, a null param,
    # a key that is not in the lists and a case variant that matches nothing.
    reqs = spark.createDataFrame(
        [(1, "raleigh", sunday_late), (1, "raleigh", sunday_late), (2, "raleigh", monday),
         (3, "durham", sunday_late), (4, None, monday), (5, "nowhere", monday), (6, "Raleigh", monday)],
        "request_id bigint, param string, requested_at timestamp")
    got = {(r.week, r.word): (r.impressions, r.keys)
           for r in sv.topic_impressions(reqs, lists, "city", "word").collect()}
    first, second = dt.date(2026, 8, 31), dt.date(2026, 9, 7)
    want = {(first, "w0"): (2, 2), (first, "tea"): (1, 1)}
    want.update({(first, f"w{p}"): (1, 1) for p in range(1, 6)})
    want.update({(second, f"w{p}"): (1, 1) for p in range(6)})
    assert got == want

def test_request_volume_counts_a_hot_key_per_day(spark):
    late = dt.datetime(2026, 10, 1, 23, 59, 59)
    early = dt.datetime(2026, 10, 2, 0, 0, 0)
    # Made-up request log rows for the test: one popular city asked for many
    # times on two days, one request logged twice, a null param and a miss.
    rows = [(i, late if i % 2 else early, "/findevents", "raleigh") for i in range(40)]
    rows += [(0, early, "/findevents", "raleigh"), (50, early, "/findevents", None),
             (51, late, "/findevents", "nowhere"), (52, late, "/findcities", "tea")]
    reqs = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, route string, param string")
    answered = spark.createDataFrame([("/findevents", "raleigh"), ("/findcities", "tea")], "route string, key string")
    got = {(r.route, r.day): (r.requests, r.answered, r.missed)
           for r in sv.request_volume(reqs, answered).collect()}
    assert got == {("/findevents", dt.date(2026, 10, 1)): (21, 20, 1),
                   ("/findevents", dt.date(2026, 10, 2)): (21, 20, 1),
                   ("/findcities", dt.date(2026, 10, 1)): (1, 1, 0)}

def test_bags_and_maps(spark):
    counts = spark.createDataFrame([("a", "y", 2), ("a", "x", 1)], "city string, word string, n bigint")
    assert rk.bags(counts, "city", "word", "words").first().words == ["x", "y", "y"]
    assert rk.count_map(counts, "city", "word").first().counts == {"x": 1, "y": 2}
    assert rk.ordered_lists(ranked(spark, [("a", "x", 1.0), ("a", "y", 2.0)]), "city", "word", "w").first().w == ["y", "x"]
    assert rk.head(spark.createDataFrame([("a", p, "v") for p in range(9)], "city string, pos int, word string")).count() == 6



def test_split_rank_equals_window_rank_on_hot_key(spark):
    # One key holds most items, with many score ties and shared prefixes.
    df = spark.range(6000).select(
        F.when(F.col("id") < 5000, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("city"),
        F.concat(F.lit("w"), (F.col("id") * 7919 % 6000).cast("string")).alias("word"),
        ((F.col("id") % 5) * 0.5).alias("score"),
    )
    split = {(r.city, r.word): r.rank for r in rk.rank_within(df, "city", "word").collect()}
    plain = {(r.city, r.word): r.rank for r in rk.rank_window(df, "city", "word").collect()}
    assert split == plain
    assert sorted(v for (c, _), v in split.items() if c == "hot") == list(range(1, 5001))


def test_pushes_stand_before_earlier_ones_and_can_be_repeated(spark, scratch):
    first = ranked(spark, [("a", "x", 2.0), ("a", "y", 1.0), ("b", "z", 1.0)])
    second = ranked(spark, [("a", "x", 1.0), ("a", "w", 5.0)])
    for push, rows in ((0, first), (1, second), (1, second)):
        lists = sv.push_lists(rows, f"{scratch}/lists", "city", "word", push)
    got = [tuple(r) for r in lists.orderBy("city", "pos").collect()]
    assert got == [("a", 0, "x"), ("a", 1, "w"), ("a", 2, "y"), ("a", 3, "x"), ("b", 0, "z")]


def write_tables(spark, folder, city):
    """A small data folder of made-up listings, responses and requests."""
    columns = "event_id string, event_name string, description string, group_name string, city string"
    spark.createDataFrame([("1", "The pottery evening", None, "Clay club", city)], columns).write.parquet(f"{folder}/event_listings.parquet")
    spark.createDataFrame([(1, "the")], "line_no bigint, line string").write.parquet(f"{folder}/stop_list.parquet")
    body = json.dumps({"meta": {"count": 1}, "results": [{"id": "9", "name": "Pottery fair", "venue": {"city": "Newtown"}}]})
    spark.createDataFrame([(1, 0, 0, dt.datetime(2026, 9, 1), body)], "page_id bigint, city_pos bigint, page_no int, fetched_at timestamp, body string"
                          ).write.parquet(f"{folder}/response_pages.parquet")
    asked = [(1, "/findevents", "newtown"), (2, "/findevents", "oldtown"), (3, "/findcities", "pottery"), (4, "/:msg", "newtown"), (5, "/:msg", None)]
    requests = spark.createDataFrame(asked, "request_id bigint, route string, param string")
    requests.withColumn("requested_at", F.lit(dt.datetime(2026, 9, 2))).write.parquet(f"{folder}/lookup_requests.parquet")


def test_a_refresh_leaves_one_copy_in_a_place_that_other_sessions_find(spark, scratch):
    write_tables(spark, scratch, "Oldtown")
    for _ in range(2):
        answers = {r.request_id: r.answer for r in plans.dashboard_refresh(spark, scratch, f"{scratch}/index").collect()}
        assert answers == {1: ["fair", "pottery"], 2: [], 3: ["Newtown"], 4: ["fair", "pottery"], 5: []}
        rows = {p: sum(spark.read.schema(s).parquet(f"{scratch}/index/{p}/{t}").count() for t, s in plans.INDEX_TABLES.items()) for p in "ab"}
        assert sorted(rows.values()) == [0, 5]
    other = spark.newSession()
    assert plans.dashboard_index(other).path == plans.dashboard_index(spark).path
    assert VersionedFolder(other, f"{scratch}/index").current() == plans.dashboard_index(spark, f"{scratch}/index").current()


def test_a_release_reports_changes_and_can_be_taken_back(spark, scratch):
    write_tables(spark, scratch, "Oldtown")
    changes = {tuple(r) for r in plans.index_release(spark, scratch, f"{scratch}/index").collect()}
    assert {c for c in changes if c[0] == "word_cities" and c[1] == "pottery"} == {
        ("word_cities", "pottery", "Newtown", None, 0), ("word_cities", "pottery", "Oldtown", 0, None)}
    index = VersionedFolder(spark, f"{scratch}/index")
    new = index.current()

    def fails(folder):
        raise RuntimeError("made to fail")

    index.go_back()
    assert {r.city for r in index.table("documents", plans.INDEX_TABLES["documents"]).collect()} == {"oldtown"}
    with pytest.raises(RuntimeError):
        index.publish(fails)
    assert index.current() != new
    with pytest.raises(LookupError):
        index.go_back()


def test_lookups_extract_phrases_only_after_a_change(spark, scratch, monkeypatch):
    write_tables(spark, f"{scratch}/data", "Newtown")
    assert {r.word for r in plans.find_keywords(spark, f"{scratch}/data").collect()} == {"pottery", "evening", "clay", "club"}
    builds = []
    build = plans.build_serving_index
    monkeypatch.setattr(plans, "build_serving_index", lambda *a: builds.append(build(*a)))
    jobs = [plans.find_keywords, plans.find_cities, plans.find_city_documents, plans.find_keywords_normalized, plans.lookup_misses,
            plans.request_volume, plans.weekly_topic_impressions]
    for job in jobs:
        found = job(spark, f"{scratch}/data")
        assert found.count() > 0 and "rlike" not in found._jdf.queryExecution().toString().lower()
    assert not builds
    spark.createDataFrame([(2, "pottery")], "line_no bigint, line string").write.mode("append").parquet(f"{scratch}/data/stop_list.parquet")
    assert {r.word for r in plans.find_keywords(spark, f"{scratch}/data").collect()} == {"evening", "clay", "club"}
    assert len(builds) == 1


def test_lookups_read_only_buckets_of_requested_keys(spark, scratch):
    rows = spark.createDataFrame([(f"city {k}", 0, "x") for k in range(500)], "city string, pos int, word string")
    stored = sv.write_clustered(rows, f"{scratch}/lists", "city", "pos")
    asked = spark.createDataFrame([("city 7",), ("nowhere",), (None,)], "param string")
    found = sv.rows_that_can_match(stored, asked)
    assert "city 7" in {r.city for r in found.collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan and len(asked.select(sv.index_bucket("param")).distinct().collect()) <= 3


def test_a_damaged_list_table_is_an_error(spark, scratch):
    rows = rk.list_rows(ranked(spark, [("a", "x", 3.0)]), "city", "word")
    os.makedirs(f"{scratch}/lists")
    with open(f"{scratch}/lists/part-0.parquet", "w") as file:
        file.write("no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        sv.write_list_table(rows, f"{scratch}/lists", "city", "word", mode="append")


def test_every_request_gets_an_answer(spark):
    asked = [(1, "/a", "x"), (1, "/a", "x"), (2, "/a", "X"), (3, "/a", None), (4, "/b", "x")]
    requests = spark.createDataFrame(asked, "request_id bigint, route string, param string")
    lists = spark.createDataFrame([("x", p, f"v{p}") for p in range(8)], "city string, pos int, word string")
    got = {r.request_id: r.answer for r in sv.answer_log(requests, {"/a": sv.list_heads(lists, "city", "word")}).collect()}
    assert got == {1: ["v0", "v1", "v2", "v3", "v4", "v5"], 2: [], 3: []}


def test_documents_are_looked_up_without_sorting_them(spark):
    requests = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c"), (4, None)], "request_id long, param string")
    docs = spark.createDataFrame([("a", ["x", "y"]), ("b", [])], "city string, events array<string>")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = sv.answer_from_documents(requests, docs)
        assert sorted(map(tuple, found.collect())) == [(1, "a", ["x", "y"]), (2, "a", ["x", "y"])]
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_documents_are_made_without_a_join(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",)], "city string")
    ranked = spark.createDataFrame([("a", "y", 2), ("a", "x", 1), ("c", "z", 1)], "city string, word string, rank int")
    docs = sv.documents(keys, ranked)
    assert sorted(map(tuple, docs.collect())) == [("a", ["x", "y"]), ("b", [])]
    assert "Join" not in docs._jdf.queryExecution().executedPlan().toString()
