"""The crawl source and the publish sink, with file-backed fakes of the outside world."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from phrasemill.operators import ingest as ig
from phrasemill.sources.crawl import paged_source, stops_crawl
from phrasemill.sources.publish import publish


def fake_api(pages_by_city):
    """A made-up API for the test: pages per city from a dict, refusal for one city.

    Built as a closure so that Spark ships it to the Python workers by value.
    """

    def fetch(params):
        pages = pages_by_city.get(params["city"], [])
        if params["city"] == "Nowhere":
            return json.dumps({"problem": "throttled"})
        if params["offset"] < len(pages):
            results = pages[params["offset"]]
            return json.dumps({"results": results, "meta": {"count": len(results)}})
        return json.dumps({"results": [], "meta": {"count": 0}})

    return fetch


def test_stop_rule():
    assert stops_crawl("{") and stops_crawl("[1]") and stops_crawl('{"problem": null}')
    assert stops_crawl('{"results": [], "meta": {"count": 0}}') and stops_crawl('{"results": []}')
    assert not stops_crawl('{"results": [{}], "meta": {"count": 1}}')


def test_paged_source_feeds_the_ingest(spark):
    api = fake_api({"Raleigh": [[{"id": "e1"}, {"id": "e2"}], [{"id": "e3"}]], "Austin": [[{"id": "e4"}]]})
    seeds = spark.createDataFrame([(0, "Raleigh", "NC"), (1, "Austin", "TX"), (2, "Nowhere", "ZZ")],
                                  "city_pos bigint, city string, state string")
    pages = paged_source(seeds, api)
    got = sorted((r.city_pos, r.page_no) for r in pages.collect())
    assert got == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0)]
    rows = pages.select(F.monotonically_increasing_id().alias("page_id"), "*")
    ids = sorted(r.event_id for r in ig.ingest_listings(rows).collect())
    assert ids == ["e1", "e2", "e3", "e4"]


def test_publish_replaces_whole_keys(spark, scratch):
    class FileWriter:
        """A made-up key-value store for the test: one JSON file per key, replaced on write."""

        def __init__(self, folder):
            self.folder = folder

        def put(self, row):
            with open(os.path.join(self.folder, f"{row['city']}.json"), "w") as fh:
                json.dump(row["events"], fh)

        def close(self):
            pass

    docs = spark.createDataFrame([("raleigh", ["tea", "yoga"]), ("austin", [])], "city string, events array<string>")
    publish(docs, lambda: FileWriter(scratch))
    publish(docs, lambda: FileWriter(scratch))
    stored = {f[:-5]: json.load(open(os.path.join(scratch, f))) for f in os.listdir(scratch)}
    assert stored == {"raleigh": ["tea", "yoga"], "austin": []}
