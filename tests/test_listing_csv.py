"""The flat listing CSV: exact round trip and quarantine of bad numbers."""

from __future__ import annotations

import os

from phrasemill.sources import listings_csv as lc
from phrasemill.sources.schemas import LISTING_COLUMNS, LISTING_SCHEMA

ROWS = [
    ("e1", 'Say "hi", all', "line one\nline two\r\nend", 3, "USA", " Raleigh ", "", None, -78.64, 0.0001,
     7, "Walkers", "", 1e7, 35.9, "walkers"),
    ("", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ("e1", 'Say "hi", all', "line one\nline two\r\nend", 3, "USA", " Raleigh ", "", None, -78.64, 0.0001,
     7, "Walkers", "", 1e7, 35.9, "walkers"),
]


def test_round_trip_as_text(spark, scratch):
    df = spark.createDataFrame(ROWS, LISTING_SCHEMA)
    path = os.path.join(scratch, "csv")
    lc.write_listing_csv(df, path)
    back = lc.listing_csv_scan(spark, path)
    assert back.columns == LISTING_COLUMNS
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    first = ("e1", 'Say "hi", all', "line one\nline two\r\nend", "3", "USA", " Raleigh ", None, None,
             "-78.64", "0.0001", "7", "Walkers", None, "10000000.0", "35.9", "walkers")
    assert got == sorted([first, first, tuple([None] * 16)], key=repr)


def test_typed_scan_quarantines_bad_numbers(spark, scratch):
    df = spark.createDataFrame(ROWS[:2], LISTING_SCHEMA)
    path = os.path.join(scratch, "csv")
    lc.write_listing_csv(df, path)
    with open(os.path.join(path, "part-extra.csv"), "w") as fh:
        # A made-up damaged line: the venue id is not a number.
        fh.write(",".join(LISTING_COLUMNS) + "\n")
        fh.write("e9,Bad,,x12,,,,,,,,,,,,\n")
    rows, quarantine = lc.listing_typed_scan(spark, path, os.path.join(scratch, "typed"))
    assert sorted(r.event_id or "" for r in rows.collect()) == ["", "e1"]
    assert [r.raw_line for r in quarantine.collect()] == ["e9,Bad,,x12,,,,,,,,,,,,"]
    typed = {r.event_id: r for r in rows.collect()}
    assert typed["e1"].lattitude == 0.0001 and typed["e1"].group_lon == 1e7 and typed["e1"].address is None
