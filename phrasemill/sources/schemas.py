"""Declared schemas of the listing table and of the API response page."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 16 columns of the flat listing table, in file order. The spelling
# 'lattitude' is part of the file format.
LISTING_FIELDS: list[tuple[str, object]] = [
    ("event_id", StringType()),
    ("event_name", StringType()),
    ("description", StringType()),
    ("venue_id", LongType()),
    ("country", StringType()),
    ("city", StringType()),
    ("address", StringType()),
    ("location", StringType()),
    ("longitude", DoubleType()),
    ("lattitude", DoubleType()),
    ("group_id", LongType()),
    ("group_name", StringType()),
    ("group_desc", StringType()),
    ("group_lon", DoubleType()),
    ("group_lat", DoubleType()),
    ("group_urlname", StringType()),
]

LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_FIELDS]
LISTING_SCHEMA = StructType([StructField(n, t, True) for n, t in LISTING_FIELDS])
NUMERIC_LISTING_COLUMNS: list[str] = [n for n, t in LISTING_FIELDS if not isinstance(t, StringType)]
STRING_LISTING_COLUMNS: list[str] = [n for n, t in LISTING_FIELDS if isinstance(t, StringType)]

# The five columns the keyword jobs use.
ANALYTICS_COLUMNS: list[str] = ["event_id", "event_name", "description", "city", "group_name"]

GROUP_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("who", StringType()),
        StructField("group_lon", DoubleType()),
        StructField("group_lat", DoubleType()),
        StructField("urlname", StringType()),
    ]
)

VENUE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("address_1", StringType()),
        StructField("city", StringType()),
        StructField("localized_country_name", StringType()),
        StructField("lon", DoubleType()),
        StructField("lat", DoubleType()),
    ]
)

RAW_LISTING_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("time", StringType()),
        StructField("group", GROUP_SCHEMA),
        StructField("venue", VENUE_SCHEMA),
    ]
)

# One API response. Only the fields the ingest reads are declared; `problem`
# is read as text whatever its JSON type.
PAGE_SCHEMA = StructType(
    [
        StructField("problem", StringType()),
        StructField("meta", StructType([StructField("count", LongType())])),
        StructField("results", ArrayType(RAW_LISTING_SCHEMA)),
    ]
)
