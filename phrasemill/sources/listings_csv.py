"""The flat listing CSV file: the hand-off between ingest and the keyword jobs.

The file has a header line; a value holding a comma, quote, CR or LF is
quoted with inner quotes doubled; values are never trimmed; numbers are
written as plain decimal text. A quoted multi-line file cannot be split on
read, so the writer produces many part files and readers parallelise over
files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType, StringType

from phrasemill.sources.schemas import LISTING_COLUMNS, LISTING_SCHEMA

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

CORRUPT_COLUMN = "_raw_line"


def plain_number(c: Column) -> Column:
    """A double as plain decimal text: Spark's own digits, with the decimal point moved by the exponent."""
    text = c.cast("string")
    part = [F.regexp_extract(text, r"\A(-?)(\d)\.(\d+)E(-?\d+)\z", k) for k in range(1, 5)]
    digits = F.concat(part[1], F.regexp_replace(part[2], r"0+\z", ""))
    exponent = part[3].try_cast("int")
    small = F.concat(part[0], F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), F.lit("0"))
    large = F.concat(part[0], F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    return F.when(exponent < 0, small).when(exponent >= 0, large).otherwise(text)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(plain_number(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_listing_csv(listings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the 16 listing columns, in file order, as CSV with a header line."""
    _as_text(listings.select(*LISTING_COLUMNS)).write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def listing_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing CSV as the keyword jobs do: header-named, every column a string.

    Quoted fields are read whole; nothing is trimmed; an empty field is null.
    """
    return spark.read.options(**READ_OPTIONS).csv(path).select(*LISTING_COLUMNS)


def listing_typed_scan(spark: SparkSession, path: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Read a listing CSV with declared types: (rows, quarantine).

    A row whose non-empty numeric field does not parse is not returned; it
    goes to the quarantine table (`work`/quarantine) with its raw line. The
    parsed rows are saved once (`work`/parsed) because Spark can only tell
    malformed rows apart after the parse is materialised.
    """
    named = spark.read.options(**READ_OPTIONS).csv(path).columns
    fields = [LISTING_SCHEMA[n] if n in LISTING_COLUMNS else StructField(n, StringType()) for n in named]
    schema = StructType([*fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    parsed = (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, columnNameOfCorruptRecord=CORRUPT_COLUMN)
        .csv(path)
    )
    parsed.write.mode("errorifexists").parquet(os.path.join(work, "parsed"))
    saved = spark.read.parquet(os.path.join(work, "parsed"))
    bad = saved.where(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("raw_line"))
    bad.write.mode("errorifexists").parquet(os.path.join(work, "quarantine"))
    rows = saved.where(F.col(CORRUPT_COLUMN).isNull()).select(*LISTING_COLUMNS)
    return rows, spark.read.parquet(os.path.join(work, "quarantine"))
