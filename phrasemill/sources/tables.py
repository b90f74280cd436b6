"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ("crawl_cities", "response_pages", "event_listings", "stop_list", "lookup_requests")


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in `data_dir`: a `<name>.parquet` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there yet.

    Any other error, such as that of a damaged file, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
