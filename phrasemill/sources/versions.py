"""Lasting folders of tables that readers only ever see whole.

A BatchLog grows by batches. A VersionedFolder has two places for a set of tables. A new version is built in the
place that readers do not use. Only when it is complete does a pointer switch
to it, so a failed build changes nothing, and the version before stays until
the next build. A pointer is an empty file whose name says everything. Making
it is one step on any file system, and the one with the highest number counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasemill.sources.workspace import checkpoint_root

PLACE_SETTING = "spark.phrasemill.store.dir"
PLACES = ("a", "b")


def lasting_folder(spark: SparkSession, name: str) -> str:
    """A folder that every session with the same settings finds again.

    It lies in `spark.phrasemill.store.dir`, else in `spark.checkpoint.dir`,
    else beside the folder that this session got for its checkpoints.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(PLACE_SETTING, None) or conf.get("spark.checkpoint.dir", None)
    return os.path.join(root or os.path.dirname(checkpoint_root(spark).rstrip("/")), name)


def content_label(spark: SparkSession, paths: Iterable[str]) -> str:
    """Changes when a file of the given tables is added, removed or rewritten; no file is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    total = files.select(each.alias("h")).agg(F.sum("h").alias("s"), F.count("h").alias("n")).select(F.xxhash64("s", "n")).first()[0]
    return f"{total & (1 << 64) - 1:016x}"


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, as Spark itself reaches them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def read_markers(spark: SparkSession, folder: str) -> list[list[str]]:
    """The parts of the name of each marker, in the order they were set."""
    path, system = _hadoop(spark, folder)
    names = [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []
    return sorted((name.split("-") for name in names), key=lambda parts: int(parts[0]))


def set_marker(spark: SparkSession, folder: str, *parts: str) -> None:
    """Makes an empty file named by the next number and `parts`, which hold no hyphens.

    Fails if another writer took the number, rather than hiding its marker.
    """
    markers = read_markers(spark, folder)
    number = int(markers[-1][0]) + 1 if markers else 1
    path, system = _hadoop(spark, f"{folder}/{'-'.join([f'{number:010d}', *parts])}")
    system.create(path, False).close()


class BatchLog:
    """Tables that grow by whole batches and are never rewritten.

    Each batch is a folder of its own, which counts once its marker is set. So
    a failed batch leaves nothing behind that readers see, and adding a batch
    again under its name changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _batches(self) -> list[tuple[str, str]]:
        """(name, folder) of the batches to read, in order."""
        found: list[tuple[str, str]] = []
        for _, name, folder in read_markers(self.spark, f"{self.path}/_batches"):
            found = [(name, folder)] if name == "all" else [*found, (name, folder)]
        return found

    def has(self, name: str) -> bool:
        return any(name == marker[1] for marker in read_markers(self.spark, f"{self.path}/_batches"))

    def add(self, name: str, tables: dict[str, DataFrame]) -> None:
        """Writes the batch's part of each table, then makes all of them visible at once."""
        if not self.has(name) or name == "all":
            folder = uuid.uuid4().hex
            for table, rows in tables.items():
                rows.write.parquet(f"{self.path}/{folder}/{table}")
            set_marker(self.spark, f"{self.path}/_batches", name, folder)

    def read(self, table: str, schema: str | StructType) -> DataFrame:
        """The table over all batches; without any, no rows."""
        folders = [f"{self.path}/{folder}/{table}" for _, folder in self._batches()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def compact(self, tables: dict[str, DataFrame]) -> None:
        """Replaces all batches by one that holds these tables; names of earlier batches stay known."""
        self.add("all", tables)


class VersionedFolder:
    """Two versions of a set of tables and the pointer to the published one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _point(self, place: str, label: str) -> None:
        set_marker(self.spark, f"{self.path}/_pointers", place, label)

    def _published(self) -> list[tuple[str, str, str]]:
        """(number, place, label) of versions that are still whole; a place is empty from the start of its next build."""
        whole: dict[str, tuple[str, str, str]] = {}
        for number, place, label in read_markers(self.spark, f"{self.path}/_pointers"):
            if place.startswith("x"):
                whole.pop(place[1:], None)
            else:
                whole[place] = (number, place, label)
        return sorted(whole.values(), key=lambda version: int(version[0]))

    def current(self) -> str | None:
        """The folder of the published version's tables; None before the first."""
        found = self._published()
        return f"{self.path}/{found[-1][1]}" if found else None

    def label(self) -> str | None:
        """What the published version was labelled with."""
        found = self._published()
        return found[-1][2] if found else None

    def publish(self, build: Callable[[str], object], label: str = "") -> str:
        """Calls `build` with the folder to write a version into, then switches readers to it."""
        used = self.current()
        place = next(p for p in PLACES if used != f"{self.path}/{p}")
        self._point(f"x{place}", "")
        build(f"{self.path}/{place}")
        self._point(place, label)
        return f"{self.path}/{place}"

    def go_back(self) -> str:
        """Switches readers to the version before, which must still be whole; nothing is built."""
        found = self._published()
        if len(found) < 2:
            raise LookupError(f"{self.path} has no earlier version")
        self._point(found[0][1], found[0][2])
        return f"{self.path}/{found[0][1]}"

    def keep_only_current(self) -> None:
        """Replaces the tables of the version before by empty ones, once no reader needs them."""
        found = self._published()
        if len(found) > 1:
            place = found[0][1]
            self._point(f"x{place}", "")
            folder, system = _hadoop(self.spark, f"{self.path}/{place}")
            for table in system.listStatus(folder):
                self.spark.range(0).write.mode("overwrite").parquet(table.getPath().toString())

    def table(self, name: str, schema: str) -> DataFrame:
        """A table of the published version."""
        return self.spark.read.schema(schema).parquet(f"{self.current()}/{name}")
