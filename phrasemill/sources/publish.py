"""Sending finished serving rows to an external store.

`publish` runs one writer per partition on the executors, never through
Spark's driver. The rows should hold one whole list or document per key (for
example the output of `ordered_lists` or `documents`): Spark may retry a
task, so the writer must replace a key's value rather than append to it,
which makes a retried partition harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, Row


class KeyWriter(Protocol):
    def put(self, row: Row) -> None: ...

    def close(self) -> None: ...


def publish(rows: DataFrame, writer_factory: Callable[[], KeyWriter]) -> None:
    """Write every row with one writer per partition, opened and closed on the executor."""

    def write_partition(part: Iterable[Row]) -> None:
        writer = writer_factory()
        try:
            for row in part:
                writer.put(row)
        finally:
            writer.close()

    rows.foreachPartition(write_partition)
