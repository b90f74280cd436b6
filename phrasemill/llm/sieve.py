"""A table of bits that says which 64-bit hashes may be in a set.

The table has a fixed size, whatever the set. It never misses a hash of the
set. It lets some others through, more as the set grows, so it only saves
shuffling rows that a join would drop anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 27


def sieve(hashes: DataFrame) -> np.ndarray:
    """The bits for the hashes in the only column of a table, 64 in each number."""
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - SIEVE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    cells = hashes.select(F.shiftright(slot, 6).cast("int").alias("cell"), bit.alias("bit"))
    # The driver gets at most one row for each number of the table.
    found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.uint64)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the set."""
    slot = hashes >> np.uint64(64 - SIEVE_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
