"""Counts of word sequences as a weighted acyclic automaton in a few flat arrays.

A path from the root reads up to three words and ends with their count, so the
count of a shorter sequence is the sum over the range of paths that begin with
it. Words are 64-bit hashes here; END stands where a sequence has no further
word. Paths are sorted, which lets automata of many shards be united by one
sort, and their weights be summed, without ever building a tree of objects.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import zstandard

END = np.uint64(0)
# Three indexes of this many bits fit into one 64-bit sort key.
KEY_BITS = 21
_PACK, _UNPACK = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


class Transducer(NamedTuple):
    """symbols: sorted hashes; arcs: three rows of indexes into them, sorted by path; weight: count of each path."""

    symbols: np.ndarray
    arcs: np.ndarray
    weight: np.ndarray


def _summed(symbols: np.ndarray, arcs: np.ndarray, weight: np.ndarray) -> Transducer:
    """Sorts paths and adds up the weights of equal ones."""
    if len(symbols) <= 1 << KEY_BITS:
        wide = arcs.astype(np.uint64)
        order = np.argsort(wide[0] << np.uint64(2 * KEY_BITS) | wide[1] << np.uint64(KEY_BITS) | wide[2])
    else:
        order = np.lexsort(arcs[::-1])
    arcs, weight = arcs[:, order], weight[order]
    starts = run_starts(arcs)
    return Transducer(symbols, arcs[:, starts], np.add.reduceat(weight, starts) if len(starts) else weight)


def run_starts(sorted_arcs: np.ndarray) -> np.ndarray:
    """Where a new path begins among sorted rows of indexes."""
    if not sorted_arcs.shape[1]:
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.append(True, (sorted_arcs[:, 1:] != sorted_arcs[:, :-1]).any(axis=0)))


def build(paths: np.ndarray) -> Transducer:
    """The automaton of word sequences given as three rows of hashes, each sequence counted once."""
    symbols, arcs = np.unique(paths, return_inverse=True)
    return _summed(symbols, arcs.reshape(paths.shape).astype(np.uint32), np.ones(paths.shape[1], np.int64))


def union(parts: list[Transducer]) -> Transducer:
    """One automaton for all parts; a path's weight is the sum of its weights in them."""
    symbols = np.unique(np.concatenate([p.symbols for p in parts]))
    arcs = [np.searchsorted(symbols, p.symbols).astype(np.uint32)[p.arcs] for p in parts]
    return _summed(symbols, np.concatenate(arcs, axis=1), np.concatenate([p.weight for p in parts]))


def prefix_sums(whole: Transducer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(paths as hashes, count) of all sequences of 2 or 3 words."""
    starts = run_starts(whole.arcs[:length])
    count = np.add.reduceat(whole.weight, starts) if len(starts) else whole.weight
    paths = whole.symbols[whole.arcs[:length, starts]]
    full = paths[-1] != END
    return paths[:, full], count[full]


def select(whole: Transducer, paths: np.ndarray) -> Transducer:
    """The automaton of some paths only, given by ascending positions."""
    used, arcs = np.unique(whole.arcs[:, paths], return_inverse=True)
    return Transducer(whole.symbols[used], arcs.reshape(3, -1).astype(np.uint32), whole.weight[paths])


def to_bytes(part: Transducer) -> bytes:
    """The arrays, small indexes first by byte so that they compress, behind their two lengths."""
    sizes = np.array([len(part.symbols), len(part.weight)], "<u8")
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(-1, 4).T) for a in (part.arcs.ravel(), part.weight.astype("<u4"))]
    return sizes.tobytes() + _PACK.compress(b"".join([part.symbols.astype("<u8").tobytes(), *(p.tobytes() for p in planes)]))


def from_bytes(data: bytes) -> Transducer:
    n_symbols, n = np.frombuffer(data, "<u8", 2).tolist()
    raw = _UNPACK.decompress(data[16:])
    symbols = np.frombuffer(raw, "<u8", n_symbols)

    def joined(at: int, count: int) -> np.ndarray:
        planes = np.frombuffer(raw, np.uint8, 4 * count, at).reshape(4, count)
        return np.ascontiguousarray(planes.T).view("<u4").ravel()

    at = 8 * n_symbols
    return Transducer(symbols, joined(at, 3 * n).reshape(3, n), joined(at + 12 * n, n).astype(np.int64))
