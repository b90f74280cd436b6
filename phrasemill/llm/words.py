"""Words and n-grams of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays. They are cut into pieces of bounded
size, so memory follows the longest single text and not the batch. Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse modulo 2^64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        have = np.full(max(n, min(1 << n.bit_length(), PIECE_CHARS + 1)), np.uint64(factor))
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= PIECE_CHARS + 1:
            _powers[kind] = have
    return have[:n]


def pieces(texts: pa.Array, limit: int = PIECE_CHARS) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) slices with at most `limit` bytes each, or one longer text."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, stop - at)
        at = stop


class Words:
    """The words of some texts: maximal runs of characters other than space and \\t..\\r.

    chars: code points of all texts, joined; ends: where each text ends in them.
    start, stop: the words' places in chars. first: index of each text's first
    word, with the number of words at the end. With fold_case, A-Z count as a-z.
    The characters in `marks` stand between words, too.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, marks: str = ""):
        joined = "".join(texts.to_pylist())
        self.chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        if fold_case:
            self.chars = self.chars + np.uint32(32) * ((self.chars >= 65) & (self.chars <= 90))
        lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        self.inside = (self.chars != 32) & ((self.chars < 9) | (self.chars > 13))
        for mark in marks:
            self.inside &= self.chars != ord(mark)
        opens = self.inside.copy()
        opens[1:] &= ~self.inside[:-1]
        edge = self.begins[lengths > 0]
        opens[edge] = self.inside[edge]
        closes = self.inside.copy()
        closes[:-1] &= ~self.inside[1:]
        closes[self.ends[lengths > 0] - 1] = self.inside[self.ends[lengths > 0] - 1]
        self.start, self.stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.append(np.searchsorted(self.start, self.begins), len(self.start))
        self.counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        total = np.zeros(len(self.chars) + 1, np.uint64)
        np.cumsum(self.chars * _power("up", len(self.chars)), out=total[1:])
        return mix((total[self.stop] - total[self.start]) * _power("down", len(self.chars) + 1)[self.start])

    def per_text(self, flags: np.ndarray, by_word: bool = False) -> np.ndarray:
        """How many flags are set in each text; one flag per character or per word."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]] if by_word else total[self.ends] - total[self.begins]


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of n words inside one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(words.text_of[:count] == words.text_of[n - 1 :])
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return whole, mix(total[whole])


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Flags of `size` words that lie in a run of n words beginning at one of the distinct `starts`."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] += 1
    steps[np.minimum(starts + n, size)] -= 1 if len(starts) else 0
    if len(starts) and starts.max() + n > size:
        raise ValueError("a run ends behind the last word")
    return np.cumsum(steps[:size]) > 0
