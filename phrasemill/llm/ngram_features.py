"""Hashed word and character n-gram features of texts.

A text's features are its word unigrams and bigrams and its character
4-grams, each hashed to one of 2^bits slots. A word followed by itself is the
same bigram for every word. Words and characters form two groups of equal
total weight, so long and short texts compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from phrasemill.llm.words import Words, mix, ngrams

CHAR_RUN = 4
REPEATED = np.uint64(0x5EED << 48)


def slots(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for characters: (slot of each n-gram, end of each text in that list)."""
    w = Words(texts)
    h = w.hashes()
    down = np.uint64(64 - bits)
    first, pairs = ngrams(w, h, 2)
    pairs[h[first] == h[first + 1]] = REPEATED
    pair_count = np.maximum(w.counts - 1, 0)
    place = np.concatenate([w.text_of, np.repeat(np.arange(len(texts)), pair_count)])
    order = np.argsort(place, kind="stable")
    word_slots = (np.concatenate([h, pairs]) >> down).astype(np.int32)[order]

    c, run = w.chars.astype(np.uint64), CHAR_RUN
    lengths = w.ends - w.begins
    count = max(len(c) - run + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(run):
        total = (total << np.uint64(16)) + total + c[k : k + count]
    whole = np.ones(count, bool)
    for k in range(1, run):
        behind = w.ends - k
        whole[behind[(behind >= w.begins) & (behind < count)]] = False
    char_slots = (mix(total[whole]) >> down).astype(np.int32)
    return [
        (word_slots, np.cumsum(w.counts + pair_count)),
        (char_slots, np.cumsum(np.maximum(lengths - run + 1, 0))),
    ]


def mean_weights(features: list[tuple[np.ndarray, np.ndarray]], table: np.ndarray) -> np.ndarray:
    """For each text, the mean table entry over both groups of features (0 for an empty group)."""
    out = 0.0
    for slot, ends in features:
        total = np.concatenate([[0.0], np.cumsum(table[slot], dtype=np.float64)])[np.concatenate([[0], ends])]
        out = out + np.diff(total) / np.maximum(np.diff(np.concatenate([[0], ends])), 1) / len(features)
    return out


def rows(features: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct slots and their weights, which sum to 1 over both groups."""
    out = []
    for k in range(len(features[0][1])):
        slot, weight = [], []
        for all_slots, ends in features:
            own, times = np.unique(all_slots[ends[k - 1] if k else 0 : ends[k]], return_counts=True)
            slot.append(own)
            weight.append(times / max(times.sum(), 1) / len(features))
        own, where = np.unique(np.concatenate(slot), return_inverse=True)
        out.append((own, np.bincount(where, np.concatenate(weight), len(own)).astype(np.float32)))
    return out
