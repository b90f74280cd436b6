"""Memory that hashing the shingles of many texts takes in one worker."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from phrasemill.llm.ngram_join import shingle_sets


def test_hashing_memory_does_not_follow_the_batch():
    texts = pa.array([f"word{k} and some more words of text number {k} " * 20 for k in range(3000)])
    tracemalloc.start()
    try:
        hashed = sum(1 for _ in shingle_sets(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert hashed == len(texts)
    assert peak < 20e6
