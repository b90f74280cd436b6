"""Memory that scoring many texts takes in one worker."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from phrasemill.llm import quality_rules as q


def test_scoring_memory_does_not_follow_the_batch():
    model = q.NgramModel(np.zeros(1 << q.SLOT_BITS, np.float32), 0.0, 1.0)
    texts = pa.array([f"word{k} and some more words of text number {k} " * 20 for k in range(3000)])
    q.judge(texts[:1], model)  # tables that are made once
    tracemalloc.start()
    try:
        judged = q.judge(texts, model)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(judged) == len(texts)
    assert peak < 20e6
