"""Token counts of prefixes against the tokenizers library, which encodes each prefix anew."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasemill.llm import prefix_counts as pc
from phrasemill.llm.bpe import vocabulary_text


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_prefix_counts_like_the_library(path):
    library, counter = Tokenizer.from_file(path), pc.PrefixCounter(vocabulary_text(path))
    rng = random.Random(3)
    parts = ["we'll", "they're", "'ve", "don't", "  ", "\n\n", "\t", " ", "---", "the", "é", "漢字", "🙂", "12", "<|endoftext|>", "x"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    for text in ["", " ", "a  <|endoftext|>", "<|endoftext|><|endoftext|>", "-" * 200, " " * 150 + "x", *texts]:
        whole = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(1, len(text) + 1)]
        assert counter.counts(text).tolist() == whole, text


def test_questions_are_answered_from_the_counts(spark, path):
    texts = [(1, "some words  and more of them"), (2, ""), (3, None), (3, None), (4, "x" * 3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    vocabulary = vocabulary_text(path)
    stored = docs.select("text", pc.prefix_counts(F.col("text"), vocabulary).alias("counts"),
                         pc.token_budget(F.col("text"), vocabulary, 4).alias("asked"))
    rows = stored.select("*", pc.tokens_up_to(F.col("counts"), 7).alias("cut"),
                         pc.characters_within(F.col("counts"), 4).alias("fits")).collect()
    counter = pc.PrefixCounter(vocabulary)
    for r in rows:
        counts = counter.counts(r.text or "")
        assert r.counts == counts.tolist() and r.asked.n_tokens == (counts[-1] if len(counts) else 0)
        assert r.cut == (counts[min(7, len(counts)) - 1] if len(counts) else 0)
        assert r.fits == r.asked.fitting_chars == max(np.flatnonzero(counts <= 4) + 1, default=0)
