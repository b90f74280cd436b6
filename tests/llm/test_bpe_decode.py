"""Ids in Arrow arrays decoded against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from phrasemill.llm.bpe import Bpe, vocabulary_text


def test_arrow_ids_decode_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own, rng = Tokenizer.from_file(path), Bpe(vocabulary_text(path)), random.Random(6)
    # Made-up id lists; most of those with few letters are no valid UTF-8.
    single = [t for t, text in own.bytes_of.items() if len(text) == 1]
    lists = [[], list(own.special.values())]
    lists += [rng.choices(pool, k=rng.randint(1, 40)) for pool in (single, list(own.bytes_of)) for _ in range(500)]
    stored = pa.array(lists, pa.list_(pa.int32()))
    for ids, row in zip(lists, stored, strict=True):
        assert own.decode(row.values) == own.decode(ids) == library.decode(ids, skip_special_tokens=False)
