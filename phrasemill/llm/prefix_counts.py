"""How many tokens each prefix of a text has, found once and asked often.

Byte-level BPE ends the encoding of every prefix with one certain token, so
dynamic programming gives a prefix's number of tokens as that of the shorter
prefix before its last token, plus one. The counts of all prefixes answer
where to cut a text for a budget, or how many tokens a cut text has, without
encoding again.

A prefix is encoded as a text of its own. That matters in three places, where
a cut moves the borders of the pieces that merges stay within: behind white
space before a word, inside a contraction, and inside a special token.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.bpe import CACHED_PIECES, Bpe, vocabulary_text
from phrasemill.llm.memo import Memo
from phrasemill.llm.words import pieces as slices
from phrasemill.sources.tables import read_table

TOKEN_LIMIT = 512
# White space of two or more characters before something else: its last one belongs to the next piece.
GAP = regex.compile(r"\p{White_Space}{2,}(?=\P{White_Space})")


class PrefixCounter:
    """Counts the tokens of every prefix of a text, by code points."""

    def __init__(self, vocabulary: str):
        self.bpe = Bpe(vocabulary)
        self.steps = Memo(self._steps, CACHED_PIECES)

    def _piece_counts(self, piece: str) -> list[int]:
        """Tokens of each prefix of one piece."""
        # Most pieces are short words, for which plain lists take a fraction of the time of arrays.
        _, counts = self.bpe.prefixes(piece)
        if len(counts) == len(piece) + 1:
            return counts[1:]
        # Prefixes that end inside a character do not count.
        raw = piece.encode()
        return [counts[end] for end in range(1, len(raw)) if (raw[end] & 0xC0) != 0x80] + counts[-1:]

    def _steps(self, piece: str) -> bytes:
        """What each character of a piece adds to the count; it can be negative, as tokens merge."""
        counts = self._piece_counts(piece)
        if piece[0] == "'":
            for end in range(2, len(piece)):
                # A cut contraction is no contraction.
                counts[end - 1] = sum(self._piece_counts(part)[-1] for part in self.bpe.pieces.findall(piece[:end]))
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        steps = b"".join(map(self.steps.__getitem__, self.bpe.pieces.findall(text)))
        counts = np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int32)
        for gap in GAP.finditer(text):
            before = counts[gap.start() - 1] if gap.start() else 0
            counts[gap.end() - 1] = before + np.frombuffer(self.steps[gap.group()], np.int32).sum()
        return counts

    def counts(self, text: str) -> np.ndarray:
        """For each character, the number of tokens of the text up to and with it."""
        parts, total, ordinary = [], 0, ""
        for part in self.bpe.segments(text):
            if isinstance(part, str):
                counts = self._ordinary(part)
                ordinary = part
            else:
                # Up to its last character, a special token continues the ordinary text before it.
                name = self.bpe.bytes_of[part].decode()
                counts = np.append(self._ordinary(ordinary + name[:-1])[len(ordinary) :], 0)
                total -= len(ordinary) and self._ordinary(ordinary)[-1]
                counts[-1] = 1 + (len(ordinary) and self._ordinary(ordinary)[-1])
            parts.append(counts + np.int32(total))
            total = int(parts[-1][-1]) if len(counts) else total
        self.steps.trim()
        self.bpe.fits.trim()
        return np.concatenate(parts)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> PrefixCounter:
    return PrefixCounter(vocabulary)


def prefix_counts(text: Column, vocabulary: str) -> Column:
    """An array with the number of tokens of each prefix of one or more characters; null counts as empty."""

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        parts = [_counter(vocabulary).counts(t) for _, part in slices(texts) for t in part.to_pylist()]
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))

    return counted(text)


def tokens_up_to(counts: Column, characters: Column | int) -> Column:
    """The number of tokens of a text cut after so many characters; a shorter text stays whole."""
    length = F.least(F.lit(characters), F.size(counts))
    return F.coalesce(F.get(counts, length - 1), F.lit(0))


def characters_within(counts: Column, budget: Column | int) -> Column:
    """The longest prefix, in characters, of at most `budget` tokens."""
    fits = F.transform(counts, lambda n, at: F.when(n <= F.lit(budget), at + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def token_budget(text: Column, vocabulary: str, budget: int) -> Column:
    """A struct of a text's n_tokens and fitting_chars, its longest prefix within the budget.

    The counts of all prefixes are used where they are made, as they take
    more room than the text.
    """

    @F.arrow_udf("struct<n_tokens: bigint, fitting_chars: bigint>")
    def asked(texts: pa.Array) -> pa.Array:
        totals, fitting = [], []
        for _, part in slices(texts):
            for one in part.to_pylist():
                counts = _counter(vocabulary).counts(one)
                totals.append(int(counts[-1]) if len(counts) else 0)
                inside = np.flatnonzero(counts <= budget)
                fitting.append(int(inside[-1]) + 1 if len(inside) else 0)
        return pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                                          ["n_tokens", "fitting_chars"])

    return asked(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, whether it exceeds 512 tokens, and how much of it fits them.

    A null text counts as empty and has no tokens. Repeated rows each give a row.
    """
    vocabulary = vocabulary_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_budget(F.col("text"), vocabulary, TOKEN_LIMIT).alias("t"),
    )
    return found.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                        "t.fitting_chars")
