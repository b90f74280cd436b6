"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For each prefix of a piece of text, exactly one token can end its encoding: a
token that matches there as a suffix and that is compatible with the last
token of the shorter prefix before it. An automaton over the vocabulary finds
the suffix matches; following the stored last tokens back from the end gives
the ids. The work grows with the length of the piece, and the ids equal those
of merging pairs by rank.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.memo import Memo
from phrasemill.llm.words import pieces as slices
from phrasemill.sources.tables import read_table

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
CACHED_PIECES = 150_000
CACHED_PAIRS = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary file writes for each byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Bpe:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_at = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        ids = {k: v for k, v in file["model"]["vocab"].items() if k not in self.special}
        self.bytes_of = {v: bytes(letters[c] for c in k) for k, v in ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair = (ids[left], ids[right])
            self.merges.setdefault(pair, rank)
            made.setdefault(ids[left + right], (rank, *pair))
        self.right_edge = Memo(lambda t: self._edge(t, made, 2), len(self.bytes_of))
        self.left_edge = Memo(lambda t: self._edge(t, made, 1), len(self.bytes_of))
        self.automaton = ahocorasick.Automaton()
        for token, text in self.bytes_of.items():
            if len(text) == 1 or token in made:
                self.automaton.add_word(text.decode("latin-1"), (token, len(text)))
        self.automaton.make_automaton()
        self.bytes_of |= {v: k.encode() for k, v in self.special.items()}
        self.texts = pa.array([self.bytes_of.get(t) for t in range(max(self.bytes_of) + 1)], pa.binary())
        # A pair of tokens is one number here, which takes less memory than a tuple.
        self.fits = Memo(lambda pair: self._compatible(*divmod(pair, len(self.bytes_of))), CACHED_PAIRS)
        self.known = Memo(lambda piece: array("i", self.encode_piece(piece)).tobytes(), CACHED_PIECES)
        self.pieces = regex.compile(PIECES)

    @staticmethod
    def _edge(token: int, made: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, int, int]]:
        """What stands at one edge of a token over time: (part, rank that makes it, rank that uses it up)."""
        out, ends = [], len(made) + 1
        while True:
            rule = made.get(token)
            out.append((token, rule[0] if rule else -1, ends))
            if not rule:
                return out
            token, ends = rule[side], rule[0]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens encode to just these two: no merge crosses their border.

        A merge crosses if its two parts stand at the border together when its
        turn comes. Among merges of equal rank, the one further left is first.
        """
        for x, x_made, x_used in self.right_edge[left]:
            for y, y_made, y_used in self.left_edge[right]:
                rank = self.merges.get((x, y))
                if rank is not None and x_made < rank < x_used and y_made < rank <= y_used:
                    return False
        return True

    def prefixes(self, piece: str) -> tuple[list[int], list[int]]:
        """For each prefix of a piece, in bytes: the last token of its encoding, and its number of tokens.

        The number is 0 for the empty prefix and for one without an encoding of its own.
        """
        raw = piece if piece.isascii() else piece.encode().decode("latin-1")
        last, counts = [0] * (len(raw) + 1), [0] * (len(raw) + 1)
        fits, size_of = self.fits, len(self.bytes_of)
        for end, (token, size) in self.automaton.iter(raw):
            end += 1
            if not counts[end]:
                start = end - size
                if not start or counts[start] and fits[last[start] * size_of + token]:
                    last[end], counts[end] = token, counts[start] + 1
        return last, counts

    def encode_piece(self, piece: str) -> list[int]:
        last, _ = self.prefixes(piece)
        ids, at = [], len(last) - 1
        while at:
            ids.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return ids[::-1]

    def segments(self, text: str) -> Iterator[str | int]:
        """The stretches of ordinary text and the ids of the special tokens between them."""
        at = 0
        for found in self.special_at.finditer(text):
            yield text[at : found.start()]
            yield self.special[found.group()]
            at = found.end()
        yield text[at:] if at else text

    def encoded(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers; the strings of special tokens give their ids."""
        out = []
        for part in self.segments(text):
            if isinstance(part, int):
                out.append(array("i", [part]).tobytes())
            else:
                out += map(self.known.__getitem__, self.pieces.findall(part))
        self.known.trim()
        self.fits.trim()
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encoded(text), np.int32).tolist()

    def decode(self, ids: list[int] | pa.Array) -> str:
        """The text of the ids. Those of an Arrow array never become Python numbers, which takes as long as encoding."""
        taken = self.texts.take(ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int32()))
        # The last buffer holds the bytes of all tokens taken, one after the other.
        return str(taken.buffers()[-1] or b"", "utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> Bpe:
    return Bpe(vocabulary)


def vocabulary_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(bpe: Bpe, texts: pa.Array) -> pa.ListArray:
    """The ids of many texts in one flat buffer, never as Python numbers."""
    flat, ends = bytearray(), [0]
    for _, part in slices(texts):
        for text in part.to_pylist():
            flat += bpe.encoded(text)
            ends.append(len(flat) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))


def encode_column(text: Column, vocabulary: str) -> Column:
    """The token ids of each text; a null text has none, like an empty one."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _id_lists(_loaded(vocabulary), texts)

    return encoded(text)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """The text of each list of ids; bytes that are no UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        bpe = _loaded(vocabulary)
        return pa.array([bpe.decode(x.values if x.is_valid else []) for x in lists], pa.string())

    return decoded(ids)


def round_trip_column(text: Column, vocabulary: str) -> Column:
    """A struct of each text's ids and the text decoded from them, encoded once."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        bpe = _loaded(vocabulary)
        ids = _id_lists(bpe, texts)
        decoded = pa.array((bpe.decode(x.values) for x in ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(text)


def with_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents with a column token_ids; a column of that name is replaced."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return docs.withColumn("token_ids", encode_column(F.col("text"), vocabulary_text(path)))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens and digests of the ids and of the decoded text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = vocabulary_text(path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", round_trip_column(F.col("text"), vocabulary).alias("t"))
    return found.select(
        "doc_id",
        F.size("t.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
