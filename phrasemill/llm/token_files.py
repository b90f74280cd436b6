"""Token ids in binary files with word-aligned Simple-8b coding.

A file holds the ids of consecutive documents. Every 64-bit word has a 4-bit
selector and as many ids as fit at the selector's width into the other 60
bits. Selector 0 is the escape for values of more than 60 bits: the next word
holds the value in full. Blocks of 65,536 ids start at known words, so any
block decodes on its own with array operations.

Layout, all little-endian 64-bit integers: the words of all blocks; doc_id of
each document; number of ids of each document; first word of each block; then
the numbers of words, documents, blocks and ids.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, count, repeat
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from phrasemill.llm.bpe import byte_letters, vocabulary_text
from phrasemill.llm.words import pieces
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder

# Ids in a word and their width in bits, by selector; 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
# The lowest selector wide enough for a number of so many bits; none is for more than 60.
LOWEST = np.append(np.searchsorted(WIDTHS[1:], np.arange(61)) + 1, [len(WIDTHS)] * 5).astype(np.uint8)
BLOCK = 1 << 16
END_OF_DOCUMENT = 2
CACHED_WORDS = 600_000
WORDS_IN_TEXT = 1000
SLICE_BYTES = 4 << 20  # texts whose new words are encoded together
GREEK = 0xCD  # the first byte of Greek letters; those of Latin ones are lower
LAST_STOP = re.compile(rb"[.,](?<=[a-z].)(?=\s)")  # begins with the rarest part, which is found fastest


def pack(ids: np.ndarray) -> np.ndarray:
    """The 64-bit words of one block of non-negative ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    selector = np.zeros(n, np.int8)
    # Above 2^53 this may round up to one bit more, which is still wide enough.
    lowest = LOWEST[np.minimum(np.frexp(ids.astype(np.float64))[1], 64)]
    for s in range(len(COUNTS) - 1, 0, -1):
        # A selector fits where its count of ids in a row are narrow enough; padding behind the end is.
        wide = np.flatnonzero(lowest > s)
        if not len(wide):
            selector[:] = s
            continue
        # Between two wide ids, as many places have room as the gap is longer than the count, and one.
        edges = np.concatenate([[-1], wide, [n + COUNTS[s] - 1]])
        places = np.diff(edges) - COUNTS[s]
        long = np.flatnonzero(places > 0)
        if not len(long):
            break  # no room for more ids of fewer bits either
        places = places[long]
        room = np.repeat(edges[long] + 1 - np.cumsum(places) + places, places) + np.arange(places.sum())
        selector[room] = s
    follow, at, starts = (np.arange(n) + COUNTS[selector]).tolist(), 0, []
    while at < n:
        starts.append(at)
        at = follow[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    size = np.where(chosen == 0, 2, 1)
    spot = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    padded = np.concatenate([ids, np.zeros(int(COUNTS.max()), np.uint64)])
    for s in np.unique(chosen):
        mine = chosen == s
        if s == 0:
            words[spot[mine] + 1] = ids[starts[mine]]
            continue
        shift = np.arange(COUNTS[s]) * WIDTHS[s]
        value = padded[starts[mine][:, None] + np.arange(COUNTS[s])] << shift.astype(np.uint64)
        words[spot[mine]] = np.bitwise_or.reduce(value, axis=1) | np.uint64(int(s) << 60)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first n ids of a block's words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    head = np.ones(len(words), bool)
    for at in np.flatnonzero(selector == 0):
        if head[at]:
            head[at + 1] = False
    heads = np.flatnonzero(head)
    chosen = selector[heads]
    first = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    out = np.zeros(int(COUNTS[chosen].sum()), np.uint64)
    for s in np.unique(chosen):
        mine = chosen == s
        if s == 0:
            out[first[mine]] = words[heads[mine] + 1]
            continue
        shift = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        value = (words[heads[mine]][:, None] >> shift) & np.uint64((1 << int(WIDTHS[s])) - 1)
        out[first[mine][:, None] + np.arange(COUNTS[s])] = value
    return out[:n]


def write_file(path: str, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write documents (doc_id, ids) in the given order; returns how many documents and ids."""
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    doc_ids, lengths, blocks, waiting, words, total = [], [], [], [], 0, 0
    with system.open_output_stream(name) as out:

        def flush(ids: np.ndarray) -> None:
            nonlocal words
            packed = pack(ids)
            blocks.append(words)
            words += len(packed)
            out.write(packed.astype("<u8").tobytes())

        held = 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(ids))
            total += len(ids)
            waiting.append(ids)
            held += len(ids)
            if held >= BLOCK:
                joined = np.concatenate(waiting)
                for at in range(0, held - BLOCK + 1, BLOCK):
                    flush(joined[at : at + BLOCK])
                waiting = [joined[held - held % BLOCK :]]
                held %= BLOCK
        if held:
            flush(np.concatenate(waiting))
        for numbers in (doc_ids, lengths, blocks, [words, len(doc_ids), len(blocks), total]):
            out.write(np.array(numbers, "<i8").tobytes())
    return len(doc_ids), total


def read_file(path: str) -> Iterator[tuple[int, np.ndarray]]:
    """The documents (doc_id, ids) of a file in their order, one block in memory at a time."""
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as file:
        end = file.size()
        words, docs, blocks, total = np.frombuffer(file.read_at(32, end - 32), "<i8").tolist()
        tables = np.frombuffer(file.read_at(8 * (2 * docs + blocks), 8 * words), "<i8")
        starts = [*tables[2 * docs :].tolist(), words]
        have, held, block = [], 0, 0
        for doc_id, length in zip(tables[:docs].tolist(), tables[docs : 2 * docs].tolist(), strict=True):
            while held < length:
                part = np.frombuffer(file.read_at(8 * (starts[block + 1] - starts[block]), 8 * starts[block]), "<u8")
                have.append(unpack(part, min(BLOCK, total - block * BLOCK)))
                held += len(have[-1])
                block += 1
            joined = np.concatenate(have) if have else np.zeros(0, np.uint64)
            yield doc_id, joined[:length]
            have, held = [joined[length:]], held - length


class WordEncoder:
    """Encodes texts with a tokenizer that lowers case and drops white space, one distinct word at a time.

    ASCII letters are lowered first, and a full stop or comma between a letter
    and white space counts as a word, as it does for the tokenizer. The new
    words of many texts go to the tokenizer in one call. Words not seen since
    the table of known words was last full are forgotten.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Takes words whose letters stand for the bytes of lower case already.
        self.mapped = Tokenizer.from_str(vocabulary)
        self.mapped.no_truncation()
        self.mapped.no_padding()
        self.mapped.normalizer = None
        self.mapped.pre_tokenizer = WhitespaceSplit()
        self.shown = {byte: letter for letter, byte in byte_letters().items() if byte != ord(" ")}
        # No word holds a special token's name, so it can stand between words.
        self.between, self.name = next((k, t.content) for k, t in self.tokenizer.get_added_tokens_decoder().items() if "<|" in t.content)
        # Ids that end a run of letters; a word of letters alone is one such run.
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[ends] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _ids(self, text: str, tokenizer: Tokenizer | None = None) -> bytes:
        return array("I", (tokenizer or self.tokenizer).encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _split(self, ids: bytes, words: list[str]) -> list[bytes]:
        """The ids of each word of letters, from those of all; white space between words has no ids."""
        ends = (4 * np.flatnonzero(self.last[np.frombuffer(ids, np.uint32)]) + 4).tolist()
        if len(ends) != len(words):  # a letter whose lower case is not a letter alone
            return self._any_ids(words)
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _latin_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word of Latin letters. Their case and bytes are mapped here, for all words at once."""
        text = " ".join(words)
        lower = text.lower()
        if len(lower) != len(text):
            return self._any_ids(words)
        return self._split(self._ids(lower.encode().decode("latin-1").translate(self.shown), self.mapped), words)

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word of letters of any script."""
        return self._split(self._ids(" ".join(words)), words)

    def _any_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text for all, with a special token between words."""
        ids = self._ids(self.name.join(words))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == self.between)).tolist()
        return [ids[a:b] for a, b in zip([0, *[e + 4 for e in ends]], [*ends, len(ids)], strict=True)]

    def _word_ids(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """(word, ids) of all words, in any order."""
        texts = [w.decode() for w in words]
        kinds = [(1 if max(w) < GREEK else 2) if t.isalpha() else 0 for w, t in zip(words, texts)]
        for kind, encode in enumerate((self._any_ids, self._latin_ids, self._letter_ids)):
            mine = [k for k, own in enumerate(kinds) if own == kind]
            for at in range(0, len(mine), WORDS_IN_TEXT):
                some = mine[at : at + WORDS_IN_TEXT]
                yield from zip([words[k] for k in some], encode([texts[k] for k in some]), strict=True)

    def _learn(self, words: set[bytes]) -> None:
        again = words.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self.known.update(self._word_ids(list(words - again)))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, the end-of-document id included."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        # Special tokens have upper and lower case, and only they hold "<|".
        split = [None if "<|" in text else LAST_STOP.sub(rb" \g<0>", text.encode().lower()).split() for text in texts]
        found = [list(map(self.known.get, words or (), repeat(b""))) for words in split]
        gaps = [list(compress(count(), map(not_, ids))) for ids in found]
        self._learn({words[k] for words, places in zip(split, gaps) for k in places})
        for text, words, ids, places in zip(texts, split, found, gaps, strict=True):
            for k in places:
                ids[k] = self.known[words[k]]
            body = self._ids(text) if words is None else b"".join(ids)
            yield np.append(np.frombuffer(body, np.uint32), np.uint32(END_OF_DOCUMENT))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def write_tokens(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Write the ids of all documents as files in `folder`, in ascending doc_id order over all files.

    Returns one row per file: path, first_id (lowest doc_id), n_docs, n_ids.
    Each attempt of a task writes a file of its own; only files in the
    returned table count, so a repeated task does no harm. Null texts are
    empty, and rows without a doc_id are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/tokens-{uuid.uuid4().hex}.s8b"
        first: list[int] = []

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                first.extend(ids[: 1 - len(first)])
                for at, texts in pieces(batch.column(1), SLICE_BYTES):
                    yield from zip(ids[at:], _encoder(vocabulary).encode(texts.to_pylist()))

        n_docs, n_ids = write_file(path, documents())
        if n_docs:
            names = ["path", "first_id", "n_docs", "n_ids"]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, first[0], n_docs, n_ids)], names)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return rows.mapInArrow(write, "path string, first_id bigint, n_docs bigint, n_ids bigint")


def read_tokens(files: DataFrame) -> DataFrame:
    """What the files hold: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row per file: the running total is small.
    before = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return placed.repartition(parts).mapInArrow(read, schema)


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files and list what the files hold when read back."""
    vocabulary = vocabulary_text(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = run_folder(spark, "tokens")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    spark.range(0).write.parquet(f"{folder}/ids")  # makes the folder
    files = write_tokens(read_table(spark, data_dir, "documents"), f"{folder}/ids", vocabulary)
    return read_tokens(materialize(files, f"{folder}/files"))
