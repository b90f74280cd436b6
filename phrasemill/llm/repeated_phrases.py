"""Removal of passages that repeat across documents.

A passage is 13 consecutive words. Its words are removed from every document
but the first (by doc_id) that holds it.

1. Every passage has an anchor: the least hash among its 4-word grams. Equal
   passages have equal anchors. Anchors of at least two documents are confirmed.
2. For each passage with a confirmed anchor, the first and last document are
   found. They are combined before they move, and dealt out by the whole
   passage, so a short line that many documents hold between other words, or a
   long one that they all share, never fills one task.
3. Each document loses the words of passages with an earlier first document.

Passages are told apart by a 64-bit hash. Among a billion different ones, the
chance that any two share it is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.sieve import passes, sieve
from phrasemill.llm.words import Words, covered, ngrams, pieces
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder

PASSAGE = 13
GRAM = 4


def passage_anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, anchor) of every passage, in the order of `ngrams`."""
    count = len(hashes) - PASSAGE + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts, found = ngrams(words, hashes, GRAM)
    grams = np.full(len(hashes) - GRAM + 1, np.iinfo(np.uint64).max)
    grams[starts] = found
    least = grams[:count].copy()
    for k in range(1, PASSAGE - GRAM + 1):
        np.minimum(least, grams[k : k + count], out=least)
    whole = np.flatnonzero(words.text_of[:count] == words.text_of[PASSAGE - 1 :])
    return whole, least[whole]


def repeats(docs: DataFrame) -> DataFrame:
    """(row, starts): for each document row with removable passages, the words where these begin.

    row is `row_key` of doc_id and text. Rows without a doc_id neither lose
    words nor make others lose them.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), row_key().alias("row"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for at, part in pieces(batch.column(1)):
                words = Words(part)
                starts, anchor = passage_anchors(words, words.hashes())
                text = words.text_of[starts]
                new = np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))[: len(starts)]
                columns = [anchor[new].view(np.int64), ids[at + text[new]]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "doc_id"])

    def in_two_documents(rows: DataFrame, key: str) -> DataFrame:
        ends = rows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        return ends.where("first < last").select(key, "first")

    seen = texts.select("doc_id", "text").mapInArrow(anchors, "anchor bigint, doc_id bigint")
    confirmed = materialize(in_two_documents(seen, "anchor").select("anchor"), f"{folder}/anchors")
    # It saves sending most passages that are in one document.
    shared = spark.sparkContext.broadcast(sieve(confirmed))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, part in pieces(batch.column(2)):
                words = Words(part)
                hashes = words.hashes()
                kept = passes(bits, passage_anchors(words, hashes)[1])
                starts, passage = (x[kept] for x in ngrams(words, hashes, PASSAGE))
                text = words.text_of[starts]
                begin = (starts - words.first[text]).astype(np.int32)
                columns = [passage.view(np.int64), ids[at + text], rows[at + text], begin]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["passage", "doc_id", "row", "begin"])

    found = texts.mapInArrow(passages, "passage bigint, doc_id bigint, row bigint, begin int")
    firsts = materialize(in_two_documents(found, "passage"), f"{folder}/firsts")
    late = found.join(firsts, "passage").where("first < doc_id")
    return late.groupBy("row").agg(F.collect_set("begin").alias("starts"))


def row_key() -> Column:
    """Identifies a document row by its id and text."""
    return F.xxhash64("doc_id", "text")


def _without(texts: pa.Array, starts: pa.Array) -> pa.Array:
    out = []
    for at, part in pieces(texts):
        words = Words(part)
        begins = [np.array(x.as_py() or [], np.int64) + words.first[k] for k, x in enumerate(starts.slice(at, len(part)))]
        gone = covered(np.concatenate(begins), PASSAGE, len(words.start))
        removed = words.per_text(gone, by_word=True).tolist()
        joined = words.chars.tobytes().decode("utf-32-le")
        left = [joined[a:b] for a, b in zip(words.start.tolist(), words.stop.tolist(), strict=True)]
        for k, n in enumerate(removed):
            own = slice(words.first[k], words.first[k + 1])
            kept = left[own] if not n else [w for w, g in zip(left[own], gone[own].tolist(), strict=True) if not g]
            out.append({"n_words": int(words.counts[k]), "n_removed": n, "kept": " ".join(kept)})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each document; kept has the words that stay, joined by spaces."""
    found = repeats(docs)
    rows = docs.select("doc_id", "text", row_key().alias("row")).join(found, "row", "left")
    strip = F.arrow_udf(_without, "struct<n_words: bigint, n_removed: bigint, kept: string>")
    return rows.select("doc_id", strip("text", "starts").alias("w")).select("doc_id", "w.*")


def repeated_phrase_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every document: doc_id, n_words, n_removed and a digest of the rest."""
    kept = without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
