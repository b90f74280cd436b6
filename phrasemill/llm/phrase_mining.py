"""Finds the phrases of a language: words that stand together more often than their parts would.

1. Every task turns its documents into count transducers: sorted word
   sequences with their counts, one automaton for each range of prefixes.
2. The automata of one prefix range meet in one task, which unites them and
   adds up the weights. What is left are sequences that are frequent enough.
3. The parts of a phrase are looked up by joining these sequences with one
   another. Each part is at least as frequent as the phrase, so it is there.

A frequent word or pair costs a task its different continuations, not its
occurrences, as each shard counts first. Words are compared by 64-bit hashes;
that two of a billion different words share one has a chance of 3 %.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phrasemill.llm import count_transducer as ct
from phrasemill.llm.words import Words, mix, pieces
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder

MARKS = ".,;:!?"
MIN_COUNT = 10
TOP = 2000
SHARD_WORDS = 1_500_000  # words of a language in one automaton
SCALE = 1_000_000
_SHARD_SCHEMA = "part int, lang string, arcs binary, words string, counts binary"
_COUNT_SCHEMA = "lang string, size int, s1 bigint, s2 bigint, s3 bigint, word string, n bigint"


def _sequences(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The up to three words from each word on, within its piece of text."""
    breaks = (words.chars >= 10) & (words.chars <= 13)
    for mark in MARKS:
        breaks |= words.chars == ord(mark)
    piece = np.cumsum(breaks, dtype=np.int64)[words.start]
    out = np.zeros((3, len(hashes)), np.uint64)
    out[0] = hashes
    for k in (1, 2):
        if len(hashes) > k:
            same = (words.text_of[k:] == words.text_of[:-k]) & (piece[k:] == piece[:-k])
            out[k, :-k] = np.where(same, hashes[k:], ct.END)
    return out


def _spelled(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The distinct words: (hash, text)."""
    found, at = np.unique(hashes, return_index=True)
    start, length = words.start[at], words.stop[at] - words.start[at]
    place = np.cumsum(length + 1) - length - 1
    text = np.full(int((length + 1).sum()), ord("\n"), np.uint32)
    into = np.arange(int(length.sum())) + np.repeat(place - np.cumsum(length) + length, length)
    text[into] = words.chars[into - np.repeat(place - start, length)]
    return found, text.tobytes().decode("utf-32-le").split("\n")[:-1]


class _Shard:
    """Sequences and spellings of one language, until they are enough for an automaton."""

    def __init__(self):
        self.paths: list[np.ndarray] = []
        self.spelled: list[tuple[np.ndarray, list[str]]] = []
        self.size = 0

    def add(self, texts: pa.Array) -> None:
        words = Words(texts, fold_case=True, marks=MARKS)
        if len(words.start):
            hashes = words.hashes()
            self.paths.append(_sequences(words, hashes))
            self.spelled.append(_spelled(words, hashes))
            self.size += len(hashes)

    def rows(self, lang: str, ranges: int) -> Iterator[tuple]:
        """One row for each range of prefixes: the automaton, and words with their counts."""
        paths = np.concatenate(self.paths, axis=1)
        symbols, at = np.unique(np.concatenate([s for s, _ in self.spelled]), return_index=True)
        texts = np.array([w for _, found in self.spelled for w in found], object)[at]
        counts = np.bincount(np.searchsorted(symbols, paths[0]), minlength=len(symbols))
        whole = ct.build(paths[:, paths[1] != ct.END])
        heads = whole.symbols[whole.arcs[:2]]
        part_of = {
            "arcs": mix(heads[0] * np.uint64(3) + heads[1]) % np.uint64(ranges),
            "words": mix(symbols) % np.uint64(ranges),
        }
        order = {k: np.argsort(v, kind="stable") for k, v in part_of.items()}
        cuts = {k: np.searchsorted(v[order[k]], np.arange(ranges + 1)) for k, v in part_of.items()}
        for part in range(ranges):
            arcs, own = (order[k][cuts[k][part] : cuts[k][part + 1]] for k in ("arcs", "words"))
            if len(arcs) or len(own):
                numbers = np.stack([symbols[own], counts[own].astype(np.uint64)])
                yield part, lang, ct.to_bytes(ct.select(whole, arcs)), "\n".join(texts[own]), numbers.tobytes()


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split(" ") for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)],
                                      [n for n, _ in fields])


def _shards(ranges: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = defaultdict(_Shard)
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                for _, texts in pieces(batch.column(1).filter(pa.compute.equal(langs, lang))):
                    shards[lang].add(texts)
                    if shards[lang].size >= SHARD_WORDS:
                        yield _batch(list(shards.pop(lang).rows(lang, ranges)), _SHARD_SCHEMA)
        for lang, shard in shards.items():
            if shard.size:
                yield _batch(list(shard.rows(lang, ranges)), _SHARD_SCHEMA)

    return count


class _Range:
    """The united counts of one language in one range of prefixes."""

    def __init__(self):
        self.waiting: list[ct.Transducer] = []
        self.words: dict[int, list] = {}
        self.paths = self.limit = 0

    def add(self, arcs: bytes, words: str, numbers: bytes) -> None:
        self.waiting.append(ct.from_bytes(arcs))
        self.paths += len(self.waiting[-1].weight)
        # Uniting whenever the paths have doubled bounds memory by about twice the result.
        if self.paths > 2 * self.limit + SHARD_WORDS:
            self.waiting = [ct.union(self.waiting)]
            self.paths = self.limit = len(self.waiting[0].weight)
        symbols, counts = np.frombuffer(numbers, np.uint64).reshape(2, -1)
        for symbol, word, n in zip(symbols.view(np.int64).tolist(), words.split("\n"), counts.tolist()):
            have = self.words.get(symbol)
            if have:
                have[1] += n
            else:
                self.words[symbol] = [word, n]

    def frequent(self, lang: str, min_count: int) -> Iterator[pa.RecordBatch]:
        rows = [(lang, 1, s, None, None, w, n) for s, (w, n) in self.words.items() if n >= min_count]
        rows.append((lang, 0, None, None, None, None, sum(n for _, n in self.words.values())))
        yield _batch(rows, _COUNT_SCHEMA)
        whole = ct.union(self.waiting)
        for size in (2, 3):
            paths, counts = ct.prefix_sums(whole, size)
            keep = counts >= min_count
            if keep.any():
                found = paths[:, keep].view(np.int64).tolist()
                found += [[None] * len(found[0])] * (3 - size)
                rows = [(lang, size, *symbols, None, n) for *symbols, n in zip(*found, counts[keep].tolist(), strict=True)]
                yield _batch(rows, _COUNT_SCHEMA)


def _united(min_count: int):
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, _Range()
        for batch in batches:
            for row in range(batch.num_rows):
                part, lang, *data = (c[row].as_py() for c in batch.columns)
                if now not in (None, (part, lang)):
                    yield from held.frequent(now[1], min_count)
                    held = _Range()
                now = part, lang
                held.add(*data)
        if now:
            yield from held.frequent(now[1], min_count)

    return unite


def sequence_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How often words, pairs and triples occur in each language, if at least `min_count` times.

    (lang, size, s1, s2, s3, word, n): s1 to s3 are the words' hashes; word is
    the spelling of a single one. Rows of size 0 add up to the number of all
    words of a language. Null texts are empty; a null lang is 'und'.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shards = texts.mapInArrow(_shards(ranges), _SHARD_SCHEMA)
    dealt = shards.repartition(ranges, "part").sortWithinPartitions("part", "lang")
    return dealt.mapInArrow(_united(min_count), _COUNT_SCHEMA)


def _score(phrase: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * phrase^2 / (left * right)) in exact decimals, as products pass 64 bits."""
    a, l, r = (c.cast("decimal(16,0)") for c in (phrase, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), l * r)


def phrases(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT) -> DataFrame:
    """The best phrases of 2 or 3 words of each language: (lang, rank, phrase, a, l, r, n, score).

    a: occurrences of the phrase; l and r: those of its two parts at the cut
    with the lowest score; n: all words of the language. A phrase inside a
    longer one that has at least half of its occurrences is left out. An
    empty table gives no rows.
    """
    counts = materialize(sequence_counts(docs, min_count), f"{run_folder(docs.sparkSession, 'phrases')}/counts")
    total = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    single = counts.where("size = 1").select("lang", "s1", "word", "n")
    pair = counts.where("size = 2").select("lang", "s1", "s2", F.col("n").alias("a"))
    triple = counts.where("size = 3").select("lang", "s1", "s2", "s3", F.col("n").alias("a"))

    def of_word(symbol: str, name: str) -> DataFrame:
        return single.select("lang", F.col("s1").alias(symbol), F.col("n").alias(name))

    longer = triple.select("lang", "s1", "s2", "a").union(triple.select("lang", "s2", "s3", "a"))
    longer = longer.groupBy("lang", "s1", "s2").agg(F.max("a").alias("longer"))
    two = pair.join(longer, ["lang", "s1", "s2"], "left").where("longer is null or 100 * longer < 50 * a")
    two = two.join(of_word("s1", "l"), ["lang", "s1"]).join(of_word("s2", "r"), ["lang", "s2"])
    two = two.select("lang", "s1", "s2", F.lit(None).cast("bigint").alias("s3"), "a",
                     F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), F.lit(1).alias("k"), "l", "r").alias("cut"))

    three = triple.join(of_word("s1", "l1"), ["lang", "s1"]).join(of_word("s3", "r2"), ["lang", "s3"])
    three = three.join(pair.withColumnRenamed("a", "l2"), ["lang", "s1", "s2"])
    three = three.join(pair.select("lang", F.col("s1").alias("s2"), F.col("s2").alias("s3"), F.col("a").alias("r1")),
                       ["lang", "s2", "s3"])
    cuts = [F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    three = three.select("lang", "s1", "s2", "s3", "a", F.least(*cuts).alias("cut"))

    # Only phrases that can be among the best, ties included, need their spelling.
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = two.union(three).withColumn("place", F.rank().over(order)).where(F.col("place") <= top)
    for k in (1, 2, 3):
        spelling = single.select("lang", F.col("s1").alias(f"s{k}"), F.col("word").alias(f"w{k}"))
        best = best.join(spelling, ["lang", f"s{k}"], "left")
    best = best.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language over all documents."""
    return phrases(read_table(spark, data_dir, "documents"))
