"""Exact Jaccard join of documents on word n-grams, with rare-first prefix filtering.

A document's set holds its distinct 5-word shingles. Two documents link when
their sets have a Jaccard similarity of at least 80 %. Sorted rarest first,
linked sets must share a shingle within a short prefix, so only documents that
share a prefix shingle are compared:

1. Shingle frequencies over all documents are counted in a table of fixed
   size. It only decides the order of shingles, never the result.
2. Equal sets become one node. Each node keeps its prefix.
3. In each group of nodes that share a prefix shingle, all are compared with
   a few common partners. This joins large groups of near copies with a number
   of comparisons that grows with the group, not with its square.
4. Nodes that share a prefix shingle and are still in different components are
   then all compared. So no link between components is missed. In the smaller
   of two linked sets, the first common shingle comes within the first ninth.
   So documents that share much text, but too little to link, never meet.

`similar_pairs` returns the links themselves. It compares without step 3, so
its cost follows the number of links.

Every comparison passes length, positional and suffix filters, none of which
drops a link, before whole sets are fetched and compared once per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.components import connected_components
from phrasemill.llm.sieve import passes, sieve
from phrasemill.llm.words import Words, mix, ngrams, pieces
from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder

SHINGLE_WORDS = 5
PERCENT = 80
COUNTER_BITS = 20
PARITY_WORDS = 16
PARTNERS = 4
BROADCAST_IDS = 1_000_000
GROUP_ROWS = 4000
SLICE_BYTES = 1 << 17  # hashing takes some 60 bytes of arrays for each byte of a slice


def shingle_sets(texts: pa.Array, n: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in ascending order.

    Words are runs of characters other than white space, with A-Z as a-z. A
    text with fewer than n words has its whole sequence as one shingle; one
    without words has an empty set.
    """
    for _, part in pieces(texts, SLICE_BYTES):
        words = Words(part, fold_case=True)
        hashes = words.hashes()
        starts, grams = ngrams(words, hashes, n)
        ends = np.cumsum(np.maximum(words.counts - n + 1, 0))
        for k, count in enumerate(words.counts.tolist()):
            if count >= n:
                yield np.unique(grams[ends[k - 1] if k else 0 : ends[k]])
            else:
                few = hashes[words.first[k] : words.first[k + 1]]
                total = np.full(min(count, 1), count, np.uint64)
                for h in few:
                    total = mix(total + h)
                yield total


def set_hash(own: np.ndarray) -> int | None:
    """A signed 64-bit hash of a set of shingles; None for an empty set."""
    if not len(own):
        return None
    with np.errstate(over="ignore"):
        whole = mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))
    return int(whole.view(np.int64)[0])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents' shingles fall into each of 2^20 slots, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for own in shingle_sets(batch.column(0)):
                np.add.at(total, (own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["counts"])

    def add(a: bytes, b: bytes) -> bytes:
        return (np.frombuffer(a, np.uint32) + np.frombuffer(b, np.uint32)).tobytes()

    counts = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    parts = counts.getNumPartitions()
    if not parts:
        return np.zeros(1 << COUNTER_BITS, np.uint32)
    # Four results at most are added in one place, the driver included.
    return np.frombuffer(counts.treeReduce(add, depth=max(1, math.ceil(math.log(parts, 4)))), np.uint32)


def prefixes(docs: DataFrame, counts: np.ndarray, percent: int = PERCENT) -> DataFrame:
    """(doc_id, node, size, parity, prefix) of every document; node is null for an empty set.

    node is a 64-bit hash of the set. parity has, for each of 1,024 parts of
    the hash range, whether the set has an odd number of shingles there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            nodes, sizes, parities, lengths, tokens = [], [], [], [0], [np.zeros(0, np.int64)]
            for own in shingle_sets(batch.column(1)):
                n = len(own)
                order = np.lexsort((own, often[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
                keep = n - (percent * n + 99) // 100 + 1 if n else 0
                tokens.append(own[order[:keep]].view(np.int64))
                part = mix(own) & np.uint64(64 * PARITY_WORDS - 1)
                odd = np.bincount(part.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
                parities.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                nodes.append(set_hash(own))
                sizes.append(n)
                lengths.append(lengths[-1] + keep)
            parity = np.concatenate([np.zeros(0, np.int64), *parities])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(nodes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * PARITY_WORDS, parity),
                    pa.ListArray.from_arrays(np.array(lengths, np.int32), np.concatenate(tokens)),
                ],
                ["doc_id", "node", "size", "parity", "prefix"],
            )

    schema = "doc_id bigint, node bigint, size bigint, parity array<bigint>, prefix array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(found, schema)


def prefix_members(nodes: DataFrame, shared: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(token, node, place, early) for the prefix shingles of nodes that are in the table `shared`.

    early says whether a link to a set at least as large can have its first
    common shingle at this place. Most prefix shingles are in one node only.
    They are dropped where they are read, so that the join moves few others.
    """
    bits = nodes.sparkSession.sparkContext.broadcast(sieve(shared))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.list_value_length(batch.column(2)).to_numpy()
            token = batch.column(2).flatten().to_numpy()
            place = np.arange(len(token)) - np.repeat(np.cumsum(length) - length, length)
            early = (100 + percent) * place <= (100 - percent) * np.repeat(batch.column(1).to_numpy(), length)
            keep = passes(bits.value, token.view(np.uint64))
            node = np.repeat(batch.column(0).to_numpy(), length)
            columns = [token[keep], node[keep], place[keep].astype(np.int32), early[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "place", "early"])

    schema = "token bigint, node bigint, place int, early boolean"
    tokens = nodes.select("node", "size", "prefix").mapInArrow(kept, schema)
    first = [F.min("place").alias("place"), F.bool_or("early").alias("early")]
    return tokens.join(shared, "token").groupBy("token", "node").agg(*first)


def _can_link(percent: int) -> Column:
    """Length and suffix filter on columns size_a, size_b, parity_a, parity_b.

    Linked sets differ in at most (100 - p) / (100 + p) of their summed sizes,
    and every part of unequal parity holds at least one differing shingle.
    """
    unequal = reduce(
        lambda x, y: x + y,
        [F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_WORDS)],
    )
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return near & ((100 + percent) * unequal <= (100 - percent) * (F.col("size_a") + F.col("size_b")))


def _side(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    return rows.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c not in keys])


def candidate_pairs(members: DataFrame, facts: DataFrame, folder: str, percent: int, least: int = 2) -> DataFrame:
    """Distinct pairs (a, b), a < b, of nodes in different components that pass all filters.

    members: token, node, place, early and component. Shingles in fewer than
    `least` nodes are left out. Large groups are spread over several tasks.
    """
    groups = members.groupBy("token").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.bool_or("early").alias("open"),
        F.count("*").alias("n"),
    )
    groups = groups.where((F.col("low") < F.col("high")) & F.col("open") & (F.col("n") >= least))
    groups = groups.select("token", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("parts"))
    rows = materialize(members.join(groups, "token").join(facts, "node"), f"{folder}/open")

    own = F.pmod(F.xxhash64("node"), "parts").cast("int")
    smaller = rows.where("early").withColumn("part", own).drop("parts", "early")
    larger = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts", "early")
    met = _side(smaller, "a", "token", "part").join(_side(larger, "b", "token", "part"), ["token", "part"])
    # Nothing is shared before the first common shingle, so the rest behind it bounds the overlap.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    met = met.where(
        (F.col("component_a") != F.col("component_b"))
        & (F.struct("size_a", "node_a") < F.struct("size_b", "node_b"))
        & ((100 + percent) * most >= percent * (F.col("size_a") + F.col("size_b")))
        & _can_link(percent)
    )
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def linked_pairs(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """Those of the stored, distinct pairs (a, b) of nodes whose whole sets are similar enough."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = materialize(nodes.join(wanted, "node").select("node", "doc_id"), f"{folder}/ids")
    few = ids.count() <= BROADCAST_IDS

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Another text under the same doc_id has another set.
            both = zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1)), strict=True)
            sets = [(node, own.tobytes()) for node, own in both if set_hash(own) == node]
            columns = [pa.array([node for node, _ in sets], pa.int64()), pa.array([own for _, own in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "own"])

    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id").select("node", "text")
    sets = materialize(texts.mapInArrow(whole, "node bigint, own binary"), f"{folder}/sets")
    sets = sets.dropDuplicates(["node"])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    met = pairs.join(_side(sets, "a").withColumnRenamed("node_a", "a"), "a")
    met = met.join(_side(sets, "b").withColumnRenamed("node_b", "b"), "b")
    return materialize(met.where(similar("own_a", "own_b")).select("a", "b"), f"{folder}/links")


def _node(texts: pa.Array) -> pa.Array:
    return pa.array([set_hash(own) for own in shingle_sets(texts)], pa.int64())


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    component_id is the smallest doc_id that links reach, the document's own
    included. Documents without text or words have no shingles and link with
    nothing. Only doc_id and text are read, so other columns never clash.
    Rows that repeat a doc_id each get a row; those without one stay alone
    unless their text links them to others.
    """
    return _grouped(docs, percent).select("doc_id", "n_shingles", "component_id")


def _prepared(docs: DataFrame, folder: str, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored tables of documents, of nodes that share a prefix shingle, and of these shingles."""
    rows = materialize(prefixes(docs, shingle_counts(docs), percent), f"{folder}/prefixes")
    nodes = rows.where("node is not null and doc_id is not null")
    tokens = nodes.select("node", F.explode("prefix").alias("token"))

    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = materialize(shared.where("low < high").select("token"), f"{folder}/shared")
    members = materialize(prefix_members(nodes, shared, percent), f"{folder}/members")
    nodes = nodes.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min_by(F.struct("doc_id", "size", "parity"), "doc_id").alias("n")
    )
    return rows, materialize(nodes.select("node", "n.*"), f"{folder}/nodes"), members


def similar_pairs(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_a, doc_b), doc_a < doc_b: every link between documents with different sets.

    Documents with equal sets are named by the smallest doc_id among them, so
    copies of a text add no pairs. Documents without words link with nothing.
    """
    folder = run_folder(docs.sparkSession, "ngram-pairs")
    _, nodes, members = _prepared(docs, folder, percent)
    members = members.withColumn("component", F.col("node"))
    pairs = candidate_pairs(members, nodes.select("node", "size", "parity"), folder, percent)
    links = linked_pairs(materialize(pairs, f"{folder}/pairs"), nodes, docs, folder, percent)
    ids = nodes.select("node", "doc_id")
    links = links.join(ids.toDF("a", "x"), "a").join(ids.toDF("b", "y"), "b")
    return links.select(F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """The columns of `similar_groups` and each document's node."""
    folder = run_folder(docs.sparkSession, "ngram-join")
    rows, nodes, members = _prepared(docs, folder, percent)
    facts = nodes.select("node", "size", "parity")

    partner = F.min_by("node", F.xxhash64("node", F.pmod("token", F.lit(PARTNERS))))
    hubs = members.groupBy("token").agg(partner.alias("hub"), F.bool_or("early").alias("open")).where("open")
    stars = members.join(hubs.drop("open"), "token").where("node != hub")
    stars = stars.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    stars = stars.join(_side(facts, "a").withColumnRenamed("node_a", "a"), "a")
    stars = stars.join(_side(facts, "b").withColumnRenamed("node_b", "b"), "b")
    stars = materialize(stars.where(_can_link(percent)).select("a", "b"), f"{folder}/stars/pairs")
    links = linked_pairs(stars, nodes, docs, f"{folder}/stars", percent)

    known = connected_components(links)
    apart = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Of two nodes, one was the partner of the other; larger groups hold pairs not compared yet.
    rest = candidate_pairs(apart, facts, f"{folder}/rest", percent, least=3).join(stars, ["a", "b"], "left_anti")
    rest = materialize(rest, f"{folder}/rest/pairs")
    late = linked_pairs(rest, nodes, docs, f"{folder}/rest", percent)
    if not late.isEmpty():
        known = connected_components(links.union(late))

    group = rows.select("doc_id", "node", "size").join(known, "node", "left")
    group = group.withColumn("component", F.coalesce("component", "node"))
    least = group.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return group.join(least, "component", "left").select(
        "doc_id", "node", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest id of their group of near copies.

    Documents without an id are kept. Of texts that share an id, only those
    with a near copy of smaller id go.
    """
    extra = _grouped(docs, PERCENT).where("component_id < doc_id").select("doc_id", "node")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.arrow_udf(_node, "bigint")("text").alias("node"))
    return rows.join(extra, ["doc_id", "node"], "left_anti").select("row.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: doc_id, n_shingles and component_id."""
    return similar_groups(read_table(spark, data_dir, "documents"))
