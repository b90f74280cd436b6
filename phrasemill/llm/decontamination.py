"""Benchmark decontamination by winnowing, in built-in Spark functions only.

A window is ten consecutive words of a benchmark item, or the whole item if it
is shorter. A document word is hit if it lies in an occurrence of a window.

Of every ten words, winnowing keeps the 5-word gram with the least hash. Equal
stretches of ten words keep the same gram, so every shared window has a kept
gram in common. Kept grams of documents and items are joined, and each match
is extended word by word to both sides; it counts from ten equal words on.
Items of fewer than ten words are matched by the hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.sources.tables import read_table
from phrasemill.sources.workspace import materialize, run_folder

WINDOW = 10
GRAM = 5
AROUND = WINDOW - GRAM
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Words of letters a-z, digits and non-ASCII characters, with A-Z as a-z; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, NOT_A_WORD), "")


def word_hashes(text: Column) -> Column:
    return F.transform(word_list(text), lambda word: F.xxhash64(word))


def _grams(rows: DataFrame, size: int) -> DataFrame:
    """Adds grams: the hash of each run of `size` words, from column h of word hashes."""

    def run(i: Column) -> Column:
        return F.xxhash64(F.lit(size), *[F.get("h", i + k) for k in range(size)])

    places = F.when(F.size("h") >= size, F.sequence(F.lit(0), F.size("h") - size)).otherwise(F.array().cast("array<int>"))
    return rows.withColumn("grams", F.transform(places, run))


def _kept(rows: DataFrame) -> DataFrame:
    """(key, gram, place) of the grams that winnowing keeps.

    A gram is kept if it is the least of some window: the largest of the
    minima of all windows around it is then the gram itself.
    """
    span = WINDOW - GRAM + 1
    windows = F.when(F.size("grams") >= span, F.sequence(F.lit(1), F.size("grams") - span + 1))
    windows = windows.otherwise(F.array().cast("array<int>"))
    least = _grams(rows, GRAM).withColumn("least", F.transform(windows, lambda i: F.array_min(F.slice("grams", i, span))))

    def marked(gram: Column, i: Column) -> Column:
        first = F.greatest(i - span + 1, F.lit(0))
        around = F.slice("least", first + 1, i - first + 1)
        return F.when(F.array_max(around) == gram, F.struct(gram.alias("gram"), i.alias("place")))

    found = least.select("key", F.explode(F.array_compact(F.transform("grams", marked))).alias("f"))
    return found.select("key", "f.gram", "f.place")


def _all_grams(rows: DataFrame, size: int) -> DataFrame:
    return _grams(rows, size).select("key", F.posexplode("grams").alias("place", "gram")).select("key", "gram", "place")


def _equal_run(theirs: Column, place: Column, step: int) -> Column:
    """How many words next to a match agree, at most AROUND, looking in one direction."""
    run = F.lit(0)
    for k in range(AROUND, 0, -1):
        same = F.get("h", place + (step * k if step < 0 else k - 1)) == F.get(theirs, F.lit(k - 1))
        run = F.when(same, run + 1).otherwise(0)
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, n_hit, n_items, item_ids) of each document with hit words.

    key is `row_key` of doc_id and text. item_ids holds the ids, sorted as
    strings, of the items whose windows occur; items without an id count under
    the empty string. An item without words has no windows. Only the columns
    doc_id, text and item_id are read.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("key"), word_hashes(F.col("text")).alias("h"))
    items = materialize(items.where("size(h) > 0"), f"{folder}/items")
    rows = docs.select(row_key().alias("key"), word_hashes(F.col("text")).alias("h"))

    nothing = F.array().cast("array<bigint>")
    place = F.col("place")
    before = F.reverse(F.slice("h", F.greatest(place - AROUND, F.lit(0)) + 1, F.least(place, F.lit(AROUND))))
    after = F.slice("h", place + GRAM + 1, AROUND)
    long_items = _kept(items.where(F.size("h") >= WINDOW)).join(items, "key")
    known = long_items.select("key", "gram", F.lit(GRAM).alias("size"), F.lit(WINDOW).alias("needed"), before.alias("before"), after.alias("after"))
    found = _kept(rows)
    # At most nine lengths are below the window's.
    for (size,) in items.where(F.size("h") < WINDOW).select(F.size("h")).distinct().collect():
        short = _all_grams(items.where(F.size("h") == size), size)
        known = known.union(short.select("key", "gram", F.lit(size), F.lit(size), nothing, nothing))
        found = found.union(_all_grams(rows, size))
    known = known.withColumn("context", F.xxhash64("gram", "needed", "before", "after"))
    known = materialize(known, f"{folder}/known")
    contexts = known.select("context", "gram", "size", "needed", "before", "after").dropDuplicates(["context"])

    matches = found.join(materialize(contexts, f"{folder}/contexts"), "gram").drop("gram")
    matches = materialize(matches, f"{folder}/matches")
    per_text = matches.groupBy("key").agg(F.collect_list(F.struct("place", "size", "needed", "before", "after", "context")).alias("matches"))
    texts = docs.select(row_key().alias("key"), "text")
    met = per_text.join(texts, "key").select("key", "matches", word_hashes(F.col("text")).alias("h"))

    def extended(m: Column) -> Column:
        left = _equal_run(m["before"], m["place"], -1)
        right = _equal_run(m["after"], m["place"] + m["size"], 1)
        return F.struct(
            (m["place"] - left).alias("start"),
            (m["place"] + m["size"] + right - 1).alias("last"),
            (left + m["size"] + right >= m["needed"]).alias("whole"),
            m["context"].alias("context"),
        )

    hits = met.select("key", F.filter(F.transform("matches", extended), lambda m: m["whole"]).alias("hits"))
    words = F.array_distinct(F.flatten(F.transform("hits", lambda m: F.sequence(m["start"], m["last"]))))
    hits = hits.select("key", F.size(words).alias("n_hit"), F.array_distinct("hits.context").alias("contexts"))
    # Filtering before the table is saved would move the filter down and repeat all its work for each word.
    hits = materialize(hits, f"{folder}/hits").where("n_hit > 0").dropDuplicates(["key"])
    sources = known.select("context", F.col("key").alias("item_id")).distinct()
    named = hits.select("key", "n_hit", F.explode("contexts").alias("context")).join(sources, "context")
    named = named.groupBy("key").agg(F.first("n_hit").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return named.select("key", "n_hit", F.size("item_ids").alias("n_items"), "item_ids")


def row_key() -> Column:
    """Identifies a document row by its id and text, also where the id is null or repeated."""
    return F.xxhash64("doc_id", "text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns."""
    hits = benchmark_hits(docs, benchmark).select("key").alias("hits")
    return docs.alias("docs").join(hits, F.xxhash64("docs.doc_id", "docs.text") == F.col("hits.key"), "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its words, the words hit by benchmark windows, and which items these come from."""
    docs = read_table(spark, data_dir, "documents")
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    counted = docs.select("doc_id", row_key().alias("key"), F.size(word_list(F.col("text"))).alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counted.join(hits, "key", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
