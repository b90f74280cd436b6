"""Groups the spelling variants of a vocabulary: words one edit apart, and each word's usual form.

The words lie in a trie that is a distributed table of edges. A search state
is a word, what is left of it, the node reached and whether its one edit is
spent. States join the edge table level by level; a state that ends at a word
with its edit spent is a pair of neighbours.

Three things keep the frontier small:

* An edge holds all letters up to the next branch, so a level is a branch and
  not a letter, and long words take no more levels than short ones.
* Two words one edit apart share their first or their last half. So there are
  two tries, of the words and of the reversed words, and a search begins at
  the middle of its word, where few others are left.
* A replacement only leads to the smaller letter, and only the longer word of
  a pair deletes a letter. Each pair is then read in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasemill.sources.workspace import materialize, run_folder

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 7
MIN_COUNT = 2
# A neighbour is a word's form if it is at least so many times as frequent.
FORM_RATIO = 10
END = "\0"  # stands behind each word in the trie, so that a word's end is a branch like any other


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every run of Latin letters of at least so many letters, with A-Z in lower case.

    Null and empty texts have none. Other columns of `docs` don't matter.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", UPPER, LOWER).alias("word"))


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the distinct values of the column `word` that are long and frequent enough."""
    long = words.where(F.length("word") >= min_length)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _char(text: Column, at: int = 1) -> Column:
    return F.substring(text, at, 1)


def _after(text: Column, length: Column | int) -> Column:
    """What follows the first `length` characters."""
    return F.substring(text, F.lit(length) + 1, F.length(text))


def _paths(vocabulary: DataFrame) -> DataFrame:
    """Each word in both directions with the branches on its way through the trie, from its middle on.

    (word, n, text, path): text ends with END; path lists (at, node), the
    number of characters before a branch and the branch's id. An id is a hash
    of the characters before it. Should two collide, words only meet more
    others, and the last check drops what is not near.
    """
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")),
                              F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))))
    texts = vocabulary.select("word", "n", sides.alias("s")).select(
        "word", "n", "s.side", F.concat("s.text", F.lit(END)).alias("text"))
    length = F.length("word")
    middle = F.floor((length - 1) / 2).cast("int")
    steps = texts.select("side", F.xxhash64("word").alias("id"), "text", F.explode(F.sequence(middle, length)).alias("at"))
    steps = steps.select("side", "id", "at", F.xxhash64("side", F.substring("text", F.lit(1), F.col("at"))).alias("node"),
                         F.substring("text", F.col("at") + 1, F.lit(1)).alias("next"))
    branches = steps.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high")).where("low < high")
    on_way = steps.join(branches, "node", "left_semi").groupBy("side", "id").agg(
        F.array_sort(F.collect_list(F.struct("at", "node"))).alias("path"))
    keyed = texts.withColumn("id", F.xxhash64("word"))
    return keyed.join(on_way, ["side", "id"]).select("word", "n", "text", "path")


def _edges(paths: DataFrame) -> DataFrame:
    """(node, label, child, leaf, leaf_n): the letters from one branch to the next, or to the end of the word `leaf`."""

    def edge(step: Column, k: Column) -> Column:
        after = F.get("path", k + 1)
        last = after.isNull()
        stop = F.coalesce(after["at"], F.length("text"))
        return F.struct(
            step["node"].alias("node"),
            F.substring(F.col("text"), step["at"] + 1, stop - step["at"]).alias("label"),
            after["node"].alias("child"),
            F.when(last, F.col("word")).alias("leaf"),
            F.when(last, F.col("n")).alias("leaf_n"),
        )

    return paths.select(F.inline(F.transform("path", edge))).distinct()


def _fork(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Spends the one edit of every word at every branch on its own way."""
    here = paths.select("word", "n", "text", F.explode("path").alias("step")).select(
        "word", "n", _after(F.col("text"), F.col("step.at")).alias("rest"), F.col("step.node").alias("node"))
    here = here.where(F.col("rest") != END)
    rest, label = F.col("rest"), F.col("label")
    replaced = (_char(label) < _char(rest)) & F.startswith(_after(rest, 1), _after(label, 1))
    deleted = (_char(label) != _char(rest)) & F.startswith(_after(rest, 1), label)
    # Spark checks both while it joins, so only states that go on are made.
    moved = here.join(edges, "node").where(replaced | deleted)
    left = F.array_compact(F.array(F.when(replaced, _after(rest, F.length(label))),
                                   F.when(deleted, _after(rest, F.length(label) + 1))))
    return moved.select("word", "n", F.explode(left).alias("rest"), "child", "leaf", "leaf_n")


def _follow(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Moves every state without an edit left along the edge that has its next letters."""
    here = states.where("child is not null").select("word", "n", "rest", F.col("child").alias("node"))
    matches = (here.node == edges.node) & (_char(here.rest) == _char(edges.label)) & F.startswith(here.rest, edges.label)
    return here.join(edges, matches).select(
        "word", "n", _after(F.col("rest"), F.length("label")).alias("rest"), "child", "leaf", "leaf_n")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words, both ways, that one inserted, deleted or replaced letter parts.

    `vocabulary` has distinct words and their n. Each level is saved in the
    run folder, so a lost executor costs one level at most.
    """
    folder = run_folder(vocabulary.sparkSession, "spelling")
    paths = materialize(_paths(vocabulary), f"{folder}/paths")
    edges = materialize(_edges(paths), f"{folder}/edges")
    states = materialize(_fork(paths, edges), f"{folder}/level-0")
    found, level = states, 0
    while not states.where("child is not null").isEmpty():
        level += 1
        states = materialize(_follow(states, edges), f"{folder}/level-{level}")
        found = found.union(states)
    ended = found.where((F.col("rest") == "") & F.col("leaf").isNotNull() & (F.levenshtein("word", "leaf", 1) == 1))
    both = F.inline(F.array(
        F.struct(F.col("word"), F.col("n"), F.col("leaf").alias("near"), F.col("leaf_n").alias("near_n")),
        F.struct(F.col("leaf").alias("word"), F.col("leaf_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return ended.select(both).distinct()


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): the last form when forms are followed. Each round doubles the steps taken.

    A form is ten times as frequent as its word, so chains are short.
    """
    roots, k = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots = materialize(roots, f"{folder}/roots-{k}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots, k = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), k + 1


def word_forms(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every long and frequent word with its usual form: (word, form, root, n, n_near, form_n).

    `words` has one row per occurrence in its column `word`; nulls don't
    count. n: occurrences. n_near: how many words are one edit away. form:
    the most frequent of them, the first by code point among equals, if it
    has at least ten times the word's n, else null. form_n: its occurrences.
    root: where the forms lead in the end, or the word itself. An empty table
    gives no rows.
    """
    folder = run_folder(words.sparkSession, "word-forms")
    vocabulary = materialize(word_counts(words, min_length, min_count), f"{folder}/vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = neighbours(vocabulary).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    near = materialize(near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"),
                                   F.when(usual, -F.col("best.less")).alias("form_n")), f"{folder}/near")
    roots = _roots(near.where("form is not null"), folder)
    found = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
