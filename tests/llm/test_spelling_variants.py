"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from phrasemill.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 7 and c >= 2}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = []
    for _ in range(150):
        base = "".join(rng.choice("abé") for _ in range(rng.randint(6, 10)))
        words += [base] * rng.choice([1, 2, 3, 30, 400])
    words += ["a" * k for k in range(6, 40) for _ in range(2)] + ["x" * 3000 + "y", "x" * 3000, "x" * 1500 + "z" + "x" * 1500] * 2
    words += ["chained"] * 2000 + ["chainex"] * 200 + ["chaixex"] * 20 + ["cxaixex"] * 2
    rows = [(w, "x") for w in words] + [(None, None), ("", "")]
    found = sv.word_forms(spark.createDataFrame(rows, "word string, n string").repartition(4))
    assert {tuple(r) for r in found.collect()} == expected(words)
    assert found.count() == len(expected(words))


def test_words_are_whole_runs_of_letters(spark):
    texts = [(1, "Straße, ÉCOLEÀ and ABCDEFGHIJ1klmnopq-short"), (2, None), (2, ""), (2, "漢字漢字漢字漢字")]
    found = sv.text_words(spark.createDataFrame(texts, "doc_id long, text string"), 6).collect()
    assert [tuple(r) for r in found] == [(1, "straße"), (1, "ÉcoleÀ"), (1, "abcdefghij"), (1, "klmnopq")]


def test_no_words_give_no_forms(spark):
    assert sv.word_forms(spark.createDataFrame([], "word string")).count() == 0
