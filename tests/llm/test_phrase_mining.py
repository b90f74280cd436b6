"""Mined phrases against plain counting over small texts. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from phrasemill.llm import count_transducer as ct
from phrasemill.llm import phrase_mining as pm


def expected(rows: list[tuple], top: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            w = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for p, a in f.items():
            inside = [q for q in f if len(p) == 2 and len(q) == 3 and p in (q[:2], q[1:]) and f[q] >= 10]
            if len(p) > 1 and a >= 10 and not any(100 * f[q] >= 50 * a for q in inside):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counting(spark, top, monkeypatch):
    monkeypatch.setattr(pm, "SHARD_WORDS", 300)
    rng = random.Random(8)
    names = ["New", "york", "city", "é漢", "the", "of", "x", "hot dog", "san  jose\tsharks", "a,", "b\n", "c.", "\x0b"]
    rows = [(rng.choice(["en", "en", "fr", None]), " ".join(rng.choices(names, range(13, 0, -1), k=rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("de", ""), ("de", "one two"), (None, "?!")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(5)
    assert sorted(map(tuple, pm.phrases(docs, top).collect())) == sorted(expected(rows, top))


def test_no_texts_give_no_phrases(spark):
    assert pm.phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_united_automata_count_like_one(monkeypatch):
    paths = np.random.default_rng(1).integers(0, 6, (3, 4000)).astype(np.uint64)
    whole = ct.build(paths)
    for bits in (21, 1):
        monkeypatch.setattr(ct, "KEY_BITS", bits)
        parts = [ct.from_bytes(ct.to_bytes(ct.build(part))) for part in np.array_split(paths, 7, axis=1)]
        joined = ct.union(parts)
        assert all((a == b).all() for a, b in zip(joined, whole, strict=True))
    found, counts = ct.prefix_sums(whole, 2)
    assert Counter(zip(*paths[:2].tolist())) == Counter(dict(zip(zip(*found.tolist()), counts.tolist()))) + Counter(
        p for p in zip(*paths[:2].tolist()) if p[1] == 0)
