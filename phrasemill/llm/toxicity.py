"""Toxicity by learned word stems.

Labelled documents show which word beginnings toxic documents use and ordinary
ones hardly ever do. An automaton finds these stems in whole texts in one
pass, and calibration on other labelled documents turns the number of hits
into a probability. A few stems suffice however long a text is, as the rest of
the text does not dilute them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.labelled import fold_of, labelled_sample
from phrasemill.llm.quality_rules import calibrate
from phrasemill.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
STEM_CHARS = range(5, 13)
TIMES_LIKELIER = 30
MIN_SHARE = 0.005
MIN_SCORE = 0.7
FOLDS = 3
HELD_OUT_FOLD = 1


def plain_words(text: str | None) -> str:
    """The words of a text in lower case, each between single spaces."""
    return f" {' '.join(WORD.findall((text or '').lower()))} "


def telling_stems(toxic: list[str], ordinary: list[str]) -> list[str]:
    """The shortest word beginnings, with the space before, that many toxic and hardly any ordinary texts hold."""

    def spread(texts: list[str]) -> Counter:
        count: Counter = Counter()
        for text in texts:
            words = {f" {w} " for w in WORD.findall(text.lower())}
            count.update({w[:k] for w in words for k in STEM_CHARS if k <= len(w)})
        return count

    mine, theirs = spread(toxic), spread(ordinary)
    least, ratio = max(3, MIN_SHARE * len(toxic)), len(ordinary) / max(len(toxic), 1)
    telling = {s for s, n in mine.items() if n >= least and n * ratio > TIMES_LIKELIER * theirs[s]}
    return sorted(s for s in telling if not any(s[:k] in telling for k in range(STEM_CHARS[0], len(s))))


@dataclass
class StemModel:
    """The stems, and the calibrated intercept and slope for the logarithm of their hits."""

    stems: list[str]
    intercept: float
    slope: float
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def evidence(self, text: str | None) -> float:
        if not self.stems:
            return 0.0
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem in self.stems:
                self._automaton.add_word(stem, 1)
            self._automaton.make_automaton()
        return float(np.log1p(sum(1 for _ in self._automaton.iter(plain_words(text)))))

    def probability(self, text: str | None) -> float:
        odds = self.intercept + self.slope * self.evidence(text)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit(sample: pa.Table) -> StemModel:
    """Learn from a sample with columns text and label (1: toxic).

    Stems come from three quarters of the rows, the calibration from the rest.
    With one label only, every text gets that label's share.
    """
    texts, label = sample["text"].to_pylist(), sample["label"].to_numpy().astype(np.int64)
    learn = np.arange(len(label)) % 4 != 3
    if len(set(label[learn].tolist())) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return StemModel([], float(np.log(share / (1 - share))), 0.0)
    toxic = [t for t, y, k in zip(texts, label, learn, strict=True) if k and y == 1]
    ordinary = [t for t, y, k in zip(texts, label, learn, strict=True) if k and y == 0]
    model = StemModel(telling_stems(toxic, ordinary), 0.0, 1.0)
    rest = ~learn if len(set(label[~learn].tolist())) == 2 else learn
    raw = np.array([model.evidence(t) for t, k in zip(texts, rest, strict=True) if k])
    model.intercept, model.slope = calibrate(raw, label[rest])
    return model


def toxicity_column(text: Column, model: StemModel) -> Column:
    """Probability that each whole text is toxic; null and empty texts have no stems and get the lowest."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.probability(t.as_py()) for t in texts], pa.float64())

    return scored(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that never sees the held-out fold's labels.

    Returns doc_id, held_out (the document's fold is the held-out one), score
    and predicted (1 from a score of 0.7 on).
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learn_from = fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    model = fit(labelled_sample(docs, labels, "toxic", learn_from=learn_from))
    scored = docs.select("doc_id", toxicity_column(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
