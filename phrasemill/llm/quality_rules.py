"""Quality rules: fixed limits on text statistics, then a learned n-gram rule.

A document is kept if it has enough words, if repeated word runs do not
dominate it, and if a logistic regression over hashed word and character
n-grams, trained on labelled documents and calibrated, gives it at least a
fixed probability of good quality. Whole texts are scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.labelled import labelled_sample
from phrasemill.llm.ngram_features import mean_weights, rows, slots
from phrasemill.llm.words import Words, covered, mix, ngrams, pieces
from phrasemill.sources.tables import read_table

SLOT_BITS = 18
EPOCHS = 12
FIT_CHARS = 1 << 16  # small slices, since the fit runs in the driver
JUDGED_BYTES = 1 << 17  # scoring takes some 60 bytes of arrays for each byte of a slice
BATCH = 50
RATE = 2.0
MIN_PROBABILITY = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
SYMBOLS = np.array([ord(c) for c in "#*$%&|<>"], np.uint32)

STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


@dataclass
class NgramModel:
    """Weights of the hashed n-grams, with the intercept and slope of the calibrated log-odds."""

    weights: np.ndarray
    intercept: float
    slope: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; for an empty text it follows from the intercept alone."""
        odds = self.intercept + self.slope * mean_weights(slots(texts, SLOT_BITS), self.weights)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def calibrate(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Intercept and slope (Platt scaling) that turn raw scores into log-odds of label 1."""
    good = (label == 1).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    spread = max(float(raw.std()), 1e-9)
    x = np.stack([np.ones(len(raw)), (raw - raw.mean()) / spread], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * beta)
        beta = np.clip(beta, -30, 30)
    return float(beta[0] - beta[1] * raw.mean() / spread), float(beta[1] / spread)


def sample_rows(sample: pa.Table, bits: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Distinct slots and weights of each sampled text, and the labels."""
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    found = [row for _, part in pieces(texts, FIT_CHARS) for row in rows(slots(part, bits))]
    return found, sample["label"].to_numpy().astype(np.int64)


def fit(sample: pa.Table) -> NgramModel:
    """Fit the n-gram weights on four fifths of the sample and calibrate on the rest.

    With no labelled rows, or only one label, every text gets a probability
    that follows from the labels' shares alone (1/2 without labels).
    """
    features, label = sample_rows(sample, SLOT_BITS)
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    if len(set(label.tolist())) < 2:
        share = (label.sum() + 1) / (len(label) + 2)
        return NgramModel(weights, float(np.log(share / (1 - share))), 0.0)
    learn = np.flatnonzero(np.arange(len(label)) % 5 != 4)
    seen = np.full(1 << SLOT_BITS, 1e-8, np.float32)
    bias, rng = 0.0, np.random.default_rng(1)
    for _ in range(EPOCHS):
        rng.shuffle(learn)
        for at in range(0, len(learn), BATCH):
            part = learn[at : at + BATCH]
            slot = np.concatenate([features[k][0] for k in part])
            value = np.concatenate([features[k][1] for k in part])
            row = np.repeat(np.arange(len(part)), [len(features[k][0]) for k in part])
            odds = bias + np.bincount(row, value * weights[slot], len(part))
            miss = label[part] - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            step = np.bincount(slot, miss[row] * value, len(weights)).astype(np.float32)
            seen += step * step
            weights += RATE * step / np.sqrt(seen)
            bias += 0.1 * miss.mean()
    raw = np.array([value @ weights[slot] for slot, value in features])
    checked = np.arange(len(label)) % 5 == 4
    if len(set(label[checked].tolist())) < 2:
        checked[:] = True
    return NgramModel(weights, *calibrate(raw[checked], label[checked]))


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, characters in words, symbols, repeated lines and words in repeated runs."""
    w = Words(texts)
    starts, runs = ngrams(w, w.hashes(), REPEAT_WORDS)
    key = runs ^ mix(w.text_of[starts].astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    lines = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts.to_pylist()):
        full = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        lines[k] = len(full) - len(set(full))
    return {
        "n_words": w.counts.astype(np.int64),
        "word_chars": w.per_text(w.inside),
        "n_symbols": w.per_text(np.isin(w.chars, SYMBOLS)),
        "n_dup_lines": lines,
        "n_repeat_words": w.per_text(covered(starts[again], REPEAT_WORDS, len(w.start)), by_word=True),
    }


def judge(texts: pa.Array, model: NgramModel, min_probability: float = MIN_PROBABILITY) -> pa.Array:
    """A struct for each text: the statistics, base_failed, probability and kept."""
    out = []
    for _, part in pieces(texts, JUDGED_BYTES):
        got = text_statistics(part)
        n, repeated = got["n_words"], got["n_repeat_words"]
        got["base_failed"] = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        got["probability"] = model.probability(part)
        got["kept"] = ~got["base_failed"] & (got["probability"] >= min_probability)
        out.append(pa.StructArray.from_arrays([pa.array(x) for x in got.values()], list(got)))
    return pa.concat_arrays(out)


def quality_columns(text: Column, model: NgramModel, min_probability: float = MIN_PROBABILITY) -> Column:
    """A struct column: the statistics of `text`, base_failed, probability and kept.

    A null or empty text has no words, so it fails the base rules.
    """

    @F.arrow_udf(f"struct<{STATISTICS.replace(' bigint', ': bigint')}, base_failed: boolean, probability: double, kept: boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        return judge(texts, model, min_probability)

    return judged(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, with all their columns."""
    model = fit(labelled_sample(docs, labels, "quality"))
    return docs.where(quality_columns(F.col("text"), model)["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its text statistics and whether the quality rules keep it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and the calibrated probability.
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit(labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality"))
    judged = docs.select("doc_id", quality_columns(F.col("text"), model).alias("q"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return judged.select("doc_id", *[F.col("q")[n].alias(n) for n in names])
