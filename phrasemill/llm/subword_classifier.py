"""Quality classifier on supervised subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is
the weighted mean of its n-grams' vectors, and a softmax over a linear layer
turns that into class probabilities. Vectors and layer are trained together
by stochastic gradient descent in numpy. Since both steps before the softmax
are linear, scoring uses one number for each n-gram: the difference of its
vector's two class scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.llm.labelled import fold_of, labelled_sample
from phrasemill.llm.ngram_features import mean_weights, rows, slots
from phrasemill.llm.words import pieces
from phrasemill.sources.tables import read_table

SLOT_BITS = 17
SIZE = 8
EPOCHS = 6
BATCH = 25
RATE = 0.5
MIN_SCORE = 0.7
FOLDS = 4
HELD_OUT_FOLD = 2


@dataclass
class SubwordModel:
    """The n-gram vectors (slot x size), the class layer (size x 2) and the class biases."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def contrast(self) -> tuple[np.ndarray, float]:
        """Each n-gram's score for class 1 less that for class 0, and the same for the biases."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), float(self.bias[1] - self.bias[0])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(sample: pa.Table, seed: int = 1) -> SubwordModel:
    """Train on a sample with columns text and label; without rows, both classes stay equally likely."""
    texts = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    features = [row for _, part in pieces(texts) for row in rows(slots(part, SLOT_BITS))]
    label = np.eye(2)[sample["label"].to_numpy().astype(np.int64)]
    rng = np.random.default_rng(seed)
    vectors = (rng.standard_normal((1 << SLOT_BITS, SIZE)) / SIZE).astype(np.float32)
    layer = (rng.standard_normal((SIZE, 2)) / SIZE).astype(np.float32)
    share = (label.sum(0) + 1) / (len(label) + 2)
    bias = np.log(share)
    seen = np.full(1 << SLOT_BITS, 1e-8, np.float32)
    order = np.arange(len(label))
    for epoch in range(EPOCHS):
        rng.shuffle(order)
        rate = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(order), BATCH):
            part = order[at : at + BATCH]
            slot, where = np.unique(np.concatenate([features[k][0] for k in part]), return_inverse=True)
            weight = np.zeros((len(part), len(slot)), np.float32)
            weight[np.repeat(np.arange(len(part)), [len(features[k][0]) for k in part]), where] = np.concatenate(
                [features[k][1] for k in part]
            )
            mean = weight @ vectors[slot]
            miss = (label[part] - softmax(mean @ layer + bias)).astype(np.float32)
            step = weight.T @ (miss @ layer.T)
            seen[slot] += (step * step).mean(1)
            vectors[slot] += rate * step / np.sqrt(seen[slot])[:, None]
            layer += 0.1 * rate * mean.T @ miss / len(part)
            bias += 0.1 * rate * miss.mean(0)
    return SubwordModel(vectors, layer, bias)


def score_column(text: Column, model: SubwordModel) -> Column:
    """Probability of label 1 for each whole text; null and empty texts get that of the biases."""
    table, bias = model.contrast()

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        odds = [mean_weights(slots(part, SLOT_BITS), table) for _, part in pieces(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(bias + np.concatenate(odds), -50, 50))))

    return scored(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model that never sees the held-out fold's labels.

    Returns doc_id, held_out (the document's fold is the held-out one), score
    and predicted (1 from a score of 0.7 on).
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    learn_from = fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD
    model = fit(labelled_sample(docs, labels, "quality", learn_from=learn_from))
    scored = docs.select("doc_id", score_column(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        (fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )
