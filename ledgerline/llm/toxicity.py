"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The model is learned one document at a time. Each coordinate has its own learning rate, and the L1
penalty keeps most weights at exactly zero, so the finished model is a short list that every task gets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import words
from ledgerline.llm.hashing import WordHashes, chain
from ledgerline.llm.workers import arrow_udf, held
from ledgerline.session import stored

FEATURE_BITS = 20
# Labelled documents that are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
TOXIC_FROM = 0.7
# The driver reads the training rows in this many parts, one at a time.
_PARTS = 32


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed words, pairs of neighbours, and pairs with one word between them."""
    h = hashes.of(words(text))
    grams = [chain(h)]
    for gap in (1, 2):
        if len(h) > gap:
            grams.append(chain(h[:-gap], h[gap:] + np.uint64(gap)))
    return np.unique(np.concatenate(grams) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    features: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS)
        out[self.features] = self.weights
        return out


class Ftrl:
    """Per-coordinate FTRL-proximal state of a logistic regression on binary features."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        # The last coordinate is the constant.
        self.z, self.n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, found: np.ndarray, label: int) -> None:
        at = np.append(found, 1 << FEATURE_BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g

    def model(self) -> ToxicityModel:
        w = self.weights(slice(None))
        kept = np.flatnonzero(w[:-1]).astype(np.int32)
        return ToxicityModel(float(w[-1]), kept, w[kept])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                         id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                         max_documents: int = TRAINING_DOCUMENTS, epochs: int = 4) -> ToxicityModel:
    """Learn from up to `max_documents` rows of `labels` (id, 0 or 1) that meet `usable`.

    Rows with a null id or label are left out, an id labelled twice counts with its larger label, and
    labels without a document are ignored. Without any labelled document every score is 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    chosen = known.groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")).orderBy(
        F.xxhash64("id"), "id").limit(max_documents)

    @arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([features(t.as_py(), hashes) for t in texts], pa.list_(pa.int32()))

    # At most max_documents rows of two numbers.
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "label", found("text").alias("found"))
    rows = stored(rows.repartitionByRange(_PARTS, F.xxhash64("id"), "id").sortWithinPartitions(F.xxhash64("id"), "id"),
                  "toxicity")
    state = Ftrl()
    for _ in range(epochs):
        for r in rows.toLocalIterator():
            state.learn(np.array(r.found, np.int64), r.label)
    return state.model()


def _for_scoring(model: ToxicityModel) -> tuple[float, np.ndarray, WordHashes]:
    return model.bias, model.table(), WordHashes()


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Documents with a column `into`: the chance, from 0 to 1, that the whole text is toxic.

    A null or empty text has the score of a text without any known sign. A column already named
    `into` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        bias, table, hashes = held(shared, _for_scoring)
        margins = [bias + table[features(t.as_py(), hashes)].sum() for t in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))), pa.float64())

    return documents.withColumn(into, toxicity(F.col(text_col)))
