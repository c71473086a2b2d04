"""Language identification with error-correcting output codes over character n-grams.

Every language has a codeword of bits, and one binary classifier predicts each bit from hashed
character n-grams. The codeword with the smallest loss against all predictions, each weighted by how
reliable its classifier is, names the language, so a few wrong bits do not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.pretokens import LETTER, _char_classes
from ledgerline.llm.workers import arrow_udf

UNDETERMINED = "und"
FEATURES = 1 << 12
# Training documents for each language, chosen by a hash of their id. Features have a fixed size, so
# this bounds what the driver gathers: 16 kB a document.
TRAINING_DOCUMENTS = 500
# A prediction is ambiguous when its score is below this.
AMBIGUOUS_BELOW = 0.6


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(text: str | None) -> np.ndarray:
    """Hashed counts of the text's 1- to 3-letter n-grams, damped and scaled to length one.

    Case is folded and every run of other characters counts as one word boundary.
    """
    out = np.zeros(FEATURES, np.float32)
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(_char_classes()[codes] == LETTER, codes, np.uint32(0))
    codes = codes[(codes != 0) | (np.append(np.uint32(1), codes[:-1]) != 0)]
    if len(codes) < 3:
        return out
    second, third = codes[1:-1], codes[2:]
    grams = [second[second != 0] * np.uint32(2654435761)]
    pairs = second * np.uint32(2246822519) ^ third * np.uint32(3266489917)
    grams += [pairs, pairs * np.uint32(668265263) ^ codes[:-2] * np.uint32(374761393)]
    for g in grams:
        out += np.bincount((g ^ g >> np.uint32(15)) * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    out = np.sqrt(out)
    return out / max(float(np.linalg.norm(out)), 1e-9)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of n languages, far apart from each other.

    Up to five languages get every way to split them in two; more get the best of many seeded draws.
    """
    if n <= 5:
        columns = range(1, 1 << max(n - 1, 0))
        return np.array([[1 if c >> row & 1 else -1 for c in columns] for row in range(n)]).reshape(n, -1)
    rng, bits = np.random.default_rng(0), int(np.ceil(10 * np.log2(n)))
    draws = (rng.choice([-1, 1], (n, bits)) for _ in range(200))
    return min(draws, key=lambda c: (c @ c.T - bits * np.eye(n)).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray  # features and a constant, by bit
    reliability: np.ndarray

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest codeword for each row of features, and its score from 0 to 1."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        losses = np.stack([(np.logaddexp(0, -margins * code) * self.reliability).sum(1) for code in self.codes], 1)
        odds = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), 1 / odds.sum(1)


def fit(x: np.ndarray, labels: list[str], steps: int = 150, rate: float = 0.1) -> LanguageModel:
    """Logistic regression for every bit at once, by Adam on the whole sample."""
    languages = tuple(sorted(set(labels)))
    codes = codewords(len(languages))
    target = codes[[languages.index(v) for v in labels]].reshape(len(labels), -1)
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.bincount([languages.index(v) for v in labels])
    balance = np.array([len(labels) / (len(share) * share[languages.index(v)]) for v in labels])[:, None]
    w, m, v = (np.zeros((x.shape[1], target.shape[1])) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ (-target * balance / (1 + np.exp(np.clip(target * (x @ w), -30, 30)))) / len(x) + 1e-6 * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    right = ((x @ w) * target > 0).mean(0)
    reliability = np.log((right + 1e-3) / (1 - right + 1e-3))
    return LanguageModel(languages, codes, w.astype(np.float32), np.maximum(reliability, 0) / max(reliability.max(), 1e-9)
                         if reliability.size else reliability)


def train_language_model(documents: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang",
                         per_language: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit the classifier on up to `per_language` documents of each language; None if there are none.

    Documents with a null text or language, or outside the condition `usable`, are never looked at.
    The same documents give the same model whatever their order; of repeated ids all rows may count.
    """
    known = documents.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("n", F.row_number().over(pick)).where(
        F.col("n") <= per_language).select("id", "lang").distinct()

    @arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())

    # At most per_language short rows for each language.
    rows = known.join(F.broadcast(chosen), ["id", "lang"]).select("id", "lang", packed("text").alias("x")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, r.id, r.x))
    return fit(np.stack([np.frombuffer(r.x, np.float32) for r in rows]), [r.lang for r in rows])


def identify_language(documents: DataFrame, model: LanguageModel | None, text_col: str = "text",
                      into: str = "language") -> DataFrame:
    """Documents with a column `into`: struct<lang: string, score: double, ambiguous: boolean>.

    The whole text counts. A null text, one without a letter, or any text without a model is `und`
    with score 0 and ambiguous. A column already named `into` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def language(texts: pa.Array) -> pa.Array:
        model, names, scores = shared.value, [], []
        for start in range(0, len(texts), 500):
            part = [t or "" for t in texts[start:start + 500].to_pylist()]
            if model is None:
                best, score = [0] * len(part), [0.0] * len(part)
            else:
                best, score = model.decode(np.stack([features(t) for t in part]))
            for text, b, s in zip(part, best, score):
                known = model is not None and has_letter(text)
                names.append(model.languages[b] if known else UNDETERMINED)
                scores.append(float(s) if known else 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array([s < AMBIGUOUS_BELOW for s in scores], pa.bool_())], names=["lang", "score", "ambiguous"])

    return documents.withColumn(into, language(F.col(text_col)))
