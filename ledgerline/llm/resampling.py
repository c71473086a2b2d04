"""Drawing the documents of a corpus that resemble a target text, by importance resampling.

Features are words and pairs of consecutive words, hashed into buckets. How much more frequent a bucket
is in the target than in the corpus gives its gain; a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest sums draws without replacement.

Texts are cut into lines first, as many lines repeat across a corpus. Each distinct line that a task
meets is hashed once and its features are multiplied by its occurrences; pairs that span two lines are
added separately. Only bucket counts and one number per document are shuffled, never texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ids import assign_ids
from ledgerline.llm.decontaminate import words
from ledgerline.llm.workers import arrow_udf, held, share_package
from ledgerline.session import stored

BUCKETS = 10_000
MIN_WORDS = 20
SEED = 7
# Memory for distinct lines and their buckets in a task.
_LINE_BYTES = 64_000_000
_ROWS_AT_ONCE = 500


class Line:
    """Buckets of a line's own features, their summed gain, and what pairs across its ends need."""

    __slots__ = ("n_words", "buckets", "gain", "first", "last")

    def __init__(self, text: str, buckets: int, gains: np.ndarray | None):
        found = words(text)
        singles = [crc32(w) for w in found]
        pairs = [crc32(b" " + w, before) for w, before in zip(found[1:], singles)]
        self.n_words = len(found)
        self.buckets = np.array(singles + pairs, np.int64) % buckets
        self.gain = 0 if gains is None else int(gains[self.buckets].sum())
        # CRC-32 can be carried on, so the last word's value is enough for the pair that it begins.
        self.first, self.last = (b" " + found[0], singles[-1]) if found else (None, None)


def spanning_buckets(lines: list[Line], buckets: int) -> list[int]:
    """Buckets of the pairs whose words stand in different lines; lines without words are passed over."""
    filled = [x for x in lines if x.first is not None]
    return [crc32(after.first, before.last) % buckets for before, after in zip(filled, filled[1:])]


class _Lines(dict):
    """Every distinct line met so far; beyond a number of bytes the memory starts anew."""

    def __init__(self, buckets: int, gains: np.ndarray | None = None):
        super().__init__()
        self.buckets, self.gains, self.size = buckets, gains, 0

    def __missing__(self, text: str) -> Line:
        if self.size > _LINE_BYTES:
            self.clear()
            self.size = 0
        self[text] = line = Line(text, self.buckets, self.gains)
        self.size += len(text) + line.buckets.nbytes + 300
        return line


def count_buckets(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Null texts have none."""
    share_package()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        known = _Lines(buckets)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                occurrences: Counter[str] = Counter()
                spanning: list[int] = []
                for text in batch.column(0).slice(start, _ROWS_AT_ONCE).to_pylist():
                    lines = (text or "").split("\n")
                    occurrences.update(lines)
                    if len(lines) > 1:
                        spanning += spanning_buckets([known[x] for x in lines], buckets)
                own = [known[x].buckets for x in occurrences]
                times = np.repeat(list(occurrences.values()), [len(x) for x in own])
                total += np.bincount(np.concatenate(own), times, buckets).astype(np.int64)
                total += np.bincount(spanning, minlength=buckets) if spanning else 0
        hit = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    parts = texts.select(text_col).mapInArrow(counted, "bucket bigint, n bigint")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most one row for each bucket
    total = np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in the target and in the corpus."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([int(1000 * log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))) // 1)
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(text: str | None, known: _Lines) -> tuple[int, int, int]:
    """Numbers of words and of features, and the floored mean gain of the features."""
    lines = list(map(known.__getitem__, (text or "").split("\n")))
    n_words = sum(x.n_words for x in lines)
    if not n_words:
        return 0, 0, 0
    total = sum(x.gain for x in lines)
    if len(lines) > 1:
        total += int(known.gains[spanning_buckets(lines, known.buckets)].sum())
    features = 2 * n_words - 1
    return n_words, features, total // features


def _known_lines(gains: np.ndarray) -> _Lines:
    return _Lines(len(gains), gains)


def weigh_documents(documents: DataFrame, gains: np.ndarray, text_col: str = "text",
                    into: str = "weighed") -> DataFrame:
    """Documents with a column `into`: struct<n_words, n_features, weight>, all bigint; zeros without words."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    @arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        known = held(shared, _known_lines)
        rows = np.array([weigh(t.as_py(), known) for t in texts], np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)],
                                          names=["n_words", "n_features", "weight"])

    return documents.withColumn(into, weighed(F.col(text_col)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text", min_words: int = MIN_WORDS,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(id, n_features, weight, score, rank) for every document, drawn ones ranked 1, 2, ... by score.

    Of the documents with at least `min_words` words, `percent` percent (rounded down) are drawn; all
    others have a null rank. Ties go to the smaller id. The noise depends on seed and id alone, so that a
    repeated run draws the same documents. A null or empty text has no features and the weight 0. Rows
    that repeat an id count as documents of their own. A row with a null id has a null score and is not
    drawn.
    """
    gains = bucket_gains(count_buckets(documents, text_col, buckets), count_buckets(target, target_text_col, buckets))
    rows = weigh_documents(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(share))).cast("bigint")
    scored = stored(rows.select("id", "weighed.*").withColumn("score", F.col("weight") + noise), "weights")
    long_enough = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = assign_ids(scored.where(long_enough).withColumn("down", -F.col("score")), ["down", "id"], 0, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(rest.select(*columns))
