"""Nearest neighbours by inner product with multi-index hashing.

Learned rotations turn every vector into a binary code. A code is cut into 8-bit parts, and each part
has an index from its value to the rows that have it. The radius is shared out among the parts so that
a code within it is within at least one part's share; looking up all values that close to the query's
parts therefore finds every code within the radius. Their vectors are then compared exactly.

The radius follows from the data: it is where a vector as near as the k-th best so far would still
have its code, with a margin.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.workers import share_package

CODE_BITS, PART_BITS = 256, 8
PARTS = CODE_BITS // PART_BITS
# Vectors that the rotations are learned from, chosen by a hash of their id.
TRAINING_VECTORS = 10_000
# Margin of the radius, in standard deviations of the distance between codes at a given angle. About 2 %
# of the vectors as near as the k-th best lie outside; with a margin of 1.0 it would be 16 %.
MARGIN = 2.0
# Queries sent to every task at once, and rows indexed at once.
QUERY_BLOCK, INDEX_ROWS = 5_000, 16_384
# The first rows are all compared, to have a radius to start with.
_FIRST_ROWS = 512

_VALUES = np.arange(1 << PART_BITS)


@functools.cache
def _close_values(radius: int) -> np.ndarray:
    """Differences of at most `radius` bits between two parts."""
    return _VALUES[np.bitwise_count(_VALUES) <= radius]


def learn_rotations(sample: np.ndarray, steps: int = 20) -> np.ndarray:
    """Projections for CODE_BITS bits: rotations, each turned until the sample lies close to its corners."""
    rng, dims, out = np.random.default_rng(0), sample.shape[1], []
    while sum(r.shape[1] for r in out) < CODE_BITS:
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(steps if len(sample) > dims else 0):
            u, _, v = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = u @ v
        out.append(turn)
    return np.hstack(out)[:, :CODE_BITS]


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angle to a query orders them as the inner product does."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))
    return np.hstack([scaled, rest])


def encode(lifted: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(lifted @ rotations > 0, axis=1)


class PartIndex:
    """For every part of the codes, the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes).view(np.uint64)
        self.rows = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.starts = [np.searchsorted(codes[r, p], np.arange(257)).tolist() for p, r in enumerate(self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code is at most `radius` bits from this one."""
        found = np.zeros(len(self.codes), bool)
        # Were every part further off than its own share here, the whole would be beyond the radius.
        share, wider = divmod(radius + 1, PARTS)
        for i, (part, rows, starts) in enumerate(zip(code.tolist(), self.rows, self.starts)):
            close = _close_values(share - (i >= wider))
            if not len(close):
                break
            found[np.concatenate([rows[starts[v]:starts[v + 1]] for v in (close ^ part).tolist()])] = True
        rows = np.flatnonzero(found)
        distance = np.bitwise_count(self.codes[rows] ^ code.view(np.uint64)).sum(1)
        return rows[distance <= radius]


def _radius(cosine: np.ndarray) -> np.ndarray:
    share = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return np.ceil(CODE_BITS * share + MARGIN * np.sqrt(CODE_BITS * share * (1 - share))).clip(0, CODE_BITS).astype(int)


def _first_of_each(ids: np.ndarray, k: int) -> np.ndarray:
    """Positions at which the first k different ids appear."""
    size = k
    while True:
        first = np.sort(np.unique(ids[:size], return_index=True)[1])[:k]
        if len(first) == k or size >= len(ids):
            return first
        size *= 4


class Search:
    """The k nearest rows so far for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, rotations: np.ndarray, k: int):
        self.ids, self.vectors, self.longest, self.rotations, self.k = ids, vectors, longest, rotations, k
        self.norms = np.linalg.norm(vectors, axis=1)
        directions = np.hstack([vectors / self.norms[:, None], np.zeros((len(vectors), 1))])
        self.codes = encode(directions, rotations)
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        index = PartIndex(encode(lift(vectors, self.longest), self.rotations))
        worst = self.best_scores[:, -1]
        radii = np.where(np.isfinite(worst), _radius(worst / (self.norms * self.longest)), CODE_BITS)
        for q, radius in enumerate(radii.tolist()):
            rows = index.within(self.codes[q], radius) if radius < CODE_BITS else np.arange(len(ids))
            rows = rows[ids[rows] != self.ids[q]]
            scores = np.concatenate([self.best_scores[q], vectors[rows] @ self.vectors[q]])
            found = np.concatenate([self.best_ids[q], ids[rows]])
            order = np.lexsort((found, -scores))
            order = order[_first_of_each(found[order], self.k)]
            self.best_scores[q], self.best_ids[q] = -np.inf, np.iinfo(np.int64).max
            self.best_scores[q, :len(order)], self.best_ids[q, :len(order)] = scores[order], found[order]

    def result(self) -> pa.RecordBatch:
        kept = np.isfinite(self.best_scores)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, self.k)[kept.ravel()]), pa.array(self.best_ids[kept]),
             pa.array(self.best_scores[kept])], names=["query_id", "id", "score"])


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as array<double>) without null, zero, or partly null or non-finite vectors.

    Vectors that are not of the most common length take no part either.
    """
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def _matrix(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The columns id and vector as numpy arrays."""
    if isinstance(rows, pa.Table):
        rows = rows.combine_chunks()
        ids, vectors = (pa.concat_arrays(rows[c].chunks) if rows[c].num_chunks else None for c in ("id", "vector"))
        if ids is None:
            return np.empty(0, np.int64), np.empty((0, 1))
    else:
        ids, vectors = rows["id"], rows["vector"]
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return ids.to_numpy(zero_copy_only=False), flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 1))


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each row that meets `is_query`, the k nearest other rows found.

    Nearness is the inner product in double precision, ties go to the smaller id, and with fewer than k
    other rows all are returned. A row is never its own neighbour, nor are rows that share its id. Rows
    that repeat an id count as one neighbour, the nearest of them, and as one query, the smallest vector.
    See `usable_vectors` for rows that take no part. Every row is indexed; queries go to the tasks in
    blocks of a fixed size, and no group of equal vectors meets in one place.
    """
    spark = table.sparkSession
    share_package()
    queries = usable_vectors(table.where(is_query), id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = usable_vectors(table, id_col, vector_col)
    longest = rows.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    kind = "query_id bigint, id bigint, score double"
    if longest is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).toArrow()
    rotations = learn_rotations(lift(_matrix(sample)[1], longest))
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast((*_matrix(part), float(longest), rotations, k))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = Search(*shared.value)
            if not len(state.ids):
                return
            first = True
            for batch in batches:
                ids, vectors = _matrix(batch)
                cuts = [0, _FIRST_ROWS] if first else [0]
                first = first and not len(ids)
                cuts += list(range(cuts[-1] + INDEX_ROWS, len(ids), INDEX_ROWS)) + [len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    if a < min(b, len(ids)):
                        state.add(ids[a:b], vectors[a:b])
            yield state.result()

        one = rows.mapInArrow(search, kind)
        found = one if found is None else found.union(one)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    # Dealt out by query once, for both the grouping and the ranking.
    found = found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
