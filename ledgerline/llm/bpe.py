"""Byte-level BPE encoding of whole texts with a given rank file, and decoding back to bytes."""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerline.llm.pretokens import piece_starts
from ledgerline.llm.workers import arrow_udf, held

# Distinct pre-tokens whose ids a task remembers; beyond it the memory starts anew.
CACHED_PIECES = 300_000
# Characters that are split at once, which bounds the scan's arrays. One longer text is split alone.
CHARS_AT_ONCE = 1_000_000
_ROWS_AT_ONCE = 500


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token of a file on this machine with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair of lowest rank is merged first, leftmost on ties.

    A heap of pairs keeps very long pre-tokens at n log n.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    after = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n))
    pairs = [(ranks[p], i, i + 2) for i in range(n - 1) if (p := piece[i:i + 2]) in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, end = heapq.heappop(pairs)
        middle = after[i]
        if not middle or middle >= n or after[middle] != end:
            continue
        after[i], after[middle], before[end] = end, 0, i
        if end < n and (p := piece[i:after[end]]) in ranks:
            heapq.heappush(pairs, (ranks[p], i, after[end]))
        if i and (p := piece[before[i]:end]) in ranks:
            heapq.heappush(pairs, (ranks[p], before[i], end))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:after[i]]])
        i = after[i]
    return out


class _Pieces(dict):
    """Packed token ids of each pre-token met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(merge_piece(piece.encode(), self.ranks), "<i4").tobytes()
        self[piece] = ids
        return ids


def encode_texts(texts: list[str], pieces: _Pieces) -> list[bytes]:
    """Packed 32-bit ids of every text."""
    out, start = [], 0
    while start < len(texts):
        stop, size = start + 1, len(texts[start])
        while stop < len(texts) and size + len(texts[stop]) <= CHARS_AT_ONCE:
            size += len(texts[stop])
            stop += 1
        joined, starts, text_starts = piece_starts(texts[start:stop])
        first = np.searchsorted(starts, text_starts).tolist()
        bounds = [*starts.tolist(), len(joined)]
        for a, b in zip(first, first[1:]):
            cut = bounds[a:b + 1]
            out.append(b"".join([pieces[joined[i:j]] for i, j in zip(cut, cut[1:])]))
        start = stop
    return out


def _lists(packed: list[bytes]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), "<i4")))


def _tokens(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _for_encoding(ranks: dict[bytes, int]) -> tuple[_Pieces, np.ndarray]:
    """The memory of pre-tokens, and every token's number of bytes."""
    return _Pieces(ranks), np.array([len(t) for t in _tokens(ranks)], np.int32)


def encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of a text column that gives `struct<ids: array<int>, ends: array<int>>`.

    `ends` is the byte offset in the text's UTF-8 at which each token ends, so that any span of ids
    can be decoded and placed by itself. Each pre-token is encoded separately and strings of special
    tokens are ordinary text. A null or empty text has no ids.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @arrow_udf("struct<ids: array<int>, ends: array<int>>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces, lengths = held(shared, _for_encoding)
        packed: list[bytes] = []
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            part = texts.slice(start, _ROWS_AT_ONCE).to_pylist()
            packed += encode_texts([t or "" for t in part], pieces)
        ends = [np.cumsum(lengths[np.frombuffer(p, "<i4")], dtype="<i4").tobytes() for p in packed]
        return pa.StructArray.from_arrays([_lists(packed), _lists(ends)], names=["ids", "ends"])

    return encode


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of an id array column that gives the bytes it stands for; null gives null."""
    shared = spark.sparkContext.broadcast(ranks)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = held(shared, _tokens)
        return pa.array([None if x is None else b"".join([tokens[i] for i in x.values.to_numpy(zero_copy_only=False)])
                         for x in ids], pa.binary())

    return decode


def _round_trips(texts: pa.Array, both: tuple[_Pieces, list[bytes]]):
    """(packed ids, the bytes they decode to) of every text, a few texts at a time."""
    pieces, tokens = both
    for start in range(0, len(texts), _ROWS_AT_ONCE):
        for packed in encode_texts([t or "" for t in texts.slice(start, _ROWS_AT_ONCE).to_pylist()], pieces):
            yield packed, b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<i4").tolist()))


def _both_ways(ranks: dict[bytes, int]) -> tuple[_Pieces, list[bytes]]:
    return _Pieces(ranks), _tokens(ranks)


def digester(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of a text column that gives `struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>`.

    The digests are those of the ids as little-endian unsigned 32-bit integers and of the bytes that the
    ids decode to. Ids are not kept, so that a task needs memory for a few texts only.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        rows = [(len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())
                for packed, decoded in _round_trips(texts, held(shared, _both_ways))]
        n, ids, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                                           pa.array(decoded, pa.string())],
                                          names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def checked_encoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of a text column that gives `struct<ids: array<int>, exact: boolean>`.

    `exact` says that the ids decode to the text's own bytes. A null text counts as an empty one.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @arrow_udf("struct<ids: array<int>, exact: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, exact = [], []
        for text, (packed, decoded) in zip(texts, _round_trips(texts, held(shared, _both_ways))):
            ids.append(packed)
            exact.append(decoded == (text.as_py() or "").encode())
        return pa.StructArray.from_arrays([_lists(ids), pa.array(exact, pa.bool_())], names=["ids", "exact"])

    return encode
