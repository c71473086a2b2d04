"""Aligning the tokens that two tokenizers make of the same text, and counting which ids end together.

One tokenizer is byte-level BPE with a rank file, the other a piece model that puts a space before the
text. Both token lists are laid over the bytes of space + text. Dictionaries from each list's byte ends
to token positions are intersected; the ends in common, in order, cut both lists into groups of tokens
that cover the same bytes. The last two tokens of a group end together, which links their ids.

How often an id pair is linked is counted over all documents. Two linked tokens end at the same byte, so
one's bytes are a suffix of the other's. A vocabulary has few suffixes of each token, which bounds the
number of different pairs by the summed token lengths, however large the corpus is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import bpe
from ledgerline.llm.workers import arrow_udf, held, share_package
from ledgerline.session import stored

# The split of texts into pre-tokens that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's matcher overflows its stack on longer runs of white space; longer texts are split by a scan.
_MATCHED_CHARS = 100_000
_ROWS_AT_ONCE = 500
_ALIGNED = "struct<a_ids: array<int>, b_ids: array<int>, a_sizes: array<int>, b_sizes: array<int>>"


class Tokenizers:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        self.ranks = ranks
        self.byte_level = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b_bytes = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.a_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_lengths = np.array([len(t) for t in self.b_bytes], np.int64)

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self.pieces.id_to_piece(piece_id)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(piece_id) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a space and the text; strings of special tokens are ordinary text."""
        if len(text) < _MATCHED_CHARS:
            a = self.byte_level.encode_ordinary(" " + text)
        else:
            a = np.frombuffer(bpe.encode_texts([" " + text], bpe._Pieces(self.ranks))[0], "<i4").tolist()
        return a, self.pieces.encode(text, num_threads=1)

    def align(self, text: str | None) -> tuple[list[int], list[int], list[int], list[int]]:
        """Both id lists and, for each group, the number of tokens it takes from either."""
        if not text:
            return [], [], [], []
        a, b = self.encode(text)
        whole = b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return [], [], [], []
        after_a = dict(zip(np.cumsum(self.a_lengths[a]).tolist(), range(1, len(a) + 1)))
        after_b = dict(zip(np.cumsum(self.b_lengths[b]).tolist(), range(1, len(b) + 1)))
        ends = sorted(after_a.keys() & after_b.keys())
        return (a, b, np.diff(list(map(after_a.__getitem__, ends)), prepend=0),
                np.diff(list(map(after_b.__getitem__, ends)), prepend=0))


def _flat(rows: list) -> np.ndarray:
    return np.concatenate([np.asarray(r, np.int64) for r in rows]) if rows else np.empty(0, np.int64)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(values))


class Groups:
    """The tokens and groups of a few documents laid end to end."""

    def __init__(self, texts: list[str | None], both: Tokenizers):
        rows = list(zip(*map(both.align, texts)))
        self.a, self.b, self.a_sizes, self.b_sizes = (_flat(list(x)) for x in rows)
        self.n_a, self.n_b, self.n_groups = (np.array(list(map(len, x))) for x in rows[:3])
        self.a_ends, self.b_ends = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes)

    def struct(self) -> pa.StructArray:
        columns = ((self.n_a, self.a), (self.n_b, self.b), (self.n_groups, self.a_sizes), (self.n_groups, self.b_sizes))
        return pa.StructArray.from_arrays([_lists(n, x.astype(np.int32)) for n, x in columns],
                                          names=["a_ids", "b_ids", "a_sizes", "b_sizes"])

    def links(self) -> pa.ListArray:
        """One number for the id pair of each group's last tokens."""
        return _lists(self.n_groups, self.a[self.a_ends - 1] << 32 | self.b[self.b_ends - 1])

    def texts(self) -> Iterator[bytes]:
        """Each document's groups as `a1,a2|b1;a3|b2,b3`."""
        a_marks, b_marks = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_marks[self.a_ends - 1] = 1
        b_marks[self.b_ends - 1] = 2
        last_groups = np.cumsum(self.n_groups)[self.n_groups > 0] - 1
        b_marks[self.b_ends[last_groups] - 1] = 3
        # A token stands after all earlier tokens of its own list and after the other list's earlier groups.
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.repeat(self.b_ends - self.b_sizes, self.a_sizes)] = self.a * 4 + a_marks
        order[np.arange(len(self.b)) + np.repeat(self.a_ends, self.b_sizes)] = self.b * 4 + b_marks
        ends = np.cumsum(self.n_a + self.n_b)
        for start, end in zip(ends - self.n_a - self.n_b, ends):
            yield b"".join(map(_WRITTEN.__getitem__, order[start:end].tolist()))


class _Written(dict):
    """An id and the sign after it, as text: four numbers for each id."""

    def __missing__(self, code: int) -> bytes:
        self[code] = text = b"%d%s" % (code // 4, (b",", b"|", b";", b"")[code % 4])
        return text


_WRITTEN = _Written()


def _tokenizers(shared: tuple[dict[bytes, int], bytes]) -> Tokenizers:
    return Tokenizers(*shared)


def align_tokens(documents: DataFrame, ranks: dict[bytes, int], piece_model: bytes, text_col: str = "text",
                 into: str = "aligned") -> DataFrame:
    """Documents with a column `into`: struct<a_ids, b_ids, a_sizes, b_sizes>, all array<int>.

    The ids are those of the byte-level (a) and of the piece tokenizer (b); the sizes say how many
    tokens of each the groups hold, in text order. A null or empty text has no tokens, nor has one
    whose token bytes differ from a space and the text, as when it holds the piece model's own sign for
    a space. Rows that repeat are each aligned. A column already named `into` is replaced.
    """
    share_package()
    shared = documents.sparkSession.sparkContext.broadcast((ranks, piece_model))
    kept = [c for c in documents.columns if c != into]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = held(shared, _tokenizers)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                found = Groups(part.column(text_col).to_pylist(), both).struct()
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), found], names=[*kept, into])

    fields = documents.select(*kept).withColumn(into, F.lit(None).cast(_ALIGNED)).schema
    return documents.mapInArrow(aligned, fields)


def _outlined(documents: DataFrame, ranks: dict[bytes, int], piece_model: bytes) -> DataFrame:
    """Numbers, digest and links of the documents (id, text), whose token ids aren't kept."""
    share_package()
    shared = documents.sparkSession.sparkContext.broadcast((ranks, piece_model))
    names = ["id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = held(shared, _tokenizers)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                found = Groups(part.column("text").to_pylist(), both)
                digests = [hashlib.sha256(t).hexdigest() if t else "" for t in found.texts()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *map(pa.array, (found.n_a, found.n_b, found.n_groups)),
                     pa.array(digests, pa.string()), found.links()], names=names)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(outlined, f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                                          "links array<bigint>")


def _parts(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(numbers of links, links) of a few documents at a time."""
    for start in range(0, len(lists), _ROWS_AT_ONCE):
        part = lists.slice(start, _ROWS_AT_ONCE)
        yield np.diff(part.offsets.to_numpy()), part.flatten().to_numpy(zero_copy_only=False)


def count_links(outlines: DataFrame) -> DataFrame:
    """(link, n): how often each id pair ends together over all documents.

    Every task sums its own links first, so that frequent pairs give one row per task.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for _, links in _parts(batch.column(0)):
                new, times = np.unique(links, return_counts=True)
                every, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                pairs, counts = every, np.bincount(at, np.concatenate([counts, times]), len(every)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["link", "n"])

    parts = outlines.select("links").mapInArrow(counted, "link bigint, n bigint")
    return parts.groupBy("link").agg(F.sum("n").alias("n"))


def _pair_table(rows: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pairs, their counts, and whether a pair's count is the highest of its b id."""
    order = np.argsort(rows[0])
    pairs, counts = rows[0][order], rows[1][order]
    b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return pairs, counts, (counts == highest[b]).astype(np.int64)


def alignment_report(documents: DataFrame, ranks: dict[bytes, int], piece_model: bytes, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    A pair's count is how often its two ids are linked over all documents. n_best is the number of links
    whose pair is as frequent as any with the same b id, count_sum the sum of the links' counts. The
    digest is that of the groups as text. Documents without tokens, see `align_tokens`, have zeros and ''.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    outlines = stored(_outlined(texts, ranks, piece_model), "aligned")
    # At most as many rows as the summed lengths of both vocabularies' tokens, see above.
    rows = count_links(outlines).toArrow()
    shared = outlines.sparkSession.sparkContext.broadcast((rows["link"].to_numpy(), rows["n"].to_numpy()))

    @arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def ranked(column: pa.Array) -> pa.Array:
        pairs, counts, best = held(shared, _pair_table)
        sums = [np.empty((2, 0), np.int64)]
        for sizes, links in _parts(column):
            at = np.searchsorted(pairs, links)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            sums.append(np.array([np.diff(np.concatenate(([0], np.cumsum(x[at])))[ends]) for x in (best, counts)]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.hstack(sums))), names=["n_best", "count_sum"])

    return outlines.withColumn("r", ranked("links")).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "r.n_best",
        "r.count_sum", "groups_sha256")
