"""Finding passages of benchmark items in documents with Wu-Manber multi-pattern search over words.

Test strings are windows of consecutive words. A table of word blocks says how far the search may
jump when a block ends at the current word; most positions are never looked at. Where the jump is
zero, the block's bucket holds the few windows that end in it, and these are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.workers import arrow_udf, held
from ledgerline.session import stored

WINDOW_WORDS = 10
# Bytes of benchmark text sent to every task at once. Larger benchmarks are searched in several passes.
PASS_BYTES = 1_000_000

_SEPARATORS = bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha()))
# Lower-cases A-Z and turns every other ASCII sign into a space; bytes of other characters stay.
_FOLD = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters; none for null."""
    return (text or "").encode().translate(_FOLD).split()


class Matcher:
    """Wu-Manber search for windows that all have `length` words."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[int]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_jump = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(dict)
        for window, owners in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.jumps[block] = min(self.jumps.get(block, self.longest_jump), length - end)
            self.buckets[window[-self.block:]][window] = owners

    def find(self, text: list[bytes]):
        """(first word, owners) of every occurrence."""
        at, jumps, block, longest = self.length, self.jumps, self.block, self.longest_jump
        while at <= len(text):
            tail = tuple(text[at - block:at])
            jump = jumps.get(tail, longest)
            if not jump:
                owners = self.buckets[tail].get(tuple(text[at - self.length:at]))
                if owners:
                    yield at - self.length, owners
                jump = 1
            at += jump


def build_matchers(items: list[tuple[int, str]], window_words: int) -> list[Matcher]:
    """One matcher for full windows and one for each length of shorter items."""
    by_length = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        found = words(text)
        length = min(window_words, len(found))
        for i in range(len(found) - length + 1 if length else 0):
            owners = by_length[length][tuple(found[i:i + length])]
            if item not in owners:
                owners.append(item)
    return [Matcher(windows, length) for length, windows in sorted(by_length.items())]


def search(text: str | None, matchers: list[Matcher]) -> tuple[int, list[tuple[int, int]], list[int]]:
    """Number of words, merged [start, end) word spans inside occurrences, and the items found."""
    found = words(text)
    spans, items = [], set()
    for matcher in matchers:
        for start, owners in matcher.find(found):
            spans.append((start, start + matcher.length))
            items.update(owners)
    return len(found), merge_spans(spans), sorted(items)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark's rows in slices of about PASS_BYTES each."""
    rows = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull())
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // PASS_BYTES) or 1
    return [rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == i) for i in range(n)]


def _searcher(items: DataFrame, window_words: int):
    """A function of a text column that looks for the items of one pass."""
    shared = items.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in items.collect()])

    @arrow_udf("struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<bigint>>")
    def overlap(texts: pa.Array) -> pa.Array:
        matchers = held(shared, build_matchers, window_words)
        out = [search(t.as_py(), matchers) for t in texts]
        return pa.array([{"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": items}
                         for n, spans, items in out],
                        pa.struct([("n_words", pa.int64()),
                                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                   ("items", pa.list_(pa.int64()))]))

    return overlap


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", benchmark_text_col: str = "text",
                            window_words: int = WINDOW_WORDS, into: str = "overlap") -> DataFrame:
    """Documents with a column `into`: struct<n_words: bigint, spans: array<struct<start, end>>, items: array<bigint>>.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased. An
    item's windows are all its runs of `window_words` words; a shorter item is one window, an item
    without words none. `spans` are the merged ranges of document words inside any occurrence and
    `items` the sorted distinct items found. A null or empty text has no words. Repeated documents and
    items are searched like any others; items with a null id or text are left out. A column already
    named `into` is replaced.
    """
    passes = _passes(benchmark, item_col, benchmark_text_col)
    found = [f"_{into}_{i}" for i in range(len(passes))]
    for name, rows in zip(found, passes):
        documents = documents.withColumn(name, _searcher(rows, window_words)(F.col(text_col)))
        if len(passes) > 1:
            documents = stored(documents, "overlap")  # so that the next pass does not hold this one's tables
    if len(passes) == 1:
        return documents.withColumn(into, F.col(found[0])).drop(*found)

    @arrow_udf("array<struct<start: int, end: int>>")
    def merged(spans: pa.Array) -> pa.Array:
        rows = [merge_spans([(s["start"], s["end"]) for s in x]) for x in spans.to_pylist()]
        return pa.array([[{"start": a, "end": b} for a, b in x] for x in rows],
                        pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return documents.withColumn(into, F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"),
        merged(F.flatten(F.array(*[F.col(f"{c}.spans") for c in found]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{c}.items") for c in found])))).alias("items"),
    )).drop(*found)


def span_words(spans):
    """Number of words inside the spans of a `spans` column."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + (s["end"] - s["start"]).cast("bigint"))
