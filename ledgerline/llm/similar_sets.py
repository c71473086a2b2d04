"""Groups of similar documents, given the tiles in which similar ones meet.

A document is its set of word shingles. Its tiles are keys that similar sets are likely, or certain, to
share; how they are made is up to the caller. Every link is confirmed on the full sets.

Each set has a bitmap in which every shingle flips one bit. Two bitmaps differ in no more bits than the
sets differ in shingles, so the number of different bits bounds the overlap from above. Only pairs
that this bound lets pass are confirmed, by intersecting their sorted arrays of shingles.

Groups of copies may be very large, so their pairs are never listed. Equal sets are one node. Members of
a tile first meet a few of its members; what links is one component. Only members outside a tile's
main component are then compared with the rest, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.components import connected_components
from ledgerline.llm.hashing import WordHashes, chain
from ledgerline.llm.workers import arrow_udf, share_package
from ledgerline.session import stored

BITMAP_NUMBERS = 16  # of 64 bits each
# Largest tile whose pairs are compared within a join.
SMALL_TILE = 50
# Members on either side of a block of a larger tile.
BLOCK_MEMBERS = 2000
# Members of other components that one is compared with in full before all of them are.
NEAREST = 4
# Ids of this number are sent to every task at most; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words between ASCII white space, A-Z lower-cased.

    Fewer words are one run; without words there is none.
    """
    h = hashes.of((text or "").encode().translate(_LOWER).split())
    size = min(size, len(h))
    if not size:
        return h
    return np.unique(chain(*[h[i:len(h) - size + 1 + i] for i in range(size)]))


def bitmap(found: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit."""
    bits = BITMAP_NUMBERS * 64
    return np.packbits(np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).view(np.uint64)


def _linked(common, a, b, percent: int):
    return common * 100 >= (a + b - common) * percent


def _may_link(a: str, b: str, percent: int):
    """The overlap that the bitmaps leave possible is enough for a link."""
    differ = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i]))
                  for i in range(BITMAP_NUMBERS)), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return _linked(F.least(n, m, F.floor((n + m - differ) / 2)), n, m, percent)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted arrays without repeats."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _arrays(lists: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """The shingle hashes of each row; Spark holds them as signed numbers, but they are sorted as unsigned ones."""
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    flat = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    cuts = np.cumsum([0] + [len(x) for x in lists])
    return [flat[i:j] for i, j in zip(cuts, cuts[1:])]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    @arrow_udf("boolean")
    def linked(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([_linked(_common(p, q), len(p), len(q), percent) for p, q in zip(_arrays(x), _arrays(y))],
                        pa.bool_())

    with_a = pairs.join(sets.select(F.col("id").alias("a"), F.col("found").alias("found_a")), "a")
    with_b = with_a.join(sets.select(F.col("id").alias("b"), F.col("found").alias("found_b")), "b")
    return with_b.where(linked("found_a", "found_b")).select("a", "b")


def likely_links(ids: np.ndarray, components: np.ndarray, n: np.ndarray, bits: np.ndarray, asking: np.ndarray,
                 percent: int, most: int | None) -> list[tuple[int, int]]:
    """Pairs of an `asking` set and a set of another component that the bitmaps let pass.

    With `most`, only that many of the sets with the fewest different bits for each asking one.
    """
    pairs = []
    for i in np.flatnonzero(asking).tolist():
        others = np.flatnonzero(components != components[i])
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
        common = np.minimum(np.minimum(n[others], n[i]), (n[others] + n[i] - differ) // 2)
        may = _linked(common, n[others], n[i], percent)
        found = others[may][np.argsort(differ[may], kind="stable")[:most]]
        pairs += [(min(ids[i], j), max(ids[i], j)) for j in ids[found].tolist()]
    return pairs


def _split_tiles(entries: DataFrame, labels: DataFrame, about: DataFrame) -> DataFrame:
    """Members of tiles that hold more than one component, with the tile's size and largest component."""
    members = entries.select("key", "id").join(labels, "id")
    tiles = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("components"),
        F.sum("n").alias("members"), F.max("n").alias("in_main")).where("components > 1")
    return members.join(tiles.drop("components"), "key").join(about, "id")


def _pairs_of_small_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components in tiles of few members, if their bitmaps let them pass."""
    small = members.where(F.col("members") <= SMALL_TILE).select("key", "id", "component", "x")
    other = small.select("key", F.col("id").alias("b"), F.col("component").alias("c"), F.col("x").alias("y"))
    return small.join(other, "key").where((F.col("id") < F.col("b")) & (F.col("component") != F.col("c"))
                                          & _may_link("x", "y", percent)).select(F.col("id").alias("a"), "b").distinct()


def _pairs_of_large_tiles(members: DataFrame, percent: int, most: int | None) -> DataFrame:
    """The same for larger tiles, where members outside the largest component ask all others.

    Both sides are dealt out in blocks of bounded size, and each two blocks meet in a group of their own.
    """
    share_package()
    rows = members.where(F.col("members") > SMALL_TILE).withColumn(
        "blocks", F.ceil(F.col("members") / BLOCK_MEMBERS)).withColumn(
        "asking_blocks", F.ceil((F.col("members") - F.col("in_main")) / BLOCK_MEMBERS))
    asked = rows.withColumn("p", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("asking_blocks") - 1))).withColumn(
        "q", F.pmod(F.xxhash64("id"), F.col("blocks")))
    asking = rows.where("component != main").withColumn("p", F.pmod(F.xxhash64("id"), F.col("asking_blocks"))).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    columns = ["key", "p", "q", "id", "component", "x.n", "x.bits"]
    both = asked.select(*columns, F.lit(False).alias("asks")).union(asking.select(*columns, F.lit(True).alias("asks")))

    def pairs(group: pa.Table) -> pa.Table:
        bits = np.array(_arrays(group["bits"])).reshape(len(group), -1)
        ids, components, n, asks = (group[c].to_numpy() for c in ("id", "component", "n", "asks"))
        found = likely_links(ids, components, n, bits, asks, percent, most)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return both.groupBy("key", "p", "q").applyInArrow(pairs, "a bigint, b bigint").distinct()


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components after joining those that the links connect."""
    ends = links.join(labels.select(F.col("id").alias("a"), F.col("component").alias("p")), "a").join(
        labels.select(F.col("id").alias("b"), F.col("component").alias("q")), "b")
    merged = connected_components(ends.select(F.col("p").alias("a"), F.col("q").alias("b")).where("a != b"))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return stored(labels.join(merged, "component", "left").select(
        "id", F.coalesce("merged", "component").alias("component")), "labels")


def group_similar(documents: DataFrame, keys: Callable[[np.ndarray], np.ndarray], id_col: str, text_col: str,
                  shingle_words: int, min_percent: int) -> DataFrame:
    """(id, n_shingles, component_id) for every document with an id.

    `keys` gives the tiles of a set of sorted shingle hashes. Documents that share one are linked when the
    shingles they have in common are at least `min_percent` percent of those either has.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())

    @arrow_udf("struct<n: bigint, same: binary, keys: array<bigint>, bits: array<bigint>>")
    def outline(column: pa.Array) -> pa.Array:
        hashes, rows = WordHashes(), []
        for text in column:
            found = shingles(text.as_py(), shingle_words, hashes)
            rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None,
                         keys(found).view(np.int64), bitmap(found).view(np.int64)))
        n, same, tiles, bits = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(tiles, pa.list_(pa.int64())),
             pa.array(bits, pa.list_(pa.int64()))], names=["n", "same", "keys", "bits"])

    @arrow_udf("array<bigint>")
    def shingle_set(column: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([shingles(t.as_py(), shingle_words, hashes).view(np.int64) for t in column],
                        pa.list_(pa.int64()))

    outlines = stored(texts.select("id", outline("text").alias("o")).select("id", "o.*"), "outlines")
    equal = outlines.where("n > 0").groupBy("same").agg(F.min("id").alias("node"))
    nodes = outlines.join(equal.select(F.col("node").alias("id")).distinct(), "id", "left_semi").where("n > 0")
    postings = nodes.select("id", "n", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("y"), F.min("id").alias("first"), F.max("id").alias("last"),
        F.min_by("id", F.xxhash64("id")).alias("any")).where("members > 1")
    # Copies share many ranges; tiles with the same members are one tile.
    tiles = shared.groupBy("members", "x", "y").agg(F.min_by(F.struct("key", "first", "last", "any"), "key").alias("t"))
    entries = stored(postings.join(tiles.select("t.*"), "key"), "entries")

    wanted = entries.select("id").distinct()
    if wanted.count() <= BROADCAST_IDS:  # one number each, so that the texts need no shuffle
        wanted = F.broadcast(wanted)
    sets = stored(texts.join(wanted, "id", "left_semi").select("id", shingle_set("text").alias("found")), "shingles")
    about = outlines.join(wanted, "id", "left_semi").select("id", F.struct("n", "bits").alias("x"))

    met = entries.select("id", F.explode(F.array("first", "last", "any")).alias("met")).where("id != met").select(
        F.least("id", "met").alias("a"), F.greatest("id", "met").alias("b")).distinct()
    pairs = met.join(about.withColumnRenamed("id", "a"), "a").join(
        about.select(F.col("id").alias("b"), F.col("x").alias("y")), "b").where(_may_link("x", "y", min_percent))
    links = stored(_confirmed(pairs.select("a", "b"), sets, min_percent), "links")
    labels = _merged(about.select("id", F.col("id").alias("component")), links)
    # The likeliest links settle most of a large group of copies, so that few pairs are left for the last step.
    for most in (NEAREST, None):
        split = stored(_split_tiles(entries, labels, about), "tiles")
        pairs = _pairs_of_large_tiles(split, min_percent, most)
        if most is None:
            pairs = pairs.union(_pairs_of_small_tiles(split, min_percent)).distinct()
        links = stored(_confirmed(pairs, sets, min_percent), "links")
        if not links.isEmpty():
            labels = _merged(labels, links)

    return outlines.select("id", "n", "same").join(equal, "same", "left").join(
        labels.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "node", "id").alias("component_id"))
