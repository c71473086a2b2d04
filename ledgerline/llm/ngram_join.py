"""An exact similarity join of documents on the Jaccard similarity of their word n-gram sets.

Sets can only be similar if their sizes are, so documents meet in tiles of a band of sizes. A band would
still be compared with itself, so each tile is cut further without losing a link: similar sets differ
in at most k shingles, so of k + 1 ranges of hash values at least one holds the same shingles in both
sets. Members of a tile share a band and the content of one such range.

Within a tile, hashed bitmaps bound the overlap from above before sorted arrays are intersected; see
`similar_sets`.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.similar_sets import group_similar

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A band's largest size over its smallest, at least.
BAND_WIDTH = 1.25
# Ranges with fewer shingles agree by chance; enough further ranges make up for leaving them out.
_LIGHT_RANGE = 3
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@cache
def bands(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """(band, number of ranges, number of spare ranges) for each band in which a set of this size is compared.

    Sets of one band or of neighbouring ones meet in the lower band.
    """
    low, band, found = 1, 0, []
    while low <= size:
        high = max(int(low * BAND_WIDTH), (low - 1) * 100 // percent, low)  # the band's largest size
        partner = high * 100 // percent
        if size <= partner:
            differ = (100 - percent) * (high + partner) // (100 + percent)
            if differ:  # otherwise only equal sets are linked
                spare = (differ + 1) // 6
                found.append((band, differ + 1 + spare, spare))
        low, band = high + 1, band + 1
    return tuple(found)


def tile_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles that a set of sorted shingle hashes belongs to."""
    mixed = np.concatenate(([np.uint64(0)], np.cumsum((found ^ found >> np.uint64(31)) * _MIX)))
    keys = [np.empty(0, np.uint64)]
    for band, ranges, spare in bands(len(found), percent):
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
        cuts = np.concatenate(([0], np.searchsorted(found, edges), [len(found)]))
        held = np.diff(cuts)
        key = np.diff(mixed[cuts]) ^ (np.arange(ranges, dtype=np.uint64) << np.uint64(16) | np.uint64(band))
        key = (key ^ key >> np.uint64(29)) * _MIX
        light = held < _LIGHT_RANGE
        keys.append(key[~light] if light.sum() <= spare else key)
    return np.concatenate(keys)


def join_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id) for every document with an id.

    Two documents are linked when the shingles they share are at least `min_percent` percent of those
    either has; no link is missed. `component_id` is the smallest id reachable over links, the document's
    own included. Words stand between ASCII white space, with A-Z lower-cased; a text with fewer words
    than a shingle is one shingle. Null and empty texts have none and no links. Ids are expected to be
    unique; rows repeated as a whole are each returned, with the same result.
    """
    return group_similar(documents, partial(tile_keys, percent=min_percent), id_col, text_col, shingle_words, min_percent)
