"""Near-duplicate documents by min-max hashing of their word shingles.

Both the minimum and the maximum of every hash function over a document's shingles are kept, which
gives two signature values for one evaluation. Documents that agree in a band of six values meet, and
every link that counts is confirmed on the full shingle sets; see `similar_sets`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import chain
from ledgerline.llm.similar_sets import group_similar

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, BAND_VALUES = 32, 6

_FUNCTIONS = BANDS * BAND_VALUES // 2
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, _FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(8).integers(0, 1 << 32, _FUNCTIONS, np.uint32)
# Minima and maxima are dealt out so that no band holds both of one function: on short texts these agree
# together less often than values of different functions.
_ORDER = np.arange(2 * _FUNCTIONS).reshape(BAND_VALUES, BANDS).T
_ORDER = np.hstack([_ORDER[:, :BAND_VALUES // 2], np.roll(_ORDER[:, BAND_VALUES // 2:], 1, axis=0)])
_SHINGLES_AT_ONCE = 4096


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum and maximum of every hash function over the shingles."""
    low = np.full(_FUNCTIONS, 0xFFFFFFFF, np.uint32)
    high = np.zeros(_FUNCTIONS, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), _SHINGLES_AT_ONCE):
        values = (short[i:i + _SHINGLES_AT_ONCE, None] ^ _OFFSETS) * _MULTIPLIERS
        np.minimum(low, values.min(0), out=low)
        np.maximum(high, values.max(0), out=high)
    return np.concatenate((low, high))


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band of the signature; none without shingles."""
    if not len(found):
        return found
    return chain(np.arange(BANDS, dtype=np.uint64), *signature(found).astype(np.uint64)[_ORDER].T)


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document with an id.

    Two documents are linked when the shingles they share are at least `min_percent` of those either
    has. `component_id` is the smallest id reachable over links, the document's own included, and
    `kept` marks that document. Null and empty texts have no shingles and no links. Ids are expected
    to be unique; rows repeated as a whole are each returned, with the same result.
    """
    groups = group_similar(documents, band_keys, id_col, text_col, shingle_words, min_percent)
    return groups.withColumn("kept", F.col(id_col) == F.col("component_id"))
