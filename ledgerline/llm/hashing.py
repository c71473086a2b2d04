"""64-bit hashes of words and of word n-grams, the same in every process."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
# Distinct words whose hashes a task remembers; beyond it the memory starts anew.
CACHED_WORDS = 200_000


class WordHashes(dict):
    """Hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def chain(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each row of the given hash columns; their order counts."""
    out = np.zeros_like(hashes[0])
    for h in hashes:
        out = (out ^ h) * _MIX
        out ^= out >> np.uint64(29)
    return out
