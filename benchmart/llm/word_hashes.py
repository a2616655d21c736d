"""64-bit hashes of words and word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

from .batches import shared_table

CACHE_WORDS = 500_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


class Hashes(dict):
    """The hash of each word seen, for as many words as the table may hold."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(shared_table("word hashes", Hashes).__getitem__, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence followed by one more element."""
    value = (left ^ (left >> np.uint64(31))) * MIX[0] + right
    return (value ^ (value >> np.uint64(29))) * MIX[1]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words; fewer words make one shingle, none makes none."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    value = words[:count]
    for n in range(1, min(size, len(words))):
        value = combine(value, words[n:n + count])
    return np.unique(value)
