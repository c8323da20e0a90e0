"""Sets of word shingles, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; different keys stay different."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def shingle_hashes(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of the ``n`` words from each word on, with A to Z in lower case.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    # Splitting bytes parts words at exactly the six white-space characters of ASCII.
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    rolled = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        rolled = rolled * _BASE + hashes[i : len(hashes) - n + 1 + i]
    return mixed(rolled)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(text))


def similarity_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 times the common elements of two sets reach ``percent`` times all elements."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
