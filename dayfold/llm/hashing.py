"""Word and n-gram hash functions for use on executors. Results are deterministic across machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function to decorrelate 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_constants(count: int) -> np.ndarray:
    """Return ``count`` deterministic, pseudorandom odd 64-bit integers."""
    return splitmix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. Return an empty array if there are fewer words."""
    if not 0 < width <= len(hashes):
        return hashes[:0]
    return np.convolve(hashes, odd_constants(width), "valid")
