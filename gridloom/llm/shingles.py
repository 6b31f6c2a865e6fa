"""Word shingling and MinHash signatures."""

from __future__ import annotations

import numpy as np
import xxhash

# Fibonacci hashing constants: the odd integers nearest 2 ** 64 and 2 ** 32 over the golden ratio, which mix bits well.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B9)

_SHINGLES_PER_BATCH = 512


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than ``width``
    words yields one shingle, and a text with no words yields none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - width + 1, 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = (
            shingles * _HASH_MULTIPLIER_64 + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        0, 1 << 32, count, dtype=np.uint32
    ) | np.uint32(1)


def minhash(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a non-empty shingle set, hashing each permutation's minimum to one byte."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    minima = hashes[0] * multipliers
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        np.minimum(
            minima,
            (hashes[offset : offset + _SHINGLES_PER_BATCH] * multipliers).min(axis=0),
            out=minima,
        )
    return (minima * _HASH_MULTIPLIER_32 >> np.uint32(24)).astype(np.uint8).tobytes()
