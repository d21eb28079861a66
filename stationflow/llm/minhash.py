"""MinHash signatures for sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_items(items: Collection[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection where every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, n_minima: int
) -> np.ndarray:
    """Compute a MinHash signature for each set ``hashes[offsets[i]:offsets[i + 1]]``.

    Each signature uses ``n_minima`` permutations. Two sets match in a column with probability equal
    to their Jaccard similarity. The minima are rehashed, so any small subset of their bits is
    uniformly distributed. All empty sets get the same signature.
    """
    multipliers = splitmix64(np.arange(n_minima)).astype(np.uint32) | np.uint32(1)
    odd_hashes = hashes.astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(odd_hashes)
    minima = np.zeros((n_minima, len(offsets) - 1), np.uint32)
    for permutation, multiplier in enumerate(multipliers):
        np.multiply(odd_hashes, multiplier, out=permuted)
        minima[permutation, non_empty] = np.minimum.reduceat(permuted, starts)
    return splitmix64(np.ascontiguousarray(minima.T))
