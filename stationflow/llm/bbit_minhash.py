"""b-bit MinHash of word shingles (Li and König, WWW 2010), with exact match verification."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftrightunsigned
from xxhash import xxh3_128_digest

from stationflow.llm import ragged
from stationflow.llm.minhash import hash_items, minhash_signatures, splitmix64
from stationflow.llm.words import TokenizedTexts

SKETCH_SCHEMA = (
    "n_shingles long, set_key binary, bands array<long>, signature array<long>"
)

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_MATMUL_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class BbitMinHash:
    """Near-duplicate detection with b-bit MinHash signatures and LSH bands.

    Texts are linked if their ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. With the defaults, a pair at the threshold has a one-in-a-million
    chance of sharing no band, and about the same chance of an estimate below ``least_estimate``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 51
    band_minima: int = 5
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("a minimum is kept as 1, 2, 4 or 8 bits")

    @property
    def signature_longs(self) -> int:
        return math.ceil(self.n_bands * self.band_minima * self.bits / 64)

    @property
    def n_minima(self) -> int:
        return self.signature_longs * 64 // self.bits

    @property
    def least_estimate(self) -> float:
        """The threshold minus five standard errors. Pairs estimated below it are not verified."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return threshold - 5 * std_error

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        low_bit_mask = int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))

        def count_mismatches(position: int) -> Column:
            diff_bits = left[position].bitwiseXOR(right[position])
            shifted = [shiftrightunsigned(diff_bits, bit) for bit in range(self.bits)]
            any_diff = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(any_diff.bitwiseAND(low_bit_mask))

        n_mismatches = reduce(
            operator.add, map(count_mismatches, range(self.signature_longs))
        )
        return 1 - n_mismatches / (self.n_minima * (1 - 2.0**-self.bits))

    def shingle_hashes(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the distinct 64-bit hashes of each text's shingles, in ascending order."""
        words = TokenizedTexts.of(pc.ascii_lower(texts.view(pa.string())))
        word_hashes = hash_items(words.vocabulary.to_numpy(zero_copy_only=False))[
            words.codes
        ]
        n_remaining = words.offsets[words.rows + 1] - np.arange(len(word_hashes))
        rolling_hashes = word_hashes.copy()
        for step in range(1, self.shingle_words):
            rolling_hashes *= _SHINGLE_BASE
            rolling_hashes[:-step] += word_hashes[step:] * (n_remaining[:-step] > step)
        mixed_hashes = splitmix64(rolling_hashes).view(np.int64)
        sets = [
            ragged.distinct(
                text_hashes[: max(1, len(text_hashes) - self.shingle_words + 1)]
            )
            for text_hashes in np.split(mixed_hashes, words.offsets[1:-1])
        ]
        return ragged.to_list_array(
            np.concatenate(sets), ragged.lengths_to_offsets(list(map(len, sets)))
        )

    def sketch(self, texts: pa.BinaryArray) -> pa.StructArray:
        """Build ``SKETCH_SCHEMA`` structs. ``set_key`` is a 128-bit digest of the shingle set."""
        sets = self.shingle_hashes(texts)
        hashes = sets.values.to_numpy()
        offsets = sets.offsets.to_numpy().astype(np.int64)
        set_keys = [
            xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        minhashes = minhash_signatures(hashes, offsets, self.n_minima)

        bands = np.arange(self.n_bands, dtype=np.uint64)
        for start in range(0, self.n_bands * self.band_minima, self.n_bands):
            bands = splitmix64(bands ^ minhashes[:, start : start + self.n_bands])

        low_bits = minhashes.reshape(len(texts), self.signature_longs, -1) & (
            2**self.bits - 1
        )
        packed = np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, np.uint64), axis=2
        )
        lists = [
            ragged.matrix_to_list_array(matrix.view(np.int64))
            for matrix in (bands, packed)
        ]
        names = ["n_shingles", "set_key", "bands", "signature"]
        return pa.StructArray.from_arrays([np.diff(offsets), set_keys, *lists], names)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the word shingles. A non-empty text below the shingle size forms one shingle."""
        words = text.lower().split()
        return set(
            zip(*(words[step:] for step in range(min(self.shingle_words, len(words)))))
        )

    def are_linked(
        self, left: pa.BinaryArray, right: pa.BinaryArray
    ) -> pa.BooleanArray:
        """Check each text pair against the threshold, using exact shingles rather than hashes."""
        shingles = lru_cache(maxsize=4)(self.shingles)
        pairs = (
            (shingles(a.as_py()), shingles(b.as_py())) for a, b in zip(left, right)
        )
        return pa.array(
            [self._reaches(len(a & b), len(a) + len(b)) for a, b in pairs], pa.bool_()
        )

    def merging_links(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges for components connected by matching left and right texts.

        ``tile`` must have ``text``, ``component`` and ``is_left`` columns.
        """
        texts = tile["text"].combine_chunks().cast(pa.binary())
        components = tile["component"].to_numpy()
        is_left = tile["is_left"].to_numpy()
        left_rows = np.flatnonzero(is_left)
        right_rows = np.flatnonzero(~is_left)
        sets = self.shingle_hashes(texts)
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        n_common = _intersection_sizes(sets, components, left_rows, right_rows)

        labels, edges = components.copy(), []
        for row, column in np.argwhere(
            self._reaches(n_common, sizes[left_rows, None] + sizes[right_rows])
        ):
            pair = left_rows[row], right_rows[column]
            src, dst = labels[list(pair)]
            if (
                src != dst
                and self.are_linked(*(texts[i : i + 1] for i in pair))[0].as_py()
            ):
                labels[labels == src] = dst
                edges.append((src, dst))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "partner"]
        )

    def _reaches(self, n_common, n_total):
        """Check the Jaccard threshold, given the intersection size and the sum of the set sizes."""
        return (100 * n_common >= self.min_percent * (n_total - n_common)) & (
            n_common > 0
        )


def _intersection_sizes(
    sets: pa.ListArray,
    components: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set in another component.

    Multiplies indicator matrices that have one column per hash found in multiple components.
    """
    order = np.argsort(sets.values.to_numpy())
    hashes = sets.values.to_numpy()[order]
    rows = ragged.offsets_to_row_indices(sets.offsets.to_numpy())[order]
    _, starts, counts = np.unique(hashes, return_index=True, return_counts=True)
    labels = components[rows]
    is_shared = np.minimum.reduceat(labels, starts) < np.maximum.reduceat(
        labels, starts
    )
    rows = rows[np.repeat(is_shared, counts)]
    offsets = ragged.lengths_to_offsets(counts[is_shared])

    n_common = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for start in range(0, len(offsets) - 1, _MATMUL_CHUNK_SIZE):
        chunk = offsets[start : start + _MATMUL_CHUNK_SIZE + 1]
        indicators = np.zeros((len(sets), len(chunk) - 1), np.float32)
        indicators[rows[chunk[0] : chunk[-1]], ragged.offsets_to_row_indices(chunk)] = 1
        n_common += (indicators[left_rows] @ indicators[right_rows].T).astype(np.int64)
    return n_common
