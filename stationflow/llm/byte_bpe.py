"""Byte-level BPE encoding and decoding, with merges vectorized in NumPy.

Each task pre-tokenizes a batch of texts and deduplicates the pieces. Pieces of similar length
become the rows of one padded matrix. In each step, every row merges its leftmost lowest-rank
pair and is compacted, and finished rows are removed. No shuffle is required.

Token ids are serialized as little-endian unsigned 32-bit integers, as in a training file.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from stationflow.llm import ragged
from stationflow.llm.batches import BATCH_BYTES, map_texts
from stationflow.llm.split_pattern import compatible_pattern

TOKEN_ID_DTYPE = np.dtype("<u4")

# Lookup table for the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)

# A matrix takes up to one merge step per column, so longer pieces fall back to a heap.
_MATRIX_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
# Sentinel for matrix padding and for the rank of a pair that cannot be merged.
_NO_TOKEN = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table from two token ids to the id of their concatenation."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        n_bits = (4 * len(merges) + 1).bit_length()
        self._shift = np.uint64(64 - n_bits)
        self._last_slot = (1 << n_bits) - 1
        self._keys = np.full(1 << n_bits, -1, np.int64)
        self._ranks = np.full(1 << n_bits, _NO_TOKEN, np.int32)
        keys = np.array([left << 32 | right for left, right in merges], np.int64)
        for key, slot, rank in zip(
            keys.tolist(), self._slots(keys).tolist(), merges.values()
        ):
            while self._keys[slot] >= 0:
                slot = (slot + 1) & self._last_slot
            self._keys[slot], self._ranks[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``_NO_TOKEN`` if it cannot be merged."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) & self._last_slot
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._ranks[slots].reshape(left.shape)


class ByteBpe:
    """A BPE tokenizer whose token ids are also merge ranks. Requires a token for every byte."""

    def __init__(self, tokens: Sequence[bytes]):
        self._ids = ids = {token: rank for rank, token in enumerate(tokens)}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ids]:
            raise ValueError(f"the vocabulary has no token for the bytes {missing}")
        self._pattern = compatible_pattern()
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = PairTable(
            {
                (ids[token[:split]], ids[token[split:]]): rank
                for token, rank in ids.items()
                for split in range(1, len(token))
                if token[:split] in ids and token[split:] in ids
            }
        )

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBpe:
        """Load a file with one Base64 token and rank per line. Executors need no access to it."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"the ranks in {path} do not count from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))])

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        segments, text_offsets = _split_segments(texts)
        segments = segments.dictionary_encode()
        pieces, segment_offsets = _pretokenize(segments.dictionary, self._pattern)
        pieces = pieces.dictionary_encode()
        encoded_pieces = self._encode_pieces(pieces.dictionary)
        encoded_segments = ragged.concat_parts(
            encoded_pieces.take(pieces.indices), segment_offsets
        )
        return ragged.concat_parts(
            encoded_segments.take(segments.indices), text_offsets
        )

    def count_tokens(self, texts: pa.BinaryArray) -> pa.Int64Array:
        n_bytes = np.diff(ragged.offsets(self.encode(texts)))
        return pa.array(n_bytes // TOKEN_ID_DTYPE.itemsize, pa.int64())

    def decode(self, ids: pa.BinaryArray) -> pa.BinaryArray:
        tokens = self._tokens.take(ragged.flat_bytes(ids).view(TOKEN_ID_DTYPE))
        return ragged.concat_parts(
            tokens, ragged.offsets(ids) // TOKEN_ID_DTYPE.itemsize
        )

    def round_trip(self, texts: pa.BinaryArray) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode pieces using one buffer slot per byte. A piece's ids fill its leading slots."""
        offsets = ragged.offsets(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        byte_ids = self._byte_ids[ragged.flat_bytes(pieces)]
        out = np.full(len(byte_ids), _NO_TOKEN, np.int32)

        exact_match_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        out[starts] = exact_match_ids
        lengths[exact_match_ids != _NO_TOKEN] = 0
        for prev_width, width in pairwise(_MATRIX_WIDTHS):
            rows = np.flatnonzero((prev_width < lengths) & (lengths <= width))
            columns = np.arange(width + 1)
            matrix = byte_ids.take(starts[rows, None] + columns, mode="clip")
            matrix[columns >= lengths[rows, None]] = _NO_TOKEN
            self._merge_rows(matrix, starts[rows], out)
        for row in np.flatnonzero(lengths > _MATRIX_WIDTHS[-1]):
            ids = self._merge_long_piece(pieces[row].as_py())
            out[starts[row] : starts[row] + len(ids)] = ids

        is_token = out != _NO_TOKEN
        return ragged.to_binary_array(
            out[is_token].astype(TOKEN_ID_DTYPE),
            ragged.lengths_to_offsets(is_token)[offsets],
        )

    def _merge_rows(self, ids: np.ndarray, starts: np.ndarray, out: np.ndarray) -> None:
        """Merge each row of ``ids`` into ``out`` at ``starts``. The last column must be padding."""
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            position = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), position]
            if (done := merged == _NO_TOKEN).any():
                finished = ids[done]
                row, column = np.nonzero(finished != _NO_TOKEN)
                out[starts[done][row] + column] = finished[row, column]
                if done.all():
                    return
                ids, ranks, starts, position, merged = (
                    values[~done] for values in (ids, ranks, starts, position, merged)
                )

            row = np.arange(len(ids))
            prefix_mask = np.arange(ranks.shape[1]) < position[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[row, position] = merged
            for pair in (np.maximum(position - 1, 0), position):
                ranks[row, pair] = self._pairs.ranks(ids[row, pair], ids[row, pair + 1])

    def _merge_long_piece(self, piece: bytes) -> list[int]:
        """Merge an ``n``-byte piece in ``O(n log n)`` with a heap, in ``_merge_rows`` order."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(piece):
                if (rank := self._ids.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ids[piece[start:end]] for start, end in enumerate(ends) if end]


def _split_segments(texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split before each word's leading space; return the segments and each text's offset in them.

    The split pattern always starts a match there, so it only needs to run on distinct segments.
    """
    data = ragged.flat_bytes(texts)
    offsets = ragged.offsets(texts)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    # A trailing space must not count as the leading space of the next text's first word.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _pretokenize(
    segments: pa.BinaryArray, pattern: str
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pieces matched by the split pattern and each segment's offset in them."""
    decoded = (
        segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
    )
    matches = chain.from_iterable(map(regex.compile(pattern).findall, decoded))
    boundaries = ragged.lengths_to_offsets(
        [len(match.encode(errors="surrogateescape")) for match in matches]
    )
    pieces = ragged.to_binary_array(ragged.flat_bytes(segments), boundaries)
    return pieces, np.searchsorted(boundaries, ragged.offsets(segments))


def with_token_ids(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``ids``, the token ids of ``text`` as little-endian unsigned 32-bit integers.

    Null or empty text yields no tokens. Pairs of equal rank merge left to right. Special tokens
    are treated as ordinary text. Each row is encoded independently, including duplicates.
    """
    return docs.withColumn(
        "ids", map_texts(tokenizer.encode, "binary", "text", BATCH_BYTES)
    )


def with_decoded(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``ids`` (empty for null). Raises on an unknown id."""
    return encoded.withColumn("decoded", map_texts(tokenizer.decode, "binary", "ids"))


def with_round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded``, using only one Python worker per task."""
    result = map_texts(
        tokenizer.round_trip, "ids binary, decoded binary", "text", BATCH_BYTES
    )
    return docs.withColumns({name: result[name] for name in ("ids", "decoded")})


def token_count(tokenizer: ByteBpe, text: Column | str = "text") -> Column:
    """Return the exact token count, or 0 for null. The ids never leave the Python worker."""
    return map_texts(tokenizer.count_tokens, "long", text, BATCH_BYTES)
