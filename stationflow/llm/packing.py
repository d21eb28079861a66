"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, so all others keep their full context
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). Chunks are hashed into buckets
(the ``lane`` column). Spark sorts each bucket by descending length, and a task streams through it,
assigning each chunk to the open sequence with the least remaining capacity that still fits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    posexplode_outer,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from stationflow.llm import ragged
from stationflow.llm.batches import BATCH_BYTES, map_texts, prepare_workers
from stationflow.llm.byte_bpe import TOKEN_ID_DTYPE
from stationflow.llm.carried import pack_passthrough, unpack_passthrough
from stationflow.schemas import BIGINT, schema

CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1
# Each bucket leaves about one sequence half empty, so this size keeps padding overhead near 0.1%.
DOCS_PER_BUCKET = 2048


class Encoder(Protocol):
    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each UTF-8 text as little-endian uint32 token IDs."""


class OpenSequences:
    """Tracks the sequences in one bucket that have remaining capacity.

    Uses a max segment tree: leaf ``r`` stores ``r`` while some sequence has exactly that capacity
    left, and each internal node stores the maximum of its children. Descending left whenever that
    child has enough capacity finds the best fit in logarithmic time.
    """

    def __init__(self, window: int):
        self._window = window
        self._first_leaf = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = {}
        self._n_opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence and return ``(sequence index, offset)``."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if capacity := self._tightest(length):
            sequence_idx = self._with_room[capacity].pop()
            self._update(capacity)
        else:
            sequence_idx = self._n_opened
            capacity = self._window
            self._n_opened += 1
        if remaining := capacity - length:
            self._with_room.setdefault(remaining, []).append(sequence_idx)
            self._update(remaining)
        return sequence_idx, self._window - capacity

    def _tightest(self, length: int) -> int:
        tree, node = self._most_room, 1
        if tree[node] < length:
            return 0
        while node < self._first_leaf:
            node = 2 * node if tree[2 * node] >= length else 2 * node + 1
        return tree[node]

    def _update(self, room: int) -> None:
        tree = self._most_room
        node = self._first_leaf + room
        tree[node] = room if self._with_room[room] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _tokenize_and_chunk(
    texts: pa.BinaryArray, encoder: Encoder, window: int, end_id: int
) -> pa.StructArray:
    encoded = encoder.encode(texts)
    token_offsets = ragged.offsets(encoded) // TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(
        ragged.flat_bytes(encoded).view(TOKEN_ID_DTYPE), token_offsets[1:], end_id
    )
    doc_tokens = np.diff(token_offsets).astype(np.int64) + 1
    doc_chunk_offsets = ragged.lengths_to_offsets(-(-doc_tokens // window))
    doc_indices = ragged.offsets_to_row_indices(doc_chunk_offsets)
    starts_in_doc = (
        np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
    ) * window
    chunk_bounds = np.append(
        ragged.lengths_to_offsets(doc_tokens)[doc_indices] + starts_in_doc,
        len(token_ids),
    )
    chunks = ragged.to_list_array(
        ragged.to_binary_array(token_ids, chunk_bounds), doc_chunk_offsets
    )
    return pa.StructArray.from_arrays([doc_tokens, chunks], ["doc_tokens", "pieces"])


def chunk_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of at most ``window`` tokens.

    Returns one row per chunk with ``doc_id``, its ``start`` and ``length`` in tokens, the
    document's token count ``doc_tokens``, and the chunk's ``ids``. Other columns are dropped. A
    null or empty text yields one chunk containing only ``end_id``. Every input row is treated as a
    document, including duplicates and rows with a null ID.
    """
    chunk_batch = partial(
        _tokenize_and_chunk, encoder=encoder, window=window, end_id=end_id
    )
    chunked_col = map_texts(
        chunk_batch, "doc_tokens long, pieces array<binary>", "text", BATCH_BYTES
    )
    # The arrays are never empty, but a non-outer explode makes Spark add a non-empty filter, which
    # tokenizes every text twice.
    exploded_col = posexplode_outer("cut.pieces").alias("position", "ids")
    chunks_df = docs.select("doc_id", chunked_col.alias("cut")).select(
        "doc_id", "cut.doc_tokens", exploded_col
    )
    return chunks_df.select(
        "doc_id",
        (chunks_df.position.cast("long") * window).alias("start"),
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def choose_bucket_count(docs: DataFrame) -> int:
    """Return a bucket count that scales with the corpus to keep bucket size bounded."""
    return max(1, math.ceil(docs.count() / DOCS_PER_BUCKET))


def _pack_buckets(
    batches: Iterator[pa.RecordBatch], n_lanes: int, window: int
) -> Iterator[pa.RecordBatch]:
    current_bucket = open_sequences = None
    for batch in batches:
        sequence_ids, offsets = np.empty((2, len(batch)), np.int64)
        buckets = batch["lane"].to_pylist()
        lengths = batch["length"].to_pylist()
        for row_idx, (bucket, length) in enumerate(zip(buckets, lengths)):
            if bucket != current_bucket:
                current_bucket = bucket
                open_sequences = OpenSequences(window)
            sequence_idx, offsets[row_idx] = open_sequences.place(length)
            sequence_ids[row_idx] = sequence_idx * n_lanes + bucket
        column_names = [*batch.schema.names, "sequence_id", "offset"]
        yield pa.record_batch([*batch.columns, sequence_ids, offsets], column_names)


def pack_chunks(
    chunks_df: DataFrame, n_lanes: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to the output of ``chunk_documents``.

    All columns are shuffled once, so drop ``ids`` first if only the layout is needed. Chunks of
    equal length are ordered by ``doc_id`` and ``start``, and best-fit ties go to the most recently
    updated sequence. The layout is therefore deterministic across partitionings and task retries.
    """
    prepare_workers(chunks_df.sparkSession)
    bucket_col = pmod(xxhash64("doc_id", "start"), n_lanes).alias("lane")
    sorted_df = (
        pack_passthrough(chunks_df, bucket_col, "length", "doc_id", "start")
        .repartition("lane")
        .sortWithinPartitions("lane", desc("length"), "doc_id", "start")
        .drop("doc_id", "start")
    )
    packed_df = sorted_df.mapInArrow(
        partial(_pack_buckets, n_lanes=n_lanes, window=window),
        schema(sorted_df.schema, sequence_id=BIGINT, offset=BIGINT),
    )
    return unpack_passthrough(packed_df, "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``window`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        token_ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
        )
    )
