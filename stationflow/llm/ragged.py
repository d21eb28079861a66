"""Ragged array helpers: variable-length rows stored as a flat array plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _buffer_offsets(rows: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(rows.buffers()[1], np.int32, len(rows) + 1, 4 * rows.offset)


def offsets(rows: pa.BinaryArray) -> np.ndarray:
    """Return each row's start offset in ``flat_bytes(rows)``, followed by the final end offset."""
    byte_offsets = _buffer_offsets(rows)
    return byte_offsets - byte_offsets[0]


def flat_bytes(rows: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all rows."""
    byte_offsets = _buffer_offsets(rows)
    return np.frombuffer(rows.buffers()[2] or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(row_offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(row_offsets) - 1), np.diff(row_offsets))


def to_binary_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    """Split the raw bytes of ``values`` into rows. ``row_offsets`` are in elements, not bytes."""
    byte_offsets = pa.array(
        np.asarray(row_offsets, np.int64) * values.itemsize, pa.int32()
    )
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, row_offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def concat_parts(parts: pa.BinaryArray, row_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate ``parts[row_offsets[i]:row_offsets[i + 1]]`` into each output row ``i``."""
    return to_binary_array(flat_bytes(parts), offsets(parts)[row_offsets])


def row_sums(values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(row_offsets) - 1, np.int64)
    is_nonempty = np.diff(row_offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, row_offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return (
        values[np.concatenate([[True], values[1:] != values[:-1]])]
        if len(values)
        else values
    )
