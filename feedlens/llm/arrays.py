"""NumPy helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_bytes(
    texts: pa.Array, max_bytes: int, max_rows: int = 1024
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into chunks of at most ``max_bytes`` and ``max_rows`` to bound memory usage.

    A text larger than ``max_bytes`` gets its own chunk.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        num_rows = int(min(max(rows_within_limit, 1), max_rows))
        yield slice(start, start + num_rows)
        start += num_rows


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str,
    max_bytes: int,
    max_rows: int = 1024,
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying ``chunk_by_bytes`` to ``text_col``."""
    for batch in batches:
        for row_slice in chunk_by_bytes(batch[text_col], max_bytes, max_rows):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values, axis=None)
    is_first = np.empty(len(sorted_values), bool)
    is_first[:1] = True
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values.compress(is_first)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False), lengths


def build_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths. Inverse of ``flatten_list_array``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def list_array_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, right-padded with zeros to ``width``."""
    values, lengths = flatten_list_array(list_array)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row. Inverse of ``list_array_to_matrix``."""
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
