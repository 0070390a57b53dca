"""Variable-length lists stored as flat NumPy arrays, with conversions to and from Arrow.

List ``i`` of such a column is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_lists(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column changes value, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def count_within_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts, and the new offsets."""
    values = sort_lists(values, offsets)
    starts = run_starts(values, list_parent_indices(offsets))
    return (
        values[starts],
        np.diff(starts, append=len(values)),
        np.searchsorted(starts, offsets),
    )


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each list sorted in ascending order."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    column = combine_chunks(column)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Encode lists of non-negative integers as varints (7 data bits and a continuation bit per byte)."""
    extra_bytes = np.zeros(len(values), np.int64)
    multibyte_indices = np.flatnonzero(values > 127)
    extra_bytes[multibyte_indices] = (np.frexp(values[multibyte_indices])[1] - 1) // 7
    byte_offsets = lengths_to_offsets(extra_bytes + 1)
    shifted = np.repeat(values, extra_bytes + 1) >> 7 * concat_ranges(
        np.zeros_like(extra_bytes), extra_bytes + 1
    )
    return to_list_array(
        (shifted & 127 | (shifted > 127) << 7).astype(np.int8), byte_offsets[offsets]
    )


def decode_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat array of integers."""
    encoded_bytes = from_list_array(column)[0]
    offsets = np.append(0, np.flatnonzero(encoded_bytes >= 0) + 1)
    shifts = 7 * concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
    return sum_lists((encoded_bytes & 127) << shifts, offsets)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
