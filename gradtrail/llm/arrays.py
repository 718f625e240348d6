"""NumPy helpers shared by the operators: hashing, run-length encoding and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of elements."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
        + np.asarray(second).astype(np.uint64, copy=False)
    )


def hash_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` 64-bit symbols. The result is indexed by window start."""
    num_windows = max(len(symbols) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[offset : offset + num_windows]
    return mix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a flattened ragged array with the given row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    starts, counts = find_runs(values)
    return values[starts], counts


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row of the flattened ragged array ``values`` with ``ufunc``. Empty rows get ``fill_value``."""
    result = np.full((len(sizes), *values.shape[1:]), fill_value, values.dtype)
    non_empty_rows = np.flatnonzero(sizes)
    result[non_empty_rows] = ufunc.reduceat(
        values, sizes_to_offsets(sizes)[non_empty_rows]
    )
    return result


def argmax_per_row(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the index into ``values`` of the first maximum of each non-empty row."""
    row_indices = sizes_to_row_indices(sizes)
    max_positions = np.flatnonzero(
        values == reduce_rows(np.maximum, values, sizes)[row_indices]
    )
    return max_positions[find_runs(row_indices[max_positions])[0]]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and row sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
