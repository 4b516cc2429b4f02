"""NumPy and Arrow helpers for hashing and for ragged arrays stored as flat values with row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert row lengths to start offsets in a flat array, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    offsets[1:] = np.cumsum(counts, dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element where any key differs from the previous one."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal keys into a row."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of equal keys as ``(key, slice)`` pairs."""
    offsets = run_offsets(keys)
    return zip(
        keys[offsets[:-1]].tolist(),
        map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in ascending value order, and each element's zero-based dense rank."""
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if it is missing."""
    result = np.zeros((len(query_keys), *values.shape[1:]), values.dtype)
    if len(keys):
        positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        is_match = keys[positions] == query_keys
        result[is_match] = values[positions[is_match]]
    return result


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
