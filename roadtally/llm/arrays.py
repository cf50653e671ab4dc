"""NumPy helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices of ``values`` in ``sorted_array``, skipping values that are not found."""
    indices = np.searchsorted(sorted_array, values)
    in_bounds = indices < len(sorted_array)
    return indices[in_bounds][sorted_array[indices[in_bounds]] == values[in_bounds]]


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but use a hash table instead of sorting both arrays."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over the runs of equal values in a sorted array as ``(value, slice)`` pairs."""
    starts = np.flatnonzero(run_starts(sorted_values)).tolist()
    return zip(
        sorted_values[starts].tolist(),
        map(slice, starts, [*starts[1:], len(sorted_values)]),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers so that the high output bits depend on every input bit."""
    # Fibonacci hashing multiplier: the odd number nearest to 2**64 divided by the golden ratio.
    return (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
