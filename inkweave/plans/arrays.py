"""NumPy helpers for grouping and matching Arrow columns within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Encode `column` as `(indices, dictionary)`, with a dictionary of sorted distinct values."""
    dictionary = pc.unique(column).sort()
    return positions(column, dictionary), dictionary


def positions(
    column: pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return each value's index in `value_set`, or -1 if it is not found."""
    return pc.index_in(column, value_set).fill_null(-1).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given `sizes`."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, sizes.cumsum()], pa.int32()), values
    )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


def grouped_suffix_sums(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Compute inclusive suffix sums within consecutive groups of the given `group_sizes`."""
    prefix_sums = np.r_[0, values.cumsum(dtype=np.longdouble)]
    return (
        np.repeat(prefix_sums[group_sizes.cumsum()], group_sizes) - prefix_sums[:-1]
    ).astype(np.float64)
