"""NumPy helpers for the work inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix. Short lists are padded with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width))
    is_given = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[is_given] = lists.flatten().to_numpy()
    return matrix


def to_lists(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Arrays of any lengths as one column of lists."""
    offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype)
    return pa.ListArray.from_arrays(offsets, values)
