"""Helpers for ragged arrays stored as flat NumPy arrays, with conversions to and from Arrow."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, stop)` into one array."""
    lengths = np.maximum(stops - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_distinct_per_group(
    group_ids: np.ndarray, ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the distinct 32-bit IDs in each group."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | ids)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=num_groups)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into offsets and values, treating null lists as empty."""
    lengths = array.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), array.flatten().to_numpy()


def struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def strings(array: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()
