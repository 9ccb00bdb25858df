"""Helpers for ragged arrays within a task, stored as a flat NumPy array of values plus the length of each list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    dtype = np.result_type(values.dtype, np.int64)
    totals = np.zeros((len(lengths), *values.shape[1:]), dtype)
    non_empty = lengths > 0
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(
            values, start_offsets(lengths)[non_empty], axis=0, dtype=dtype
        )
    return totals


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the slices of ``values`` defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - start_offsets(lengths), lengths)
    indices += np.arange(len(indices))
    return values[indices]


def expand_codes(
    codes: np.ndarray,
    lengths: np.ndarray,
    entries: np.ndarray,
    entry_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each code with the list at that index in ``entries``, and return the new values and lengths."""
    sizes = entry_lengths[codes]
    return gather_ranges(
        entries, start_offsets(entry_lengths)[codes], sizes
    ), segment_sums(sizes, lengths)


def distinct(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list. ``codes`` must be non-negative 32-bit integers."""
    pairs = np.sort(segment_ids(lengths) << 32 | codes)
    pairs = pairs[run_start_mask(pairs)]
    return pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(lengths))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of consecutive equal values."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items. A chunk may exceed ``target_size`` by less than the size of its last item."""
    return iter_run_slices(start_offsets(sizes) // target_size)


def to_arrow(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values and list lengths to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(start_offsets(lengths), len(values)), pa.int32()), values
    )


def from_arrow(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list array to flat values and list lengths. The array must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(np.int64)
