"""Conversions between Arrow list columns and flat NumPy arrays for Python-side processing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_MIX_1, _MIX_2 = np.uint64([0xBF58476D1CE4E5B9, 0x94D049BB133111EB])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ values >> 30
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_within(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical key combinations."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def runs_to_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Build a boolean mask from ``[start, stop)`` runs, which must be sorted and disjoint."""
    boundaries = np.concatenate(
        ([0], np.column_stack((starts, stops)).ravel(), [length])
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def flatten(lists: pa.Array, sizes: np.ndarray, missing: int) -> np.ndarray:
    """Flatten lists truncated or padded to ``sizes``, using ``missing`` for nulls and padding."""
    values = pc.fill_null(lists.flatten(), missing).to_numpy()
    actual_sizes = lengths(lists)
    if np.array_equal(actual_sizes, sizes):
        return values
    copy_sizes = np.minimum(actual_sizes, sizes)
    source_mask, target_mask = (
        runs_to_mask(bounds[:-1], bounds[:-1] + copy_sizes, bounds[-1])
        for bounds in (offsets(actual_sizes), offsets(sizes))
    )
    resized = np.full(len(target_mask), missing, values.dtype)
    resized[target_mask] = values[source_mask]
    return resized


def to_lists(
    values: np.ndarray, sizes: np.ndarray, present: np.ndarray | None = None
) -> pa.Array:
    """Split a flat array into lists of the given sizes, with null where ``present`` is false."""
    validity = (
        None
        if present is None
        else pa.py_buffer(np.packbits(present, bitorder="little"))
    )
    buffers = [validity, pa.py_buffer(np.ascontiguousarray(values))]
    elements = pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), buffers
    )
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), elements)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices whose row sizes sum to roughly ``target_size``."""
    starts = group_starts(offsets(sizes)[:-1] // target_size)
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks whose item sizes sum to roughly ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_records(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts without converting a whole batch to Python objects at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()
