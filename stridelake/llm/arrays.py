"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_ROW_BYTES = 256


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Batches:
    """Yield all rows in order, in batches of at most `max_bytes` of `column` plus one row, to bound task memory."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        for start, end in pairwise(
            [*run_starts(np.cumsum(row_sizes) // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, for the segments delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data_buffer]
    )
