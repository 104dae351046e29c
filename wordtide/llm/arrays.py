"""Utilities for ragged NumPy arrays and for processing Spark data in bounded-size chunks.

A ragged array is a flat array and ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

CHUNK_SIZE = 1 << 20


def apply_in_chunks(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column,
    size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in chunks of about ``size`` bytes of the first input.

    The UDF is marked nondeterministic only to stop a downstream filter from evaluating it twice.
    """

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_chunk_slices(columns[0], size):
                yield func(*(column[row_slice] for column in columns))

    input_struct = struct(*(value.alias(f"input{i}") for i, value in enumerate(inputs)))
    return arrow_udf(compute_chunks, return_type).asNondeterministic()(input_struct)


def iter_chunk_slices(items: pa.Array, size: int) -> Iterator[slice]:
    """Yield row slices of a string or list array, each with at most ``size`` bytes or elements.

    A row larger than ``size`` gets its own slice.
    """
    offsets = _raw_offsets(items)
    start = 0
    while start < len(items):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``batch_size`` rows, never splitting a key group."""
    remainder = None
    for batch in batches:
        pending = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = run_starts(pending[key].to_numpy())
        offset = 0
        while (index := np.searchsorted(group_starts, offset + batch_size)) < len(
            group_starts
        ):
            yield pending.slice(offset, group_starts[index] - offset)
            offset = group_starts[index]
        remainder = pending.slice(offset)
    if remainder:
        yield remainder


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings without nulls as a ragged array of bytes."""
    offsets = _raw_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a ragged array of bytes as an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """View a ragged array as an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the index of the parent item for each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each item of a ragged array of integers; an empty item sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial rolling hash: a position-independent 64-bit hash of any array slice in O(1)."""

    _BASE = 0xD1342543DE82EF95

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, self._BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self._powers[:-1], out=self._sums[1:])
        self._shift_back = pow(self._BASE, -len(values), 1 << 64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[-1 - starts]
        return mix64(aligned * self._shift_back)


def _raw_offsets(items: pa.Array) -> np.ndarray:
    is_large_type = items.type in (pa.large_string(), pa.large_binary())
    count = items.offset + len(items) + 1
    offsets = np.frombuffer(
        items.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return offsets[items.offset :].astype(np.int64)
