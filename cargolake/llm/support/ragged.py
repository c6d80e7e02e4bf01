"""Ragged array utilities: variable-length sequences stored as a flat array plus offsets."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run found by :func:`run_starts`."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def run_start_per_row(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each row."""
    starts = run_starts(*columns)
    return np.repeat(starts, np.diff(starts, append=len(columns[0])))


def iter_weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; a heavier item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return a list array's offsets into its flattened values, treating nulls as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets, such as each document's per-word lists."""
    return to_lists(lists.flatten(), list_offsets(lists)[offsets])


def interleave(mask: np.ndarray, left: pa.Array, right: pa.Array) -> pa.Array:
    """Take the next element from ``left`` where ``mask`` is true, and from ``right`` otherwise."""
    indices = np.where(mask, np.cumsum(mask), len(left) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([left, right]).take(indices)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``keys`` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(
            run_starts(*(combined[key].to_numpy() for key in keys)).max(initial=0)
        )
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None and pending.num_rows:
        yield pending
