"""Compute anchors (minimizers) that route suffixes with a common prefix to the same partition.

A suffix's anchor is the minimum hash of the byte n-grams in its first ``length`` bytes. Suffixes
that share this prefix have the same anchor value at different positions. Adjacent suffixes usually
share the same anchor occurrence, so they form a run that is shuffled as a single substring.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from cargolake.llm.support.ragged import run_starts

# Hash text in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15


class SuffixRuns(NamedTuple):
    """Runs of suffixes: each run's segment index, range of offsets within it, and anchor."""

    segment: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Iterator[SuffixRuns]:
    """Group suffixes with at least ``length`` bytes left in their segment into runs by anchor.

    No two suffixes in a run share their first ``length`` bytes. Hash collisions cannot cause false
    negatives: they only co-locate unrelated runs.
    """
    positions = np.arange(_CHUNK_SIZE + length, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _gram_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], gram
        )
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], length - gram + 1
        )
        chunk_stop = chunk_start + len(minimizers)
        segment_starts = offsets[
            slice(*np.searchsorted(offsets, [chunk_start, chunk_stop]))
        ]
        starts = np.union1d(run_starts(minimizers) + chunk_start, segment_starts)
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], chunk_stop), offsets[segment_indices + 1] - length + 1
        )
        anchors = hashes[minimizers[starts - chunk_start] & position_mask].view(
            np.int64
        )
        columns = (
            segment_indices,
            starts - offsets[segment_indices],
            stops - offsets[segment_indices],
            anchors,
        )
        yield SuffixRuns(*(column[stops > starts] for column in columns))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Compute a polynomial rolling hash of each ``gram``-byte window using prefix sums modulo 2**64."""
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[gram:] - prefix_sums[:-gram]) * inverse_powers[
        : len(data) - gram + 1
    ]


@lru_cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash base raised to 1, 2, 3, ... and to 0, -1, -2, ..., modulo 2**64."""
    powers = np.cumprod(np.full(count, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ) * np.uint64(_HASH_BASE)
    return powers, inverse_powers


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values
