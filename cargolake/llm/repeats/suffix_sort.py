"""Blockwise suffix sorting with a difference-cover sample.

Implements Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
Splitters partition the suffixes into buckets, and only one bucket is sorted in memory at a time.
Suffixes are compared directly on their first ``PERIOD`` bytes. Any two positions reach sampled
positions at a common offset below ``PERIOD``, so two precomputed ranks break any remaining tie.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cargolake.llm.support import ragged

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

SUFFIXES_PER_BUCKET = 1 << 15
_SAMPLES_PER_SPLITTER = 16


def _compute_cover_offsets() -> np.ndarray:
    """Return the smallest offset that shifts each pair of remainders into the cover."""
    remainders = np.arange(PERIOD)
    in_cover = np.isin((remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None] & in_cover).argmax(axis=2)


_COVER_OFFSETS = _compute_cover_offsets()


class SuffixSorter:
    """Sorts selected suffixes of a text given as a byte array."""

    def __init__(self, text: np.ndarray):
        num_periods = len(text) // PERIOD + 2
        padded = np.zeros((num_periods + 1) * PERIOD, np.uint8)
        padded[: len(text)] = text
        self._prefixes = np.ndarray(
            num_periods * PERIOD, f"S{PERIOD}", padded, strides=(1,)
        )
        self._ranks = self._rank_sample(num_periods).reshape(
            num_periods, len(DIFFERENCE_COVER)
        )
        self._column = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of these distinct positions in chunks of about ``bucket_size``."""
        sample_size = min(
            len(suffixes) // bucket_size * _SAMPLES_PER_SPLITTER, len(suffixes)
        )
        sample = self._sort(
            np.random.default_rng(0).choice(suffixes, sample_size, replace=False)
        )
        splitters = sample[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER]
        bucket_ids = np.empty(len(suffixes), np.min_scalar_type(len(splitters)))
        for start in range(0, len(suffixes), bucket_size):
            batch = slice(start, start + bucket_size)
            bucket_ids[batch] = self._splitters_below(suffixes[batch], splitters)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort(suffixes[bucket_ids == bucket_id])

    def _rank_sample(self, num_periods: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, relying on the sample being periodic."""
        tied, run_starts = self._order_by_prefix(
            (np.arange(num_periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )
        sample_size = len(tied)
        step = len(DIFFERENCE_COVER)
        ranks = np.empty(sample_size, np.int64)
        ranks[tied] = run_starts
        while len(tied := tied[_flag_ties(run_starts)]):
            next_ranks = ranks.take(tied + step, mode="clip")
            # When the step passes the end of both suffixes, the shorter one sorts first.
            key = ranks[tied] * 2 * sample_size + np.where(
                tied + step < sample_size, next_ranks, -1 - tied
            )
            order = np.argsort(key)
            tied = tied[order]
            run_starts = ragged.run_start_per_row(key[order])
            ranks[tied] += run_starts - ragged.run_start_per_row(ranks[tied])
            step *= 2
        return ranks

    def _order_by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes)
        return order, ragged.run_start_per_row(prefixes[order])

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes match, returning -1, 0 or 1."""
        offsets = _COVER_OFFSETS[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + offsets) - self._rank_at(right + offsets))

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[positions // PERIOD, self._column[positions % PERIOD]]

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break ties by rank with a vectorized quicksort."""
        order, tie_groups = self._order_by_prefix(suffixes)
        suffixes, indices = suffixes[order], np.arange(len(suffixes))
        while (is_tied := _flag_ties(tie_groups)).any():
            indices = indices[is_tied]
            sizes = ragged.run_lengths(tie_groups[is_tied])
            tied = suffixes[indices]
            pivots = np.repeat(
                tied[ragged.lengths_to_offsets(sizes)[:-1] + sizes // 2], sizes
            )
            partition_keys = ragged.parent_indices(sizes) * 3 + self._compare_tied(
                tied, pivots
            )
            order = np.argsort(partition_keys)
            suffixes[indices], tie_groups = tied[order], partition_keys[order]
        return suffixes

    def _splitters_below(
        self, suffixes: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        bounds = self._prefixes[splitters]
        prefixes = self._prefixes[suffixes]
        low = np.searchsorted(bounds, prefixes)
        high = np.searchsorted(bounds, prefixes, "right")
        while len(tied := np.flatnonzero(low < high)):
            mid = (low[tied] + high[tied]) // 2
            is_greater = self._compare_tied(suffixes[tied], splitters[mid]) > 0
            low[tied[is_greater]], high[tied[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low


def flag_repeated_suffixes(
    text: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag each suffix that shares its first ``length`` bytes with another in ``suffixes``.

    Matches are adjacent in the suffix array. Every suffix must have at least ``length`` bytes.
    """
    windows = sliding_window_view(text, length)
    is_repeated = np.zeros(len(text), bool)
    prev_suffix = suffixes[:0]
    for bucket in SuffixSorter(text).buckets(suffixes):
        sorted_suffixes = np.concatenate([prev_suffix, bucket])
        for batch in ragged.iter_weighted_slices(
            np.full(len(sorted_suffixes), length), 1 << 22
        ):
            positions = sorted_suffixes[batch.start : batch.stop + 1]
            prefixes = windows[positions]
            matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))
            is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
        prev_suffix = sorted_suffixes[-1:]
    return is_repeated[suffixes]


def _flag_ties(sorted_keys: np.ndarray) -> np.ndarray:
    sizes = ragged.run_lengths(sorted_keys)
    return np.repeat(sizes > 1, sizes)
