"""Bucketed inner product search of one vector shard for one query block.

Implements Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a
matrix product" (2015). Vectors are bucketed by norm. For a query q with score threshold t, a bucket
with maximum norm l has the local threshold t / (|q| l), the minimum cosine similarity a match in
that bucket must have. The local threshold selects the pruning strategy:

* above 1, skip the bucket;
* close to 1, prune by direction, using the query's largest-magnitude coordinates;
* otherwise, prune by norm.

Inner products are then computed exactly for the remaining candidates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cargolake.llm.support import ragged

NO_THRESHOLD = np.iinfo(np.int64).min

# Relax every bound by this factor, which far exceeds any floating-point rounding error.
TOLERANCE_FACTOR = 1 + 1e-9

_BUCKET_SIZES = (32, 512)
_MIN_BUCKET_NORM_RATIO = 0.9
_COORDINATE_PRUNING_THRESHOLD = 0.95
_FOCUS_COORDINATES = 8


class Vectors(NamedTuple):
    """A batch of vectors: ids, integer components (one row per vector) and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        """Return the vectors selected by ``rows``."""
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length; zero vectors stay zero."""
        return self.values / np.maximum(self.norms, 1)[:, None]


class Matches(NamedTuple):
    """Search results: query indices, matched vector ids and their inner products."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def search_shard(
    queries: Vectors, thresholds: np.ndarray, shard: Vectors, k: int
) -> Matches:
    """Return each query's top ``k`` matches that meet its score threshold, excluding its own id."""
    thresholds = thresholds.copy()
    top_matches = Matches(*np.empty((3, 0), np.int64))
    for bucket in _iter_norm_buckets(shard):
        upper_bounds = queries.norms * bucket.norms[0] * TOLERANCE_FACTOR
        min_cosine = thresholds / np.maximum(upper_bounds, 1)
        use_coords = (upper_bounds >= thresholds) & (
            min_cosine >= _COORDINATE_PRUNING_THRESHOLD
        )
        use_norms = (upper_bounds >= thresholds) & ~use_coords
        candidates = (
            _search_with_coordinate_pruning(
                queries, np.flatnonzero(use_coords), min_cosine[use_coords], bucket
            ),
            _search_with_norm_pruning(
                queries, np.flatnonzero(use_norms), thresholds[use_norms], bucket
            ),
        )
        query_idx, vec_id, score = map(np.concatenate, zip(top_matches, *candidates))
        order = np.flatnonzero(
            (score >= thresholds[query_idx]) & (vec_id != queries.ids[query_idx])
        )
        order = order[np.lexsort((vec_id[order], -score[order], query_idx[order]))]
        rank = np.arange(len(order)) - ragged.run_start_per_row(query_idx[order])
        kth_idx = order[rank == k - 1]
        thresholds[query_idx[kth_idx]] = score[kth_idx]
        top_matches = Matches(
            *(column[order[rank < k]] for column in (query_idx, vec_id, score))
        )
    return top_matches


def _iter_norm_buckets(shard: Vectors) -> Iterator[Vectors]:
    """Yield buckets of similar norm in descending order, sized to fit in the CPU cache."""
    shard = shard.take(np.lexsort((shard.ids, -shard.norms)))
    start = 0
    while start < len(shard.ids):
        num_similar = np.count_nonzero(
            shard.norms[start:] >= shard.norms[start] * _MIN_BUCKET_NORM_RATIO
        )
        stop = start + int(np.clip(num_similar, *_BUCKET_SIZES))
        yield shard.take(slice(start, stop))
        start = stop


def _search_with_norm_pruning(
    queries: Vectors, active_idx: np.ndarray, thresholds: np.ndarray, bucket: Vectors
) -> Matches:
    active_queries = queries.take(active_idx)
    min_norm = np.min(
        thresholds / np.maximum(active_queries.norms * TOLERANCE_FACTOR, 1),
        initial=np.inf,
    )
    candidates = bucket.take(bucket.norms >= min_norm)
    # float64 multiplication is much faster, and exact as long as no partial sum reaches 2**53.
    dtype = (
        np.float64
        if active_queries.norms.max(initial=0) * bucket.norms[0] < 2**52
        else np.int64
    )
    scores = (
        active_queries.values.astype(dtype) @ candidates.values.astype(dtype).T
    ).astype(np.int64)
    query_idx, vector_idx = np.nonzero(scores >= thresholds[:, None])
    return Matches(
        active_idx[query_idx], candidates.ids[vector_idx], scores[query_idx, vector_idx]
    )


def _search_with_coordinate_pruning(
    queries: Vectors, active_idx: np.ndarray, min_cosine: np.ndarray, bucket: Vectors
) -> Matches:
    """Prune vectors by their angles to each query's focus axes, then score the rest.

    The angles two vectors make with an axis differ by at most the angle between the vectors.
    """
    active_queries = queries.take(active_idx)
    directions = active_queries.directions()
    axis_angles = np.arccos(bucket.directions().T.clip(-1, 1))
    max_angle = np.arccos(np.minimum(min_cosine, 1))[:, None] + 1e-6
    is_candidate = np.ones((len(active_idx), len(bucket.ids)), bool)
    for axis in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
        query_angle = np.arccos(
            directions[np.arange(len(active_idx)), axis].clip(-1, 1)
        )
        is_candidate &= np.abs(axis_angles[axis] - query_angle[:, None]) <= max_angle
    query_idx, vector_idx = np.nonzero(is_candidate)
    scores = np.empty(len(query_idx), np.int64)
    for batch in ragged.iter_weighted_slices(
        np.full(len(query_idx), active_queries.values.shape[1]), 1 << 20
    ):
        scores[batch] = (
            active_queries.values[query_idx[batch]] * bucket.values[vector_idx[batch]]
        ).sum(axis=1)
    return Matches(active_idx[query_idx], bucket.ids[vector_idx], scores)
