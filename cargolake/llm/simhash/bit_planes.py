"""Bit-sliced Hamming distances from one fingerprint to 64 others at once.

Fingerprints are transposed into bit planes: plane b holds bit b of every fingerprint, so one
machine word holds that bit for a block of 64. Carry-save adders accumulate a block's distances in
one word per counter bit. A block is pruned as soon as all 64 of its lanes exceed the radius.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from cargolake.llm.support import ragged

BITS = 64

_LANES = 64
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(_LANES + 1)], np.uint64)
_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8

Pairs = tuple[np.ndarray, np.ndarray]


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of zeros and ones, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        len(words), BITS
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[Pairs]:
    """Yield index pairs i < j < ``ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    bits = to_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for batch in ragged.iter_weighted_slices(block_counts, _COMPARISON_BATCH_SIZE):
        probe_idx = ragged.parent_indices(block_counts[batch]) + batch.start
        block_idx = ragged.concat_ranges(starts[batch] // _LANES, block_counts[batch])
        lanes = _mask_lanes_before(ends[probe_idx], block_idx) & ~_mask_lanes_before(
            starts[probe_idx], block_idx
        )
        match_idx, lanes = _find_lanes_within_radius(
            planes, block_idx, fingerprints[probe_idx], lanes, radius
        )
        row, lane = np.nonzero(to_bits(lanes))
        yield probe_idx[match_idx[row]], block_idx[match_idx[row]] * _LANES + lane


def label_components(num_nodes: int, edges: Iterable[Pairs]) -> np.ndarray:
    """Label each node with the smallest index in its connected component, using union-find."""
    root = np.arange(num_nodes)
    for src, dst in edges:
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, next_root := root[root]):
                root = next_root
    return root


def _mask_lanes_before(position: np.ndarray, block_idx: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(position - block_idx * _LANES, 0, _LANES)]


def _find_lanes_within_radius(
    planes: np.ndarray,
    block_idx: np.ndarray,
    probes: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of comparisons that have a match within ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [active_lanes * np.uint64(bias >> i & 1) for i in range(counter_bits)]
    comparison_idx, probes = np.arange(len(block_idx)), probes.view(np.uint64)
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][block_idx] ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        parity = diff_a ^ diff_b
        carry = diff_a & diff_b | parity & counters[0]
        counters[0] ^= parity
        for i in range(1, counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        active_lanes = active_lanes & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(active_lanes)
            comparison_idx, block_idx, probes, active_lanes, *counters = (
                column[active_idx]
                for column in (
                    comparison_idx,
                    block_idx,
                    probes,
                    active_lanes,
                    *counters,
                )
            )
    return comparison_idx, active_lanes
