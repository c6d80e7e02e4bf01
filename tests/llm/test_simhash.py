"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cargolake.llm import jobs
from cargolake.llm.simhash.bit_planes import find_close_pairs
from cargolake.llm.simhash.dedup import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from cargolake.sources.literals import literal_table
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support.graphs import find_connected_components


def clustered_fingerprints(count):
    """Generate distinct signed fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9, 63])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = np.repeat(clustered_fingerprints(150), 2)
    bucket_ends = np.where(np.arange(len(fingerprints)) < 70, 70, len(fingerprints))
    actual = [
        pair
        for pairs in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(*pairs)
    ]
    unsigned = fingerprints.view(np.uint64).tolist()
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if j < bucket_ends[i] and (unsigned[i] ^ unsigned[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_size", [8, 2048])
def test_splitting_skewed_buckets_preserves_connected_components(spark, bucket_size):
    fingerprints = clustered_fingerprints(600).tolist()
    edges_df = build_fingerprint_edges(
        literal_table(spark, "fingerprint long", zip(fingerprints)), 2, bucket_size
    )
    singletons = dict(zip(fingerprints, fingerprints))
    assert singletons | find_connected_components(
        edges_df.collect()
    ) == plain.hamming_groups(singletons, 2)


def test_handles_edge_case_rows(odd_docs, without_broadcasts):
    rows = near_duplicate_groups(odd_docs).collect()
    group_ids = {1: 0, 2: 0, 2**63 - 1: -(2**63)}
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows
    ) == Counter(
        (doc_id, plain.simhash(text), group_ids.get(doc_id, doc_id) if text else 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, *range(3, 13), 20, 21, 22, 22, None, -(2**63)]
    )


def test_sample_groups_match_brute_force(spark, sample_data, sample_texts):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = plain.hamming_groups(fingerprints, 2)
    rows = jobs.near_duplicates(spark, sample_data("sf0.001")).collect()
    assert len(set(groups.values())) < len(groups)
    assert sorted(map(tuple, rows)) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in fingerprints
    ]
