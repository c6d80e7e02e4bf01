"""Test top-k search against a brute-force inner product reference."""

import math

import numpy as np
import pytest

from cargolake.llm import jobs
from cargolake.llm.search.buckets import NO_THRESHOLD, Vectors, search_shard
from cargolake.llm.search.top_k import prune_by_norm, quantize, top_k
from cargolake.sources.literals import literal_table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def generate_vectors(kind, count):
    rng = np.random.default_rng(count)
    noise = rng.normal(size=(count, 6))
    vectors_by_kind = {
        "varied lengths": noise * rng.lognormal(3, 1.5, (count, 1)),
        "tight clusters": noise + rng.choice([-200, 200], (5, 6))[np.arange(count) % 5],
        "mostly ties": rng.integers(-1, 2, (count, 6)),
        "beyond doubles": noise * 2e8,
    }
    return vectors_by_kind[kind].astype(np.int64)


VECTOR_KINDS = ["varied lengths", "tight clusters", "mostly ties", "beyond doubles"]


@pytest.mark.parametrize("kind", VECTOR_KINDS)
def test_pruned_shard_search_matches_brute_force(kind):
    values = generate_vectors(kind, 3000)
    shard = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    actual = search_shard(shard.take(slice(40)), np.full(40, NO_THRESHOLD), shard, 7)
    rows = list(enumerate(values.tolist()))
    expected = [
        (query_id, *match)
        for query_id, _, *match in brute_force_knn(rows[:40], rows, 7)
    ]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize(("kind", "k"), [("varied lengths", 5), ("mostly ties", 80)])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, kind, k):
    rows = list(enumerate(generate_vectors(kind, 400).tolist()))
    vectors_df = literal_table(spark, VECTOR_SCHEMA, rows)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k,
        shard_vectors=64,
        block_queries=16,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        rows[::10], rows, k
    )


def test_prunes_vectors_that_cannot_reach_any_threshold_in_block(spark):
    query_rows = [
        (0, 10.0, 50),
        (0, 10.0, 30),
        (1, 0.0, 0),
        (2, 1.0, 9),
        (3, 2.0, NO_THRESHOLD),
    ]
    queries_df = literal_table(
        spark, "block int, norm double, floor bigint", query_rows
    )
    rows = [(block, norm, float(norm)) for block in range(4) for norm in range(5)]
    candidates_df = prune_by_norm(
        literal_table(spark, "block int, place bigint, norm double", rows), queries_df
    )
    assert dict(candidates_df.groupBy("block").min("norm").collect()) == {
        0: 3,
        1: 0,
        3: 0,
    }


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-3, -1, 9]),
        (5, [2]),
        (5, [2]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [5, 5]), (8, [2**40])]
    vectors_df = literal_table(
        spark, VECTOR_SCHEMA, valid_rows + invalid_rows
    ).selectExpr("*", "'x' AS place", "'x' AS score", "'x' AS shard")
    result_df = top_k(vectors_df, vectors_df, 20, shard_vectors=2)
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        valid_rows, valid_rows, 20
    )


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = literal_table(spark, VECTOR_SCHEMA, [(1, [1]), (2, [1])])
    assert top_k(vectors_df.limit(0), vectors_df, 3).collect() == []
    assert top_k(vectors_df, vectors_df.limit(0), 3).collect() == []


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.999, -0.001, None, math.nan, math.inf, -math.inf, 3e38]
    df = literal_table(spark, "embedding array<float>", [(values,)])
    assert df.select(quantize("embedding", 64)).first()[0] == [63, -1, *[None] * 5]


def test_sample_neighbours_match_brute_force(spark, sample_data):
    embeddings = jobs.read_table(spark, sample_data("sf0.001"), "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in embeddings
    ]
    actual = jobs.nearest_embeddings(spark, sample_data("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == brute_force_knn(
        [r for r in rows if r[0] % 20 == 0], rows, 20
    )
