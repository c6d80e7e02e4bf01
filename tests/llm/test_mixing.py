"""Test mixture targets against hand-computed values, and the guarantees of systematic sampling."""

import math
import random
from collections import Counter

import pytest

from cargolake.llm import jobs
from cargolake.llm.mixing import Mixture, mix_sources, named_weights, plan_mixture
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, table


def make_sized_docs(spark, sizes_by_source):
    rows = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark, [(n, "w " * size, "en", source) for n, (size, source) in enumerate(rows)]
    )


def get_mixture_targets(docs, mixture):
    return dict(plan_mixture(docs, mixture).select("source", "target").collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights are 1, 2, 3, 1, 2. "c" and "d" are capped first; their excess takes "b" to its cap.
    docs = make_sized_docs(
        spark, {"B": [400], "b": [100], "c": [10], "d": [0], None: [490]}
    )
    expected = {"B": 670 / 3, "b": 300, "c": 30, "d": 0, None: 1340 / 3}
    assert get_mixture_targets(docs, jobs.DEFAULT_MIXTURE) == pytest.approx(expected)


def test_oversized_budget_respects_caps_and_excludes_unweighted_source(spark):
    mixture = Mixture(named_weights({"a": 0.1, None: 0.7}), budget=10, max_epochs=2)
    docs = make_sized_docs(spark, {"a": [5, 5], "b": [50], None: [7]})
    assert get_mixture_targets(docs, mixture) == {"a": 20, "b": 0, None: 14}
    assert Counter(row.doc_id for row in mix_sources(docs, mixture).collect()) == {
        0: 2,
        1: 2,
        3: 2,
    }


def test_source_sampling_is_independent_of_partitioning(spark, without_broadcasts):
    rng = random.Random(0)
    doc_counts = {"hot": 3000, "mild": 900, "rare": 700}
    docs = make_sized_docs(
        spark, {name: rng.choices(range(1, 61), k=n) for name, n in doc_counts.items()}
    )
    plan = plan_mixture(docs, jobs.DEFAULT_MIXTURE).collect()
    for source in doc_counts:
        rows = [row for row in plan if row.source == source]
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) < 60
    assert sorted(
        plan_mixture(docs.repartition(7), jobs.DEFAULT_MIXTURE).collect()
    ) == sorted(plan)
    assert sorted(
        plan_mixture(docs, Mixture(jobs.DEFAULT_MIXTURE.weigh, seed=1)).collect()
    ) != sorted(plan)


def test_output_matches_plan_for_edge_case_rows(odd_docs):
    plan = plan_mixture(odd_docs, jobs.DEFAULT_MIXTURE).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(plain.words(text))) for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    mixed = mix_sources(odd_docs, jobs.DEFAULT_MIXTURE).collect()
    assert Counter((row.doc_id, row.source) for row in mixed) == Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(
            make_sized_docs(spark, {"a": [1]}), Mixture(named_weights({"a": -1}))
        )


def test_preserves_total_size_of_sample_corpus(spark, sample_data):
    rows = jobs.source_mix(spark, sample_data("sf0.01")).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )
    assert all(row.taken <= 3 * row.size for row in rows)
