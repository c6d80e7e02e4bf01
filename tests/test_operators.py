"""Tests for operators against naive reference implementations and under data skew."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, spark_partition_id, xxhash64

from cargolake.operators import components, joins, numbering
from cargolake.operators.checks import Band, evaluate_checks, with_approval_status
from cargolake.operators.constraints import count_duplicate_keys
from cargolake.operators.profile import find_all_null_columns
from cargolake.operators.running import with_running_total
from cargolake.operators.skew import salts_per_key
from cargolake.operators.versions import get_latest_per_key
from cargolake.sources.literals import literal_table
from tests.support.compare import assert_same_table, to_sorted_rows
from tests.support.fixtures import session_settings
from tests.support.graphs import find_connected_components
from tests.support.plans import get_formatted_plan


@pytest.fixture
def skewed(spark):
    """Return skewed data (1/3 key 7, 1/3 null keys) and a lookup table missing some keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    return df, spark.range(20_000).selectExpr("CAST(id AS int) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, without_broadcasts, how):
    df, lookup = skewed
    joined = joins.lookup_join(df, lookup, "key", how, spread_by="id")
    assert "Broadcast" not in get_formatted_plan(joined)
    assert_same_table(joined, df.join(lookup, "key", how))


def test_salted_join_distributes_hot_and_null_keys(spark, skewed, without_broadcasts):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = joins.lookup_join(*skewed, "key", "left", spread_by="id")
        partition_counts = joined.groupBy(spark_partition_id()).count().collect()
    assert max(row_count for _, row_count in partition_counts) < 30_000 / 12


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed):
    df, lookup = skewed
    large_lookup = spark.range(10**9).withColumnRenamed("id", "key")
    assert "Broadcast" in get_formatted_plan(
        joins.lookup_join(df, lookup, "key", "left", spread_by="id")
    )
    assert "Broadcast" not in get_formatted_plan(
        joins.lookup_join(df, large_lookup, "key", "left", spread_by="id")
    )


def test_broadcast_if_small_measures_lookup_of_uncertain_size(
    spark, skewed, without_broadcasts
):
    large_lookup = spark.range(10**6).selectExpr("xxhash64(id) AS key")
    for lookup, should_broadcast in (
        (large_lookup, False),
        (large_lookup.filter("key % 1000 = 0"), True),
    ):
        joined = skewed[0].join(joins.broadcast_if_small(lookup), "key", "left")
        assert ("Broadcast" in get_formatted_plan(joined)) == should_broadcast


def test_salt_count_scales_with_frequency_for_many_hot_keys(spark):
    key_expr = "CASE WHEN id < 140000 THEN id % 700 WHEN id < 190000 THEN -1 ELSE id END AS key"
    df = spark.range(200_000).selectExpr(key_expr)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        salt_count = salts_per_key(df, xxhash64("key")).alias("salts")
    salt_histogram = dict(df.distinct().groupBy(salt_count).count().collect())
    assert salt_histogram == {1: 10_000, 8: 700, 2048: 1}


def test_running_totals_accumulate_across_partitions(spark, without_broadcasts):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2500, 0, id % 3) AS part", "id % 7 AS n"
    )
    expected = df.withColumn(
        "sum", F.sum("n").over(Window.partitionBy("part").orderBy("id"))
    )
    result = with_running_total(df, "part", ["id"], "n", "sum")
    assert_same_table(result.select(expected.columns), expected)


@pytest.mark.parametrize("threshold", ["10m", "100k", "-1"])
def test_filter_known_keys_matches_semi_join_for_every_strategy(
    spark, skewed, threshold
):
    df = skewed[0]
    known_keys = skewed[1].select("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered = joins.filter_known_keys(df, known_keys, spread_by="id")
        assert ("hashpartitioning" in get_formatted_plan(filtered)) == (
            threshold == "-1"
        )
        assert ("LeftSemi" in get_formatted_plan(filtered)) == (threshold == "10m")
        assert_same_table(filtered, df.join(known_keys, "key", "left_semi"))


def test_row_numbers_are_contiguous_across_partitions(spark, without_broadcasts):
    names = spark.range(5000).selectExpr("md5(string(id)) AS name")
    numbered = numbering.with_row_number(names, ["name"], "place")
    expected = names.withColumn(
        "place", row_number().over(Window.orderBy("name")).cast("long")
    )
    assert_same_table(numbered, expected)


def test_rank_handles_ties_across_partitions(spark, without_broadcasts):
    scores = spark.range(3000).selectExpr(
        "id", "IF(id < 2500, 1, id % 3) AS year", "IF(id % 2 = 0, 50, id % 97) AS score"
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc("score"))).cast("long")
    ranked = numbering.with_rank(scores, "year", "score", "id", "rank")
    assert_same_table(ranked, scores.withColumn("rank", rank))


def test_surrogate_keys_are_assigned_in_code_point_order(spark):
    texts = ["b", "B", "", None, "é", "b", "😀", "ｚ"]
    numbered = numbering.assign_surrogate_keys(
        literal_table(spark, "code string", zip(texts)), "key"
    )
    assert to_sorted_rows(numbered) == list(
        enumerate(["", "B", "b", "é", "ｚ", "😀"], start=1)
    )


def test_latest_per_key_returns_whole_row_and_sorts_nulls_lowest(spark):
    versions = literal_table(
        spark,
        "key int, loaded int, closed int, note string",
        [
            (1, 1, 9, "old"),
            (1, 2, None, "open"),
            (1, 2, 3, "closed"),
            (2, 1, None, "only"),
        ],
    )
    latest = get_latest_per_key(versions, ["key"], ["loaded", "closed"])
    assert to_sorted_rows(latest) == [(1, 2, 3, "closed"), (2, 1, None, "only")]


def get_component_min_nodes(spark, edges):
    labels = components.connected_components(
        literal_table(spark, "a bigint, b bigint", edges)
    )
    min_node = F.min("node").over(Window.partitionBy("component"))
    return dict(labels.select("node", min_node).collect())


def test_connected_components_match_reference_graph_search(spark, without_broadcasts):
    randrange = random.Random(1).randrange
    edges = [(randrange(400), randrange(400)) for _ in range(200)] + [
        (500, leaf) for leaf in range(501, 700)
    ]
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    assert get_component_min_nodes(
        spark, [*edges, (900, 900), (901, None)]
    ) == find_connected_components(non_loop_edges)


def test_connected_components_converge_quickly_on_long_chain(spark, monkeypatch):
    calls, original_leaders = [], components._leaders

    def spy_on_leaders(edges, seed):
        calls.append(seed)
        return original_leaders(edges, seed)

    monkeypatch.setattr(components, "_leaders", spy_on_leaders)
    assert get_component_min_nodes(spark, list(pairwise(range(2000)))) == dict.fromkeys(
        range(2000), 0
    )
    assert len(calls) < 25


def test_bands_are_inclusive_and_missing_data_fails(spark):
    observed = [
        ("low", 1.0),
        ("high", 2.0),
        ("over", 2.001),
        ("null", None),
        ("unbanded", 1.0),
    ]
    bands = dict.fromkeys(["low", "high", "over", "null", "absent"], Band(1, 2))
    report = evaluate_checks(
        literal_table(spark, "check_name string, observed double", observed), bands
    )
    assert {row.check_name for row in report.collect()} == set(bands)
    assert {row.check_name for row in report.filter("ok").collect()} == {"low", "high"}
    assert not any(row.approved for row in with_approval_status(report).collect())
    assert all(
        row.approved for row in with_approval_status(report.filter("ok")).collect()
    )


def test_duplicate_key_count_treats_nulls_as_equal(spark):
    df = literal_table(spark, "a int, b int", [(1, None), (1, None), (2, 3)])
    assert to_sorted_rows(count_duplicate_keys(df, ["a", "b"])) == [(3, 2, 1)]


def test_column_with_one_non_null_value_is_not_reported_as_all_null(spark):
    df = spark.range(100_000).selectExpr(
        "string(NULL) AS dead",
        "IF(id = 5, '', NULL) AS blank",
        "IF(id = 5, array(), NULL) AS list",
    )
    assert find_all_null_columns(df) == ["dead"]
    assert find_all_null_columns(df.filter("false")) == []
