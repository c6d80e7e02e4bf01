"""Detect skewed join keys and choose the number of salt buckets for each."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cargolake.functions.columns import merge_group
from cargolake.session import ResultCache

# Fractions of an average partition's rows: the hot key cutoff and the target salt bucket size.
_HOT_KEY_THRESHOLD = 1 / 2
_SALT_SHARE = 1 / 8

# This many counters per task limits the sketch error to a tenth of an average partition's rows.
_COUNTERS_PER_TASK = 32
_SKETCH_SIZES = (8192, 1_000_000)

_skew_profile_cache = ResultCache(capacity=256)


def salts_per_key(df: DataFrame, key_hash: Column) -> Column | None:
    """Return the number of salt buckets for each row's key, or None if there are no hot keys.

    Keys are counted with frequent-items sketches. Sketch size scales with the number of shuffle
    partitions, as does the maximum number of hot keys: two per partition. Results are cached, so
    the same key over the same files is counted only once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_df = df.select(key_hash.alias("value"))
    hot_keys = _skew_profile_cache.get(
        (_plan_fingerprint(hashes_df), num_partitions),
        lambda: _find_hot_keys(hashes_df, num_partitions),
    )
    hashes_by_salt_count: dict[int, list[int]] = {}
    for hash_value, skew_ratio in hot_keys:
        hashes_by_salt_count.setdefault(
            2 ** math.ceil(math.log2(skew_ratio / _SALT_SHARE)), []
        ).append(hash_value)
    if not hashes_by_salt_count:
        return None
    cases = (
        when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))


def _plan_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the plan's hash and estimated size. Collisions affect performance, not correctness."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return plan.semanticHash(), int(plan.stats().sizeInBytes())


def _find_hot_keys(
    hashes_df: DataFrame, num_partitions: int
) -> list[tuple[int, float]]:
    """Return each hot key's hash and its row count as a multiple of the average partition's."""
    min_counters, max_counters = _SKETCH_SIZES
    num_counters = min(
        max(_COUNTERS_PER_TASK * num_partitions, min_counters), max_counters
    )
    top_k = expr(
        f"approx_top_k(value, {min(8 * num_partitions, num_counters)}, {num_counters})"
    )
    total_entry = struct(
        lit(None).cast("bigint").alias("item"), F.count("*").alias("count")
    )
    sketches_df = hashes_df.groupBy(merge_group()).agg(
        array_append(top_k, total_entry).alias("top")
    )
    merged_df = (
        sketches_df.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    counts = dict(
        merged_df.orderBy(desc("count")).take(
            int(num_partitions / _HOT_KEY_THRESHOLD) + 1
        )
    )
    avg_rows = counts.pop(None, 0) / num_partitions
    threshold = max(avg_rows * _HOT_KEY_THRESHOLD, 1)
    return [
        (value, count / avg_rows)
        for value, count in counts.items()
        if count > threshold
    ]
