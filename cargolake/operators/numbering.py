"""Consecutive row numbers, ranks and surrogate keys without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from cargolake.functions.columns import ColumnOrName
from cargolake.functions.numbers import coalesce_zero
from cargolake.operators.joins import broadcast_if_small, lookup_join, with_known_size
from cargolake.sources.literals import literal_table
from cargolake.sources.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by ``order_by``, which must be unique per row.

    Each task sorts and numbers one range partition. Range boundaries are sampled, so the result is
    materialized to keep them stable. Per-partition row counts then give each partition's offset.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(count("*"), F.min(output_col)).collect()
    )
    offsets, next_row_number = [], 1
    for partition_id, row_count, min_id in sorted(partition_stats):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += row_count
    offsets_df = literal_table(df.sparkSession, "_range int, _shift bigint", offsets)
    joined_df = partitioned_df.join(broadcast_if_small(offsets_df), "_range")
    return joined_df.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def with_rank(
    df: DataFrame, group_col: str, score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each group by descending score; ties share a rank, as in SQL ``RANK``.

    This avoids a window, which would sort each group in one task, because a single group or tie
    may cover most of the table. The group, score and ID columns must not be null.
    """
    numbered_df = with_row_number(df, [group_col, desc(score_col), id_col], "_place")
    ties_df = numbered_df.groupBy(group_col, score_col).agg(
        F.min("_place").alias("_tie_start")
    )
    groups_df = with_known_size(
        numbered_df.groupBy(group_col).agg(F.min("_place").alias("_group_start"))
    )
    ranked_df = lookup_join(
        numbered_df, ties_df, [group_col, score_col], "inner", spread_by=id_col
    )
    ranked_df = lookup_join(
        ranked_df,
        groups_df,
        group_col,
        "inner",
        spread_by=id_col,
        keys_from=numbered_df,
    )
    rank = col("_tie_start") - col("_group_start") + 1
    return ranked_df.select(*df.columns, rank.alias(output_col))


def assign_surrogate_keys(values_df: DataFrame, key_col: str) -> DataFrame:
    """Build a dimension from a string column's distinct non-null values, keyed in code point order."""
    (value_col,) = values_df.columns
    return with_row_number(values_df.dropna().distinct(), [value_col], key_col).select(
        key_col, value_col
    )


def assign_new_surrogate_keys(
    dim_df: DataFrame, values_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the values missing from ``dim_df``, with keys continuing from its maximum key."""
    (value_col,) = values_df.columns
    new_df = values_df.distinct().join(dim_df, value_col, "left_anti")
    max_key = dim_df.agg(coalesce_zero(F.max(key_col))).first()[0]
    return assign_surrogate_keys(new_df, key_col).withColumn(
        key_col, col(key_col) + max_key
    )
