"""Union DataFrames and unpivot single-pass aggregates into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def measure(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    value_col: str,
    name_col: str = "check_name",
) -> DataFrame:
    """Compute ``aggregates`` in one pass and return a (``name_col``, ``value_col``) row for each."""
    wide_df = df.agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    return wide_df.unpivot([], None, name_col, value_col)


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each check's violation condition; a null result is not counted."""
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return measure(df, counts, "violations")
