"""Deduplicate records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, with nulls sorting first.

    This uses an aggregate instead of a window to get map-side partial aggregation: a key with
    millions of versions shuffles only one row per task.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )
