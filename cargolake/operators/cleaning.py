"""The two permitted cleaning operations. Neither discards, merges or imputes values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from cargolake.operators.joins import lookup_join


def null_and_preserve(
    df: DataFrame, columns: Sequence[str], is_invalid: Column, flag_col: str
) -> DataFrame:
    """Flag invalid rows and null their ``columns``, preserving each as ``<column>_original``."""
    cleaned = {name: when(is_invalid, None).otherwise(col(name)) for name in columns}
    originals = {f"{name}_original": col(name) for name in columns}
    return df.withColumns({**cleaned, **originals, flag_col: is_invalid})


def flag_members(
    df: DataFrame, members: DataFrame, flag_col: str, *, row_key: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose join key appears in ``members``.

    ``members`` must have a single column, the join key, with no duplicates.
    """
    (join_key,) = members.columns
    flagged_members = members.withColumn(flag_col, lit(True))
    if join_key == row_key:
        joined = df.join(flagged_members, join_key, "left")
    else:
        joined = lookup_join(df, flagged_members, join_key, "left", spread_by=row_key)
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))
