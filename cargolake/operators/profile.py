"""Column profiling in a single pass, regardless of the number of columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    substring_index,
)
from pyspark.sql.types import AtomicType, StructField, TimestampNTZType, TimestampType

from cargolake.functions.columns import merge_group
from cargolake.functions.numbers import total

# 2^12 registers per HyperLogLog sketch give a standard error of about 1.6%.
_SKETCH_BITS = 12


def profile(df: DataFrame) -> DataFrame:
    """Return one row per scalar column: type, nulls, min/max as strings and approximate cardinality."""
    scalar_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    fields = {f"part_{index}": field for index, field in enumerate(scalar_fields)}
    partial_df = df.groupBy(merge_group()).agg(
        F.count("*").alias("rows"),
        *(_partial_column_stats(field).alias(alias) for alias, field in fields.items()),
    )
    merged_df = partial_df.agg(
        total("rows").alias("row_count"),
        array(
            *(_merge_column_stats(alias, field) for alias, field in fields.items())
        ).alias("columns"),
    )
    row_count = col("row_count")
    non_null_count = col("filled")
    return merged_df.select("row_count", inline("columns")).select(
        "column_name",
        "column_type",
        "row_count",
        (row_count - non_null_count).alias("null_count"),
        ((row_count > 0) & (non_null_count == 0)).alias("fl_dead"),
        "min_value",
        "max_value",
        "approx_distinct",
    )


def find_all_null_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the all-null columns, or an empty list if the table is empty.

    This uses exact counts, since a rounded null percentage would also drop a column with one
    non-null value in a million rows.
    """
    row_count, *non_null_counts = df.agg(
        F.count("*"), *(F.count(f"`{c}`") for c in df.columns)
    ).first()
    column_counts = zip(df.columns, non_null_counts, strict=True)
    return sorted(name for name, count in column_counts if row_count and not count)


def _partial_column_stats(field: StructField) -> Column:
    quoted_col = f"`{field.name}`"
    return expr(f"""struct(
        count({quoted_col}) AS filled, min({quoted_col}) AS low, max({quoted_col}) AS high,
        hll_sketch_agg(nvl2({quoted_col}, xxhash64({quoted_col}), NULL), {_SKETCH_BITS}) AS sketch
    )""")


def _merge_column_stats(stats_col: str, field: StructField) -> Column:
    return struct(
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("column_type"),
        total(f"{stats_col}.filled").alias("filled"),
        _format_min_max(F.min(f"{stats_col}.low"), field).alias("min_value"),
        _format_min_max(F.max(f"{stats_col}.high"), field).alias("max_value"),
        hll_sketch_estimate(hll_union_agg(f"{stats_col}.sketch")).alias(
            "approx_distinct"
        ),
    )


def _format_min_max(value: Column, field: StructField) -> Column:
    text = value.cast("string")
    is_timestamp = isinstance(field.dataType, TimestampType | TimestampNTZType)
    return substring_index(text, ".", 1) if is_timestamp else text
