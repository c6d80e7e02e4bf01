"""Check unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cargolake.functions.numbers import coalesce_zero, sum_where, total
from cargolake.operators.reshape import union_all
from cargolake.sources.literals import literal_table
from cargolake.sources.tables import Tables


class ForeignKey(NamedTuple):
    """A ``column`` of ``table`` that references the key of ``target``."""

    table: str
    column: str
    target: str


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of ``row_count``, ``distinct_keys`` and ``excess_rows``.

    Null keys are treated as equal.
    """
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("rows"))
    counts = key_counts.agg(
        total("rows").alias("row_count"), count("*").alias("distinct_keys")
    )
    return counts.withColumn("excess_rows", col("row_count") - col("distinct_keys"))


def check_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey], targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``row_count``, ``null_rows`` and ``dangling`` per foreign key, named ``table.column``.

    ``targets`` maps each referenced table to a single column of its unique integer keys. Each table
    is scanned once, and rows are pre-aggregated by value before a single join to avoid skew.
    """
    target_ids = {name: index for index, name in enumerate(targets)}

    def unpivot_foreign_keys(table: str) -> DataFrame:
        table_fks = {
            index: fk for index, fk in enumerate(foreign_keys) if fk.table == table
        }
        stack_args = ", ".join(
            f"{index}, {target_ids[fk.target]}, CAST({fk.column} AS bigint)"
            for index, fk in table_fks.items()
        )
        df = tables.read(table, *(fk.column for fk in table_fks.values()))
        return df.selectExpr(
            f"stack({len(table_fks)}, {stack_args}) AS (number, target, value)"
        )

    fk_values = union_all(
        map(unpivot_foreign_keys, dict.fromkeys(fk.table for fk in foreign_keys))
    )
    value_counts = fk_values.groupBy("number", "target", "value").agg(
        count("*").alias("rows")
    )
    target_keys = union_all(
        keys.toDF("value").selectExpr(
            f"{target_ids[name]} AS target",
            "CAST(value AS bigint) AS value",
            "true AS found",
        )
        for name, keys in targets.items()
    )
    is_null = col("value").isNull()
    counts = (
        value_counts.join(target_keys, ["target", "value"], "left")
        .groupBy("number")
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(is_null, "rows").alias("null_rows"),
            sum_where(~is_null & col("found").isNull(), "rows").alias("dangling"),
        )
    )
    check_names = (
        (index, f"{fk.table}.{fk.column}") for index, fk in enumerate(foreign_keys)
    )
    checks = literal_table(tables.spark, "number int, check_name string", check_names)
    return checks.join(counts, "number", "left").select(
        "check_name", *(coalesce_zero(name).alias(name) for name in counts.columns[1:])
    )
