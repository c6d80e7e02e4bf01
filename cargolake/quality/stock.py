"""Data quality checks on raw stock: snapshot gaps, ledger mismatches and lot expiry dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)

from cargolake.domain.stock import (
    get_ledger_and_snapshot_balances,
    lots,
    get_snapshot_balances,
)
from cargolake.functions.business import has_implausible_expiry
from cargolake.functions.dates import date_key, month_from_key, month_label
from cargolake.functions.numbers import coalesce_zero, total
from cargolake.operators.reshape import union_all
from cargolake.policy import TODAY
from cargolake.sources.lake import open_raw


def snapshot_month_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count the snapshot dates in every month from the first snapshot to the last.

    Storage is billed from snapshots: a month with none is unbilled, and one with two may be
    double-billed.
    """
    snapshots = open_raw(spark, source).read("estoque_snapshot")
    daily_counts = (
        snapshots.groupBy("dt_foto")
        .count()
        .withColumn("month", trunc("dt_foto", "month"))
    )
    month_range = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    month_spine = daily_counts.agg(month_range.alias("months")).select(
        explode("months").alias("month")
    )
    return (
        union_all([daily_counts, month_spine])
        .groupBy(month_label(month_from_key(date_key("month"))).alias("ano_mes"))
        .agg(
            count("dt_foto").alias("snapshot_dates"),
            total("count").alias("snapshot_rows"),
            F.min("dt_foto").alias("first_day"),
            F.max("dt_foto").alias("last_day"),
            (count("dt_foto") > 0).alias("covered"),
        )
    )


def ledger_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each item's net movements with the latest snapshot, the source of truth."""
    ledger_balance = col("ledger_balance")
    snapshot_balance = col("snapshot_balance")
    status = (
        when(snapshot_balance.isNull(), "LEDGER_ONLY")
        .when(ledger_balance.isNull(), "SNAPSHOT_ONLY")
        .when(ledger_balance == snapshot_balance, "MATCH")
        .otherwise("DIFFERS")
    )
    return get_ledger_and_snapshot_balances(open_raw(spark, source)).withColumns(
        {
            "difference": ledger_balance - snapshot_balance,
            "status": status,
            "fl_negative": coalesce_zero(ledger_balance) < 0,
        }
    )


def suspect_lots(spark: SparkSession, source: str, today: date = TODAY) -> DataFrame:
    """Return items with an expired lot or an implausible expiry date, with their stock on hand.

    The warehouse uses this list to remove expired goods that are still in stock.
    """
    raw = open_raw(spark, source)
    is_expired = col("dt_validade") < lit(today)
    return (
        lots(raw)
        .filter(is_expired | has_implausible_expiry())
        .groupBy("item_id")
        .agg(
            count_if(is_expired).alias("expired_lots"),
            count_if(has_implausible_expiry()).alias("absurd_lots"),
            F.min(when(is_expired, col("dt_validade"))).alias("first_expiry"),
        )
        .join(get_snapshot_balances(raw), "item_id", "left")
        .withColumn("snapshot_balance", coalesce_zero("snapshot_balance"))
        .withColumn(
            "fl_expired_in_stock",
            (col("expired_lots") > 0) & (col("snapshot_balance") > 0),
        )
    )
