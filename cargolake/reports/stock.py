"""Warehouse stock reports: occupied space, value, aging, expiry and stock-takes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, when

from cargolake.domain.registry import latest_parameter
from cargolake.functions.dates import (
    date_key,
    days_between,
    date_from_key,
    key_in_closed_month,
    month_from_key,
    year_from_key,
    month_label,
)
from cargolake.functions.numbers import coalesce_zero, share, sum_where
from cargolake.gold.model import open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.policy import SPACE_COST, TODAY


def occupied_m3_by_month(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Sum occupied space per closed month. ``snapshot_dates`` > 1 indicates double counting."""
    return (
        open_star(spark, source, selection)
        .read("ft_estoque_foto", "sk_data_foto", "m3_ocupado")
        .filter(key_in_closed_month("sk_data_foto", today))
        .groupBy("sk_data_foto")
        .agg(F.sum("m3_ocupado").alias("m3"))
        .groupBy(month_label(month_from_key("sk_data_foto")).alias("ano_mes"))
        .agg(
            F.sum("m3").cast("decimal(22,4)").alias("m3"),
            count("*").alias("snapshot_dates"),
        )
    )


def stock_position_kpis(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute stock KPIs and year-to-date storage cost per client and snapshot date.

    An item held in several warehouses counts once in the item metrics.
    """
    star = open_star(spark, source, selection)
    snapshot_keys = ("sk_cliente", "sk_data_foto")
    measures = {
        "units": "qtde_saldo",
        "stock_value": "valor_material",
        "damaged_value": "valor_danificado",
        "m3": "m3_ocupado",
    }
    totals = (
        star.read(
            "ft_estoque_foto", *snapshot_keys, *measures.values(), "dias_sem_movimento"
        )
        .groupBy(*snapshot_keys)
        .agg(
            *(F.sum(column).alias(name) for name, column in measures.items()),
            avg("dias_sem_movimento").alias("avg_idle_days"),
        )
    )
    # Counting items shuffles nearly every row, so do it separately from the wide measure columns.
    item_metrics = (
        star.read(
            "ft_estoque_foto",
            *snapshot_keys,
            "sk_item",
            "fl_sem_valor_unitario",
            "fl_danificado",
        )
        .groupBy(*snapshot_keys, "sk_item", "fl_sem_valor_unitario")
        .agg(bool_or("fl_danificado").alias("damaged"))
        .groupBy(*snapshot_keys)
        .agg(
            count("*").alias("item_count"),
            count_if("damaged").alias("damaged_items"),
            share(~col("fl_sem_valor_unitario")).alias("price_coverage"),
        )
    )
    cost_per_m3 = latest_parameter(star.silver, SPACE_COST).cast("double")
    # Window partitions stay small: even the largest client has at most one row per day of the year.
    ytd_window = Window.partitionBy(
        "sk_cliente", year_from_key("sk_data_foto")
    ).orderBy("sk_data_foto")
    return totals.join(item_metrics, list(snapshot_keys)).select(
        "sk_cliente",
        date_from_key("sk_data_foto").alias("dt_foto"),
        *measures,
        (col("m3") * cost_per_m3).alias("storage_cost"),
        (F.sum("m3").over(ytd_window) * cost_per_m3).alias("storage_cost_ytd"),
        "avg_idle_days",
        "item_count",
        "damaged_items",
        "price_coverage",
    )


def lot_expiry_buckets(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Bucket each client's lots by days to expiry, with stock totals for the affected items.

    Stock is tracked per item, not per lot, so an item counts once in each bucket it has a lot in.
    """
    days_to_expiry = days_between(lit(today), "dt_validade")
    bucket = (
        when(days_to_expiry < 0, "EXPIRED")
        .when(days_to_expiry <= 30, "D0_30")
        .when(days_to_expiry <= 90, "D31_90")
        .when(days_to_expiry > 90, "LATER")
        .otherwise("UNKNOWN")
    )
    item_cols = ("sk_cliente", "sk_item", "saldo_ultima_foto", "valor_em_estoque")
    is_in_stock = col("saldo_ultima_foto") > 0
    stock_value = coalesce_zero(sum_where(is_in_stock, "valor_em_estoque"))
    return (
        open_star(spark, source, selection)
        .read("ft_validade", *item_cols, "dt_validade")
        .groupBy(*item_cols, bucket.alias("bucket"))
        .count()
        .groupBy("sk_cliente", "bucket")
        .agg(
            F.sum("count").alias("lots"),
            count_if(is_in_stock).alias("items_in_stock"),
            coalesce_zero(sum_where(is_in_stock, "saldo_ultima_foto")).alias("units"),
            stock_value.cast("decimal(30,2)").alias("stock_value"),
        )
    )


def idle_stock_aging(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Bucket each client's latest stock into aging surcharge bands by months without movement.

    A position is an item in a warehouse. Positions with no stock are excluded.
    """
    star = open_star(spark, source, selection)
    idle_days = col("dias_sem_movimento")
    idle_band = (
        when(idle_days < 90, "M0_3")
        .when(idle_days < 180, "M3_6")
        .when(idle_days < 270, "M6_9")
        .when(idle_days < 360, "M9_12")
        .when(idle_days >= 360, "M12_PLUS")
        .otherwise("UNKNOWN")
    )
    latest_key = (
        star.silver.read("estoque_snapshot").agg(date_key(F.max("dt_foto"))).scalar()
    )
    measures = ("qtde_saldo", "m3_ocupado", "valor_material", "dias_sem_movimento")
    return (
        star.read("ft_estoque_foto", "sk_cliente", "sk_data_foto", "ano", *measures)
        .filter(
            (col("ano") == year_from_key(latest_key))
            & (col("sk_data_foto") == latest_key)
        )
        .filter(col("qtde_saldo") > 0)
        .groupBy("sk_cliente", idle_band.alias("idle_band"))
        .agg(
            count("*").alias("positions"),
            F.sum("qtde_saldo").alias("units"),
            F.sum("m3_ocupado").alias("m3"),
            F.sum("valor_material").alias("stock_value"),
        )
    )


def stock_take_status(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Count stock-takes by warehouse and status, with the average days taken by completed ones."""
    stock_takes = open_star(spark, source, selection).read("ft_inventario")
    return stock_takes.groupBy("sk_galpao", "status").agg(
        count("*").alias("stock_takes"), avg("dias_duracao").alias("avg_days")
    )
