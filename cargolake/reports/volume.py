"""Monthly order volume reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    struct,
)

from cargolake.functions.dates import key_in_closed_month, month_from_key, month_label
from cargolake.functions.numbers import safe_divide
from cargolake.gold.model import open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.joins import lookup_join
from cargolake.policy import TODAY
from cargolake.silver.conformed import open_silver
from cargolake.sources.scratch import materialize

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14

# Offset from a yyyyMM value to the same month of the prior year.
_PRIOR_YEAR_OFFSET = -100


def monthly_order_volume(
    spark: SparkSession,
    source: str,
    today: date = TODAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Count orders per closed month, with a peak month flag and year-over-year growth."""
    request_date_col = "sk_data_solicitacao"
    monthly_orders = materialize(
        open_star(spark, source, selection)
        .orders(request_date_col)
        .filter(key_in_closed_month(request_date_col, today))
        .groupBy(month_from_key(request_date_col).alias("month"))
        .agg(count("*").alias("pedidos"))
    )
    peak_month = monthly_orders.agg(
        max_by("month", struct("pedidos", -col("month")))
    ).scalar()
    yoy_window = Window.partitionBy(col("month") % 100).orderBy("month")
    prior_year_orders = F.max("pedidos").over(
        yoy_window.rangeBetween(_PRIOR_YEAR_OFFSET, _PRIOR_YEAR_OFFSET)
    )
    return monthly_orders.select(
        month_label("month").alias("ano_mes"),
        "pedidos",
        (col("month") == peak_month).alias("fl_peak"),
        prior_year_orders.alias("pedidos_prior_year"),
        safe_divide(col("pedidos") - prior_year_orders, prior_year_orders).alias(
            "growth"
        ),
    )


def approx_distinct_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count order lines and estimate distinct orders, items and clients by month, year and overall.

    HyperLogLog sketches are built per month and merged for the yearly and grand totals, so an item
    ordered in several months counts once and the order lines are not rescanned.
    """
    silver = open_silver(spark, source)
    orders = silver.read("pedido", "ss", "organizacao_id", "dt_solicitacao").selectExpr(
        "ss",
        "organizacao_id",
        "year(dt_solicitacao) AS ano",
        "month(dt_solicitacao) AS mes",
    )
    sketch_cols = {
        "approx_orders": "ss",
        "approx_items": "item_id",
        "approx_clients": "organizacao_id",
    }
    monthly_sketches = (
        lookup_join(silver.read("pedido_item"), orders, "ss", "inner", spread_by="id")
        .groupBy("ano", "mes")
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in sketch_cols.items()
            ),
        )
    )
    return monthly_sketches.rollup("ano", "mes").agg(
        F.sum("line_count").alias("line_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols),
    )
