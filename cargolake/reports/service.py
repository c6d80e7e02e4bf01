"""Service level reports. OTIF is the share of delivered orders that arrived by the promised date.

Each order counts once regardless of its line count. Invalid delivery dates are treated as missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from cargolake.functions.business import is_on_time
from cargolake.functions.dates import is_in_calendar, key_in_calendar, year_from_key
from cargolake.functions.lists import entry_count
from cargolake.functions.numbers import safe_divide, rounded_ratio, total
from cargolake.gold.model import Star, open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.joins import broadcast_if_small
from cargolake.operators.reshape import union_all
from cargolake.policy import CLIENT_SIZES
from cargolake.silver.conformed import open_silver
from cargolake.sources.literals import literal_table

_OUTCOME_COLUMNS = ("fl_entregue", "fl_no_prazo")


def otif_by_promise_year(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute OTIF by promised delivery year."""
    outcomes = _aggregate_by_promise_year(open_star(spark, source, selection))
    return outcomes.withColumn("otif", safe_divide("on_time", "delivered"))


def otif_by_client_size(
    spark: SparkSession,
    source: str,
    years: Sequence[int] = (2020, 2026),
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Compute OTIF percentage per client size, pivoted by year to compare trends across sizes."""
    star = open_star(spark, source, selection)
    client_years = _aggregate_by_promise_year(star, "sk_cliente").filter(
        col("ano").isin(*years)
    )
    pivoted = (
        client_years.join(star.read("dim_cliente", "sk_cliente", "porte"), "sk_cliente")
        .groupBy("porte")
        .pivot("ano", list(years))
        .agg(safe_divide(100 * F.sum("on_time"), F.sum("delivered")))
        .toDF("porte", *(f"otif_{year}" for year in years))
    )
    size_rows = (
        (size, sort_order) for sort_order, size in enumerate(CLIENT_SIZES, start=1)
    )
    sizes = literal_table(spark, "porte string, size_order int", size_rows)
    return sizes.join(pivoted, "porte", "left")


def otif_by_region(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute order count and OTIF percentage by the delivery address's commercial region."""
    star = open_star(spark, source, selection)
    regions = star.read("dim_geografia", "sk_geografia", "regiao_comercial")
    otif_pct = rounded_ratio(100 * count_if("fl_no_prazo"), count_if("fl_entregue"), 1)
    return (
        star.orders("sk_geografia", *_OUTCOME_COLUMNS)
        .join(broadcast_if_small(regions), "sk_geografia")
        .groupBy("regiao_comercial")
        .agg(count("*").alias("pedidos"), otif_pct.cast("decimal(4,1)").alias("otif"))
    )


def otif_vs_contract(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare each client's yearly OTIF with its contractual target, below which penalties apply.

    Targets outside 0..1 were entered as percentages and yield a null gap and breach flag.
    """
    star = open_star(spark, source, selection)
    target = when(col("otif_contratual").between(0, 1), col("otif_contratual"))
    otif = safe_divide("on_time", "delivered")
    return (
        _aggregate_by_promise_year(star, "sk_cliente")
        .filter(col("delivered") > 0)
        .join(star.read("dim_cliente", "sk_cliente", "otif_contratual"), "sk_cliente")
        .select(
            "sk_cliente",
            "ano",
            "delivered",
            "on_time",
            otif.alias("otif"),
            "otif_contratual",
            (otif - target).alias("gap"),
            (col("on_time") < target * col("delivered")).alias("fl_breach"),
        )
    )


def carrier_scorecard(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarize delays, incidents, goods value and top delay reason by carrier and request year."""
    is_late = ~col("fl_no_prazo")
    additive_measures = {
        "pedidos": count("*"),
        "delivered": count_if("fl_entregue"),
        "on_time": count_if("fl_no_prazo"),
        "late": count_if(is_late),
        "days_late": F.sum("dias_atraso"),
        "with_incident": count_if("fl_ocorrencia"),
        "redelivered": count_if("fl_reentrega"),
        "returned": count_if("fl_devolucao"),
        "goods_value": F.sum("valor_item"),
    }
    orders = open_star(spark, source, selection).orders(
        "transportador",
        "ano",
        "sk_motivo_atraso",
        *_OUTCOME_COLUMNS,
        "dias_atraso",
        "fl_ocorrencia",
        "fl_reentrega",
        "fl_devolucao",
        "valor_item",
    )
    # Grouping by reason first yields the most frequent one in the same pass as the totals.
    reason = when(is_late, col("sk_motivo_atraso")).alias("reason")
    by_reason = orders.groupBy("transportador", "ano", reason).agg(
        *_alias_columns(additive_measures)
    )
    top_reason = F.min(when(col("reason").isNotNull(), struct(-col("late"), "reason")))
    totals = {name: F.sum(name) for name in additive_measures} | {
        "top_reason_id": top_reason["reason"]
    }
    return (
        by_reason.groupBy("transportador", "ano")
        .agg(*_alias_columns(totals))
        .withColumns(
            {
                "days_late": safe_divide("days_late", "late"),
                "goods_value": col("goods_value").cast("decimal(24,2)"),
            }
        )
        .withColumnRenamed("days_late", "avg_days_late")
    )


def order_fill_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute fill rate and in-full counts of delivered orders by storage client and promise year.

    Units are matched per item, so a surplus of one item never offsets a shortfall of another.
    """
    silver = open_silver(spark, source)
    movements = silver.read("movimento_estoque", "ss", "item_id", "quantidade", "tipo")
    order_lines = silver.read("pedido_item").selectExpr(
        "ss", "item_id", "quantidade AS ordered"
    )
    issues = movements.filter("tipo = 'SAIDA' AND ss IS NOT NULL").drop("tipo")
    # Issued quantities are negative, so adding them to the ordered quantities gives the shortfall.
    shortfall = greatest(F.sum("ordered") + total("quantidade"), lit(0))
    orders = (
        union_all([order_lines, issues])
        .groupBy("ss", "item_id")
        .agg(F.sum("ordered").alias("ordered"), shortfall.alias("short"))
        .filter(col("ordered").isNotNull())
        .groupBy("ss")
        .agg(F.sum("ordered").alias("ordered"), F.sum("short").alias("short"))
    )
    has_valid_dates = is_in_calendar("dt_entrega") & is_in_calendar(
        "prazo_inicial_cliente"
    )
    storage_clients = silver.read("organizacao").filter(
        entry_count("tarifas_armazenagem") > 0
    )
    is_in_full = col("short") == 0
    ordered_units = F.sum("ordered")
    short_units = F.sum("short")
    group_keys = {
        "sk_cliente": col("organizacao_id"),
        "ano": F.year("prazo_inicial_cliente"),
    }
    measures = {
        "delivered": count("*"),
        "in_full": count_if(is_in_full),
        "on_time_in_full": count_if(is_in_full & is_on_time()),
        "ordered_units": ordered_units,
        "short_units": short_units,
        "fill_rate": when(
            ordered_units > 0, 1 - safe_divide(short_units, ordered_units)
        ),
    }
    return (
        orders.join(silver.read("entrega").filter(has_valid_dates), "ss")
        .join(silver.read("pedido", "ss", "organizacao_id"), "ss")
        .groupBy(*_alias_columns(group_keys))
        .agg(*_alias_columns(measures))
        .join(storage_clients.selectExpr("id AS sk_cliente"), "sk_cliente", "left_semi")
    )


def _aggregate_by_promise_year(star: Star, *group_keys: str) -> DataFrame:
    promised_date_col = "sk_data_prazo_cliente"
    return (
        star.orders(*group_keys, promised_date_col, *_OUTCOME_COLUMNS)
        .filter(key_in_calendar(promised_date_col))
        .groupBy(*group_keys, year_from_key(promised_date_col).alias("ano"))
        .agg(
            count("*").alias("promised"),
            count_if("fl_entregue").alias("delivered"),
            count_if("fl_no_prazo").alias("on_time"),
        )
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
