"""Derived order attributes: totals, promised delivery date and commercial region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    hour,
    lit,
    min_by,
    when,
)

from cargolake.domain.registry import (
    read_code_lookup,
    read_commercial_regions,
    with_code,
)
from cargolake.functions.business import CM3_PER_M3, unit_cm3
from cargolake.functions.dates import to_calendar_date, days_between
from cargolake.functions.numbers import coalesce_zero
from cargolake.operators.joins import broadcast_if_small, lookup_join
from cargolake.sources.lake import open_raw
from cargolake.sources.tables import Tables

# Modes with their own prices and transit times; all others default to part-load road freight.
DEDICATED_CLASS_MODES = ("RODO_LOT", "AEREO")
DEFAULT_TRANSPORT_CLASS = "RODO_FRAC"

# Handling starts the next day for orders placed at or after this hour.
CUT_OFF_HOUR = 13
DEFAULT_TRANSPORT_DAYS = 4
SAFETY_DAYS = 2


def with_transport_class(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add ``modal``, the transport class used to look up an order's price and transit time."""
    mode = col("modalidade")
    transport_class = when(mode.isin(*DEDICATED_CLASS_MODES), mode).otherwise(
        DEFAULT_TRANSPORT_CLASS
    )
    return with_code(orders, tables, "modalidade").withColumn("modal", transport_class)


def aggregate_order_lines(tables: Tables) -> DataFrame:
    """Sum order lines into exact totals per ``ss``. Unknown items add no weight or volume."""
    items = tables.read("item").select(
        col("id").alias("item_id"), "peso_kg", unit_cm3().alias("cm3")
    )
    units = col("quantidade")
    lines = lookup_join(
        tables.read("pedido_item"), items, "item_id", "left", spread_by="id"
    )
    return lines.groupBy("ss").agg(
        count("*").alias("line_count"),
        F.sum(units).alias("units"),
        count_if(col("valor_total").isNull()).alias("unpriced_lines"),
        F.sum("valor_total").alias("valor"),
        F.sum(units * col("peso_kg")).cast("decimal(30,3)").alias("peso_kg"),
        F.sum(units * col("cm3")).alias("cm3"),
    )


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's line count, units, value, weight and volume; zeros if it has no lines."""
    raw = open_raw(spark, source)
    metric_columns = ("line_count", "units", "unpriced_lines", "valor", "peso_kg")
    return (
        raw.read("pedido", "ss")
        .join(aggregate_order_lines(raw), "ss", "left")
        .select(
            "ss",
            *(coalesce_zero(name).alias(name) for name in metric_columns),
            (coalesce_zero("cm3").cast("double") / CM3_PER_M3).alias("m3"),
        )
    )


def promise_date(spark: SparkSession, source: str) -> DataFrame:
    """Compare each order's standard promised delivery date with the recorded one.

    The standard date is the order date plus the client's handling days, the transit time to the
    destination state and a safety margin.
    """
    raw = open_raw(spark, source)
    orders = raw.read(
        "pedido", "ss", "organizacao_id", "modalidade_id", "uf", "dt_solicitacao"
    )
    clients = raw.read("organizacao").selectExpr(
        "id AS organizacao_id", "dias_pre_corte"
    )
    transit_times = (
        read_code_lookup(raw, "sla_transporte", "id", "codigo AS modal", "uf", "valor")
        .groupBy("modal", "uf")
        .agg(min_by("valor", "id").cast("int").alias("transit_days"))
    )
    orders = lookup_join(orders, clients, "organizacao_id", "left", spread_by="ss")
    handling_days = col("dias_pre_corte") + (
        hour("dt_solicitacao") >= CUT_OFF_HOUR
    ).cast("int")
    transport_days = coalesce("transit_days", lit(DEFAULT_TRANSPORT_DAYS))
    standard_date = date_add(
        to_calendar_date("dt_solicitacao"), handling_days + transport_days + SAFETY_DAYS
    )
    return (
        with_transport_class(orders, raw)
        .join(broadcast_if_small(transit_times), ["modal", "uf"], "left")
        .join(raw.read("entrega", "ss", "prazo_inicial_cliente"), "ss", "left")
        .select(
            "ss",
            handling_days.alias("handling_days"),
            transport_days.alias("transport_days"),
            standard_date.alias("standard_promise"),
            col("prazo_inicial_cliente").alias("recorded_promise"),
            days_between(standard_date, "prazo_inicial_cliente").alias(
                "days_difference"
            ),
        )
    )


def order_commercial_region(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each order's region by town name, falling back to its state's most common region."""
    raw = open_raw(spark, source)
    regions = read_commercial_regions(raw)
    towns = read_code_lookup(
        raw, "municipio", "id", "nome AS cidade", "uf", "regiao_id"
    )
    towns = towns.join(regions, "regiao_id", "left_semi")
    region_by_town = towns.groupBy("cidade", "uf").agg(
        min_by("regiao_id", "id").alias("of_town")
    )
    region_by_state = towns.groupBy("uf").agg(
        F.mode("regiao_id", deterministic=True).alias("of_state")
    )
    matched_by = (
        when(col("of_town").isNotNull(), "TOWN")
        .when(col("of_state").isNotNull(), "STATE")
        .otherwise("NONE")
    )
    return (
        raw.read("pedido", "ss", "cidade", "uf")
        .join(broadcast_if_small(region_by_town), ["cidade", "uf"], "left")
        .join(broadcast_if_small(region_by_state), "uf", "left")
        .withColumn("regiao_id", coalesce("of_town", "of_state"))
        .join(regions, "regiao_id", "left")
        .select("ss", "regiao_id", "regiao_comercial", matched_by.alias("matched_by"))
    )
