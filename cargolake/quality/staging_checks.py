"""Staging validation: check that incoming data falls within the expected business ranges.

Runs before any layer is built, so that a truncated or duplicated extract is caught at ingestion.
Every check function accepts ``bands`` to override the default thresholds by check name.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    month,
    when,
    year,
)

from cargolake.domain.registry import latest_parameter, with_code
from cargolake.functions.business import (
    freight_icms,
    is_cost,
    is_freight,
    is_on_time,
    is_storage,
)
from cargolake.functions.dates import to_calendar_date, is_in_calendar
from cargolake.functions.numbers import (
    coalesce_zero,
    safe_divide,
    share,
    sum_where,
    total,
)
from cargolake.operators.checks import evaluate_checks, with_approval_status
from cargolake.operators.reshape import measure, union_all
from cargolake.policy import (
    DELIVERY_PHASE,
    REVENUE_TAX,
    SPACE_COST,
    STANDARD_REVENUE_TAX,
    STANDARD_SPACE_COST,
    TRANSPORT_COSTS,
)
from cargolake.quality.bands import (
    FLOW_BANDS,
    MARGIN_BANDS,
    OTIF_BANDS,
    VOLUME_BANDS,
    Bands,
    apply_band_overrides,
)
from cargolake.sources.lake import open_raw
from cargolake.sources.tables import Tables

# Minimum deliveries per year for a client's on-time rate to be meaningful.
_MIN_CLIENT_ORDERS = 100

# Source systems encode missing dates as values at or beyond these bounds.
_EARLY_SENTINEL = date(1900, 1, 1)
_LATE_SENTINEL = date(2030, 1, 1)

# The phase required for every order, and the two optional phases.
_MONITORED_PHASES = ("EA", "DC", "EX")


def staging_checks_volume(
    spark: SparkSession, source: str | Tables, bands: Bands | None = None
) -> DataFrame:
    """Check average monthly orders by year, order line counts and the top five clients' share."""
    raw = open_raw(spark, source)
    orders = raw.read("pedido")
    avg_monthly_orders = (
        orders.groupBy(year("dt_solicitacao").alias("ano"), month("dt_solicitacao"))
        .count()
        .groupBy(concat(lit("orders_per_month_"), "ano").alias("check_name"))
        .agg(avg("count").alias("observed"))
    )
    line_metrics = measure(
        raw.read("pedido_item").groupBy("ss").count(),
        {"lines_per_order": coalesce_zero(avg("count")), "total_lines": total("count")},
        "observed",
    )
    top_clients = (
        orders.groupBy("organizacao_id").count().orderBy(desc("count")).limit(5)
    )
    top_share = coalesce_zero(safe_divide(F.sum("count"), _row_count(orders)))
    concentration = measure(top_clients, {"top5_client_share": top_share}, "observed")
    return evaluate_checks(
        union_all([avg_monthly_orders, line_metrics, concentration]),
        apply_band_overrides(VOLUME_BANDS, bands),
    )


def staging_checks_otif(
    spark: SparkSession, source: str | Tables, bands: Bands | None = None
) -> DataFrame:
    """Check the on-time rate by request year, and the lowest among high-volume clients in 2020."""
    raw = open_raw(spark, source)
    delivery_outcomes = (
        raw.read("entrega")
        .filter(is_in_calendar("dt_entrega") & col("prazo_inicial_cliente").isNotNull())
        .select("ss", is_on_time().alias("on_time"))
    )
    client_year_counts = (
        raw.read("pedido")
        .join(delivery_outcomes, "ss")
        .groupBy("organizacao_id", year("dt_solicitacao").alias("ano"))
        .agg(count("*").alias("orders"), count_if("on_time").alias("on_time"))
    )
    eligible_client_otif = when(
        col("orders") >= _MIN_CLIENT_ORDERS, safe_divide("on_time", "orders")
    )
    metrics = (
        client_year_counts.groupBy("ano")
        .agg(
            safe_divide(F.sum("on_time"), F.sum("orders")).alias("otif"),
            F.min(eligible_client_otif).alias("worst_client_otif"),
        )
        .unpivot("ano", None, "kind", "observed")
        .select(concat_ws("_", "kind", "ano").alias("check_name"), "observed")
    )
    return evaluate_checks(metrics, apply_band_overrides(OTIF_BANDS, bands))


def staging_checks_flow(
    spark: SparkSession, source: str | Tables, bands: Bands | None = None
) -> DataFrame:
    """Check the share of orders reaching each monitored phase and the rates of known defects.

    Unusually low defect rates also fail, as they indicate that the extract was filtered upstream.
    """
    raw = open_raw(spark, source)
    orders = raw.read("pedido", "ss", "fase_id")
    deliveries = raw.read("entrega")
    order_count = _row_count(orders)

    phase_flags = (
        with_code(raw.read("pedido_fase", "ss", "fase_id"), raw, "fase")
        .filter(col("fase").isin(*_MONITORED_PHASES))
        .groupBy("ss")
        .agg(*(bool_or(col("fase") == code).alias(code) for code in _MONITORED_PHASES))
    )
    phase_rates = {
        f"phase_{code.lower()}": safe_divide(count_if(code), order_count)
        for code in _MONITORED_PHASES
    }

    orders_with_lines = (
        raw.read("pedido_item", "ss").distinct().withColumn("has_lines", lit(True))
    )
    enriched_orders = (
        with_code(orders, raw, "fase")
        .join(deliveries.select("ss", "dt_entrega"), "ss", "left")
        .join(orders_with_lines, "ss", "left")
    )
    is_delivery_phase = col("fase") == DELIVERY_PHASE
    completeness = {
        "ec_with_delivery": share(
            when(is_delivery_phase, col("dt_entrega").isNotNull())
        ),
        "order_without_lines": share(col("has_lines").isNull()),
    }

    delivery_date = to_calendar_date("dt_entrega")
    is_sentinel = (delivery_date <= lit(_EARLY_SENTINEL)) | (
        delivery_date >= lit(_LATE_SENTINEL)
    )
    metric_specs = [
        (phase_flags, phase_rates),
        (enriched_orders, completeness),
        (deliveries, {"sentinel_dates": share(is_sentinel)}),
        (raw.read("agendamento"), {"no_arrival": share(col("dt_chegada").isNull())}),
        (
            raw.read("item"),
            {"item_without_value": share(col("valor_unitario").isNull())},
        ),
    ]
    metrics = union_all(
        measure(df, aggregates, "observed") for df, aggregates in metric_specs
    )
    return evaluate_checks(metrics, apply_band_overrides(FLOW_BANDS, bands))


def staging_checks_margin(
    spark: SparkSession, source: str | Tables, bands: Bands | None = None
) -> DataFrame:
    """Check the all-time transport and storage contribution margins computed from raw postings."""
    raw = open_raw(spark, source)
    tax_rate = coalesce(latest_parameter(raw, REVENUE_TAX), lit(STANDARD_REVENUE_TAX))
    cost_per_m3 = coalesce(latest_parameter(raw, SPACE_COST), lit(STANDARD_SPACE_COST))
    occupied_m3 = raw.read("estoque_snapshot").agg(total("m3_ocupado")).scalar()

    def compute_margin(invoice_filter: Column, deductions: Column) -> Column:
        revenue = sum_where(invoice_filter, "valor")
        return when(
            revenue > 0, safe_divide(revenue * (1 - tax_rate) - deductions, revenue)
        )

    icms = coalesce_zero(sum_where(is_freight(), freight_icms()))
    transport_cost = coalesce_zero(sum_where(is_cost(*TRANSPORT_COSTS), "valor"))
    margins = {
        "margin_transport": compute_margin(is_freight(), icms + transport_cost),
        "margin_storage": compute_margin(
            is_storage(), (occupied_m3 * cost_per_m3).cast("double")
        ),
    }
    metrics = measure(raw.read("lancamento"), margins, "observed")
    return evaluate_checks(metrics, apply_band_overrides(MARGIN_BANDS, bands))


def staging_ruler(
    spark: SparkSession, source: str | Tables, bands: Bands | None = None
) -> DataFrame:
    """Run all 28 staging checks in one report. ``approved`` is true if every check passed."""
    checks_by_family = {
        "volume": staging_checks_volume,
        "otif": staging_checks_otif,
        "flow": staging_checks_flow,
        "margin": staging_checks_margin,
    }
    report = union_all(
        run_checks(spark, source, bands).select(lit(family).alias("family"), "*")
        for family, run_checks in checks_by_family.items()
    )
    return with_approval_status(report)


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
