"""Gold layer validation: row and revenue reconciliation, referential integrity and KPI ranges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from cargolake.functions.business import is_freight, is_storage
from cargolake.functions.dates import year_from_key
from cargolake.functions.numbers import safe_divide, sum_where, total
from cargolake.gold.build import get_or_build_lake
from cargolake.gold.dimensions import STORAGE, TRANSPORT, key_column
from cargolake.gold.model import Star, open_star
from cargolake.operators.checks import Band, evaluate_checks, with_approval_status
from cargolake.operators.constraints import ForeignKey, check_foreign_keys
from cargolake.operators.reshape import measure, union_all
from cargolake.policy import CALENDAR_END, FIRST_TRADING_YEAR, INVALID_DATE_KEY
from cargolake.quality.bands import INDICATOR_BANDS, Bands, apply_band_overrides
from cargolake.sources.lake import Lake

MANDATORY_KEYS = (
    ForeignKey("ft_tracking", "sk_cliente", "dim_cliente"),
    ForeignKey("ft_tracking", "sk_item", "dim_item"),
    ForeignKey("ft_tracking", "sk_data_solicitacao", "dim_data"),
    ForeignKey("ft_estoque_foto", "sk_galpao", "dim_galpao"),
    ForeignKey("ft_frete", "sk_faixa_peso", "dim_faixa_peso"),
    ForeignKey("ft_frete", "sk_meta_frete", "dim_meta_frete"),
    ForeignKey("ft_mc_operacao", "sk_tipo_operacao", "dim_tipo_operacao"),
    ForeignKey("ft_mc_operacao", "sk_competencia", "dim_data"),
)

_TRADING_YEARS = range(FIRST_TRADING_YEAR, CALENDAR_END.year + 1)


def gold_checks_conservation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts, order counts and revenue (rounded to whole units) against silver."""
    star = open_star(spark, source)
    silver = star.silver
    row_count = count("*")
    operation_type = col("sk_tipo_operacao")
    gold_metrics = [
        (
            star.read("ft_tracking", "ss").groupBy("ss").count(),
            {"tracking_rows": total("count"), "tracking_orders": row_count},
        ),
        (star.read("ft_estoque_foto", "id"), {"snapshot_rows": row_count}),
        (
            star.read("ft_frete", "valor_frete_icms"),
            {"freight_revenue": _whole(F.sum("valor_frete_icms"))},
        ),
        (
            star.read("ft_mc_operacao", "sk_tipo_operacao", "receita"),
            {
                "margin_transport_revenue": _whole(
                    sum_where(operation_type == TRANSPORT, "receita")
                ),
                "margin_storage_revenue": _whole(
                    sum_where(operation_type == STORAGE, "receita")
                ),
            },
        ),
    ]
    freight_revenue = _whole(sum_where(is_freight(), "valor"))
    silver_metrics = [
        (silver.read("pedido_item", "id"), {"tracking_rows": row_count}),
        (silver.read("pedido", "ss"), {"tracking_orders": row_count}),
        (silver.read("estoque_snapshot", "id"), {"snapshot_rows": row_count}),
        (
            silver.read("lancamento", "tipo", "valor"),
            {
                "freight_revenue": freight_revenue,
                "margin_transport_revenue": freight_revenue,
                "margin_storage_revenue": _whole(sum_where(is_storage(), "valor")),
            },
        ),
    ]
    layers = {"gold_value": gold_metrics, "silver_value": silver_metrics}
    metrics = union_all(
        measure(df, aggregates, column)
        for column, layer_metrics in layers.items()
        for df, aggregates in layer_metrics
    )
    comparison = metrics.groupBy("check_name").agg(
        *(F.max(column).alias(column) for column in layers)
    )
    values_match = col("gold_value") == col("silver_value")
    return comparison.withColumn("ok", coalesce(values_match, lit(False)))


def gold_checks_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check each foreign key's dimension match rate. Unmatched fact rows drop out of dashboards."""
    star = open_star(spark, source)
    dimensions = dict.fromkeys(key.target for key in MANDATORY_KEYS)
    dimension_keys = {name: star.read(name, key_column(name)) for name in dimensions}
    row_count = col("row_count")
    unresolved_count = col("null_rows") + col("dangling")
    return check_foreign_keys(star, MANDATORY_KEYS, dimension_keys).select(
        "check_name",
        row_count.alias("fact_rows"),
        unresolved_count.alias("unresolved"),
        safe_divide(row_count - unresolved_count, row_count).alias("observed"),
        ((row_count > 0) & (unresolved_count == 0)).alias("ok"),
    )


def gold_checks_indicators(
    spark: SparkSession,
    source: str,
    bands: Bands | None = None,
    invalid_rows: int | None = None,
) -> DataFrame:
    """Check the on-time rates, margins and partition years of the fact tables.

    ``invalid_rows`` overrides the expected count of margin rows with the invalid date key.
    """
    star = open_star(spark, source)
    thresholds = apply_band_overrides(INDICATOR_BANDS, bands)
    if invalid_rows is not None:
        thresholds["invalid_member_rows"] = Band(invalid_rows, invalid_rows)
    return evaluate_checks(
        union_all([_service_measures(star), _margin_measures(star)]), thresholds
    )


def validate_gold(
    lake: Lake, bands: Bands | None = None, invalid_rows: int | None = None
) -> DataFrame:
    """Run all 26 checks on stored gold against stored silver and report each with its bounds.

    ``approved`` is true if every check passed.
    """
    lake.silver.completed(accept_failed=True)
    lake.gold.completed()
    silver_value = col("silver_value")
    checks_by_family = {
        "conservation": gold_checks_conservation(lake.spark, lake.path).withColumns(
            {"observed": col("gold_value"), "lo": silver_value, "hi": silver_value}
        ),
        "keys": gold_checks_keys(lake.spark, lake.path).selectExpr(
            "*", "1 AS lo", "1 AS hi"
        ),
        "indicators": gold_checks_indicators(
            lake.spark, lake.path, bands, invalid_rows
        ),
    }
    numeric_columns = [col(name).cast("double") for name in ("observed", "lo", "hi")]
    report = union_all(
        checks.select(lit(family).alias("family"), "check_name", *numeric_columns, "ok")
        for family, checks in checks_by_family.items()
    )
    return with_approval_status(report)


def gold_ruler(
    spark: SparkSession,
    source: str,
    bands: Bands | None = None,
    invalid_rows: int | None = None,
) -> DataFrame:
    """Validate the gold layer of ``source`` with all 26 checks.

    If ``source`` is a staging directory, the lake is built first so that the checks run against
    the files that will be published.
    """
    return validate_gold(get_or_build_lake(spark, source), bands, invalid_rows).drop(
        "lo", "hi"
    )


def _service_measures(star: Star) -> DataFrame:
    yearly_counts = (
        star.orders("ano", "sk_data_prazo_cliente", "fl_entregue", "fl_no_prazo")
        .groupBy("ano", year_from_key("sk_data_prazo_cliente").alias("promise_year"))
        .agg(
            count_if("fl_entregue").alias("delivered"),
            count_if("fl_no_prazo").alias("kept"),
        )
    )

    def compute_otif(year: int) -> Column:
        is_due_in_year = col("promise_year") == year
        return safe_divide(
            sum_where(is_due_in_year, "kept"), sum_where(is_due_in_year, "delivered")
        )

    otif_rates = {f"promise_otif_{year}": compute_otif(year) for year in _TRADING_YEARS}
    return measure(
        yearly_counts,
        {**otif_rates, "tracking_years": count_distinct("ano")},
        "observed",
    )


def _margin_measures(star: Star) -> DataFrame:
    def compute_margin(operation_type: int) -> Column:
        matches_type = col("sk_tipo_operacao") == operation_type
        return safe_divide(
            sum_where(matches_type, "mc"), sum_where(matches_type, "receita")
        )

    year = col("ano")
    return measure(
        star.read("ft_mc_operacao", "sk_tipo_operacao", "receita", "mc", "ano"),
        {
            "fact_margin_transport": compute_margin(TRANSPORT),
            "fact_margin_storage": compute_margin(STORAGE),
            "phantom_rows": count_if(~year.isin(INVALID_DATE_KEY, *_TRADING_YEARS)),
            "invalid_member_rows": count_if(year == INVALID_DATE_KEY),
        },
        "observed",
    )


def _whole(amount: Column) -> Column:
    return F.round(amount).cast("bigint")
