"""Order lead time reports. Orders with an invalid timeline are excluded from all durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
    year,
)

from cargolake.domain.registry import read_code_lookup
from cargolake.domain.timeline import find_invalid_timelines, current_passages
from cargolake.functions.dates import (
    hours_between,
    is_in_calendar,
    month_from_key,
    month_label,
)
from cargolake.gold.model import open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.joins import broadcast_if_small, with_known_size
from cargolake.silver.conformed import open_silver
from cargolake.sources.tables import Tables

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def handling_lead_time(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute units issued and average handling and pickup wait days per warehouse and month."""
    has_invalid_timeline = col("fl_timeline_inconsistente")
    issues = open_star(spark, source, selection).read(
        "ft_saida",
        "sk_galpao",
        "sk_data_saida",
        "ss",
        "quantidade",
        "dias_manuseio",
        "dias_retirada",
        "fl_timeline_inconsistente",
    )
    return (
        issues.groupBy("sk_galpao", month_from_key("sk_data_saida").alias("ano_mes"))
        .agg(
            count("*").alias("issues"),
            count_distinct("ss").alias("pedidos"),
            F.sum("quantidade").alias("units"),
            count_if(has_invalid_timeline).alias("flagged_issues"),
            avg(when(~has_invalid_timeline, col("dias_manuseio"))).alias(
                "avg_handling_days"
            ),
            avg(when(~has_invalid_timeline, col("dias_retirada"))).alias(
                "avg_pickup_days"
            ),
        )
        .withColumn("ano_mes", month_label("ano_mes"))
    )


def phase_duration_sla(spark: SparkSession, source: str) -> DataFrame:
    """Count passages per phase and year against the SLA target and limit, to find bottlenecks.

    Durations are elapsed hours, since the source defines no business calendar.
    """
    hours = col("hours")
    outcome = (
        when(hours.isNull(), "still_open")
        .when(hours < 0, "negative")
        .when(hours > col("horas_uteis_limite"), "over_limit")
        .when(hours > col("horas_uteis_meta"), "over_target")
        .otherwise("within_target")
    )
    outcomes = ("still_open", "negative", "within_target", "over_target", "over_limit")
    return (
        _load_phase_durations(open_silver(spark, source))
        .withColumn("outcome", outcome)
        .groupBy("fase_id", "ano", "codigo")
        .agg(
            count("*").alias("passages"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
            avg(when(hours >= 0, hours)).alias("avg_hours"),
        )
    )


def phase_duration_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 hours of completed passages per phase and year."""
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = percentile_approx("hours", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        _load_phase_durations(open_silver(spark, source))
        .filter(col("hours") >= 0)
        .groupBy("fase_id", "ano")
        .agg(
            count("*").alias("passages"),
            F.max("hours").alias("max_hours"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _load_phase_durations(silver: Tables) -> DataFrame:
    """Load current passages with a known phase and valid order timeline, adding year and hours."""
    passages = silver.read(
        "pedido_fase", "ss", "fase_id", "dt_entrada", "dt_saida", "_carregado_em"
    )
    phases = read_code_lookup(
        silver,
        "fase",
        "id AS fase_id",
        "codigo",
        "horas_uteis_meta",
        "horas_uteis_limite",
    )
    invalid_orders = with_known_size(find_invalid_timelines(silver).select("ss"))
    return (
        current_passages(passages)
        .filter(is_in_calendar("dt_entrada"))
        .join(invalid_orders, "ss", "left_anti")
        .join(broadcast_if_small(phases), "fase_id")
        .withColumns(
            {
                "ano": year("dt_entrada"),
                "hours": hours_between("dt_entrada", "dt_saida"),
            }
        )
    )
