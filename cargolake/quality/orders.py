"""Data quality checks on raw orders, order phases and deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
)

from cargolake.domain.registry import with_code
from cargolake.domain.timeline import find_invalid_timelines
from cargolake.functions.business import is_on_time
from cargolake.functions.dates import to_calendar_date, is_in_calendar
from cargolake.functions.lists import entry_count
from cargolake.functions.numbers import coalesce_zero, safe_divide, sum_where, total
from cargolake.operators.reshape import count_violations, measure, union_all
from cargolake.policy import CALENDAR_END, DELIVERY_PHASE, PICKUP_MODE
from cargolake.sources.lake import open_raw
from cargolake.sources.literals import literal_table


def impossible_delivery_dates(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries per date outside the calendar range. High counts suggest sentinel dates."""
    deliveries = open_raw(spark, source).read("entrega")
    non_null_count = deliveries.agg(count("dt_entrega")).scalar()
    return (
        deliveries.filter(~is_in_calendar("dt_entrega"))
        .groupBy(to_calendar_date("dt_entrega").alias("delivery_day"))
        .agg(count("*").alias("deliveries"))
        .withColumn("pct", safe_divide(100 * col("deliveries"), non_null_count))
    )


def delivery_completeness_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count deliveries with no promised date, late without a delay reason, or on time with one.

    Far-future dates would also look like unexplained delays, so they are counted separately.
    """
    has_valid_date = is_in_calendar("dt_entrega")
    on_time = is_on_time()
    has_delay_reason = col("motivo_atraso_id").isNotNull()
    return count_violations(
        open_raw(spark, source).read("entrega"),
        {
            "no_promise": has_valid_date & col("prazo_inicial_cliente").isNull(),
            "late_without_reason": has_valid_date & ~on_time & ~has_delay_reason,
            "on_time_with_reason": has_valid_date & on_time & has_delay_reason,
            "future_date_without_reason": (
                to_calendar_date("dt_entrega") > lit(CALENDAR_END)
            )
            & ~has_delay_reason,
        },
    )


def order_flow_checks(spark: SparkSession, source: str) -> DataFrame:
    """Count inconsistencies between orders, tax invoices, manifests and deliveries."""
    raw = open_raw(spark, source)
    orders = raw.read("pedido").select(
        "ss",
        "fase_id",
        "modalidade_id",
        entry_count("notas").alias("notes"),
        entry_count("minutas").alias("manifests"),
    )
    orders = with_code(with_code(orders, raw, "fase"), raw, "modalidade")
    deliveries = raw.read("entrega").select("ss", lit(True).alias("delivery"))
    has_delivery = col("delivery").isNotNull()
    is_pickup = col("modalidade") == PICKUP_MODE
    return measure(
        orders.join(deliveries, "ss", "full"),
        {
            "finished_without_delivery": count_if(
                (col("fase") == DELIVERY_PHASE) & ~has_delivery
            ),
            "delivery_without_note": count_if(
                has_delivery & (coalesce_zero("notes") == 0)
            ),
            "shipped_without_manifest": count_if(
                has_delivery & ~is_pickup & (col("manifests") == 0)
            ),
            "pickup_on_manifest": coalesce_zero(sum_where(is_pickup, "manifests")),
        },
        "violations",
    )


def phase_order_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count phases entered before their predecessor by phase code, with a null code for the total.

    Violations are attributed to an invalid delivery date if present, and otherwise to backdating.
    """
    raw = open_raw(spark, source)
    date_validity = raw.read("entrega").select(
        "ss", is_in_calendar("dt_entrega").alias("credible")
    )
    # Each order yields one row per distinct out-of-order phase, plus a null code for the total.
    codes = array_append(array_distinct("early_phases"), lit(None).cast("string"))
    code = col("codigo")
    violation_count = size(
        F.filter("early_phases", lambda phase: code.isNull() | (phase == code))
    )
    violations = (
        find_invalid_timelines(raw)
        .join(date_validity, "ss", "left")
        .withColumn("codigo", explode(codes))
        .select("codigo", "ss", "credible", violation_count.alias("repeats"))
    )
    total_placeholder = literal_table(spark, "codigo string", [(None,)])
    return (
        union_all([violations, total_placeholder])
        .groupBy("codigo")
        .agg(
            total("repeats").alias("violations"),
            count("ss").alias("affected_orders"),
            count_if(~col("credible")).alias("with_impossible_date"),
            count_if("credible").alias("with_plausible_date"),
        )
    )
