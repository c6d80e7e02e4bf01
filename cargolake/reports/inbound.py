"""Inbound reports: dock appointment reliability and receiving lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when, year

from cargolake.functions.dates import month_from_key, minutes_late, month_label
from cargolake.functions.lists import entry_count
from cargolake.functions.numbers import safe_divide, total
from cargolake.gold.inbound import explode_received_lines
from cargolake.gold.model import open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.reshape import union_all
from cargolake.silver.conformed import open_silver


def no_show_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the no-show rate and the count of status/timestamp mismatches per booking year."""
    recorded_status = col("status")
    derived_status = (
        when(col("dt_chegada").isNotNull(), "CONCLUIDO")
        .when(col("dt_cancelamento").isNotNull(), "CANCELADO")
        .otherwise("NO_SHOW")
    )
    no_shows = count_if(recorded_status == "NO_SHOW")
    appointments = open_silver(spark, source).read("agendamento")
    return appointments.groupBy(year("dt_cadastro").alias("ano")).agg(
        count("*").alias("appointments"),
        no_shows.alias("no_shows"),
        safe_divide(100 * no_shows, count("*")).alias("pct_no_show"),
        count_if(derived_status == "NO_SHOW").alias("derived_no_shows"),
        count_if(~recorded_status.eqNullSafe(derived_status)).alias(
            "status_mismatches"
        ),
    )


def supplier_performance(spark: SparkSession, source: str) -> DataFrame:
    """Summarize no-shows, incidents, arrival delays, value received and lead times per supplier."""
    silver = open_silver(spark, source)
    appointments = silver.read("agendamento")
    delay = minutes_late("dt_prevista_chegada", "dt_chegada")
    appointment_metrics = appointments.select(
        "fornecedor",
        col("id").alias("appointment"),
        (col("status") == "NO_SHOW").alias("no_show"),
        (entry_count("ocorrencias") > 0).alias("incident"),
        when(col("dt_chegada").isNotNull(), delay).alias("minutes_late"),
    )
    received_lines = explode_received_lines(
        silver,
        appointments.select("id", "organizacao_id", "fornecedor", "recebimentos"),
    ).select("fornecedor", "valor_recebido", "dias_recebimento", "dias_cota")
    # Appointments and lines have different grains, so union them to avoid join fan-out.
    return (
        union_all([appointment_metrics, received_lines])
        .groupBy("fornecedor")
        .agg(
            count("appointment").alias("appointments"),
            count_if("no_show").alias("no_shows"),
            count_if("incident").alias("with_incident"),
            safe_divide(count_if("no_show"), count("appointment")).alias(
                "no_show_rate"
            ),
            avg("minutes_late").alias("avg_minutes_late"),
            total("valor_recebido").cast("decimal(30,2)").alias("value_received"),
            avg("dias_recebimento").alias("avg_receiving_days"),
            avg("dias_cota").alias("avg_release_days"),
        )
    )


def receiving_lead_time(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute goods received and average receiving and release days per warehouse and month.

    Lines with no receiving date yet are grouped under a null month.
    """
    measures = (
        "ordem_recebimento",
        "quantidade",
        "m3_recebida",
        "dias_recebimento",
        "dias_cota",
    )
    return (
        open_star(spark, source, selection)
        .read("ft_recebimento", "sk_galpao", "sk_data_recebimento", *measures)
        .groupBy("sk_galpao", month_from_key("sk_data_recebimento").alias("ano_mes"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("ordem_recebimento").alias("receiving_orders"),
            F.sum("quantidade").alias("units"),
            F.sum("m3_recebida").alias("m3"),
            avg("dias_recebimento").alias("avg_receiving_days"),
            avg("dias_cota").alias("avg_release_days"),
        )
        .withColumn("ano_mes", month_label("ano_mes"))
    )
