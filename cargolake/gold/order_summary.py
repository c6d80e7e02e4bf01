"""The tracking fact pre-aggregated to order grain, so delivery reports can skip the aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from cargolake.functions.lists import entry_count
from cargolake.functions.numbers import total
from cargolake.gold.model import ORDER_SUMMARY, Star, open_star
from cargolake.sources.lake import Lake
from cargolake.sources.scratch import temporary_steps

# Fact columns that are constant across all lines of an order.
_PASSTHROUGH_COLUMNS = """
    ss sk_data_solicitacao sk_data_prazo_cliente sk_data_entrega sk_cliente sk_geografia
    sk_modalidade transportador sk_veiculo sk_motivo_atraso fl_entregue fl_no_prazo fl_ocorrencia
    fl_reentrega fl_devolucao fl_timeline_inconsistente dias_atraso
""".split()


@temporary_steps()
def order_delivery_summary(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Write line and tax note totals per tracked order and reconcile them against the fact.

    The table is written to the ``marts`` folder of ``lake``. If that lake is also the source, its
    delivery reports use the summary until the fact is rewritten.
    """
    star = open_star(spark, source)
    marts = Lake(spark, lake).marts
    gold = Lake(spark, source).gold
    manifest = marts.begin_build()
    version = gold.version("ft_tracking")
    marts.write(ORDER_SUMMARY, _build_order_summary(star), partition_by="ano")

    summary = marts.read(ORDER_SUMMARY)
    lines = star.read("ft_tracking", "ss", "valor_item")
    summary_totals = summary.agg(
        count("*"), total("line_count"), F.sum("goods_value")
    ).first()
    fact_totals = lines.agg(
        count_distinct("ss"), count("*"), F.sum("valor_item")
    ).first()
    metrics = dict(
        zip(
            ("orders", "lines", "goods_value"),
            zip(fact_totals, summary_totals),
            strict=True,
        )
    )
    manifest.close(
        summary_totals == fact_totals,
        tracking_version=version,
        fact_and_summary=metrics,
    )
    return marts.completed().read(ORDER_SUMMARY)


def _build_order_summary(star: Star) -> DataFrame:
    money_type = "decimal(24,2)"
    orders = star.orders(
        *_PASSTHROUGH_COLUMNS[1:], "line_count", "quantidade", "valor_item", "ano"
    )
    amounts = array_compact("notas.valor")
    note_total = aggregate(
        amounts, lit(0).cast(money_type), lambda acc, x: (acc + x).cast(money_type)
    )
    notes = star.silver.read("pedido", "ss", "notas").select(
        "ss",
        entry_count("notas").cast("bigint").alias("note_count"),
        when(array_size(amounts) > 0, note_total).alias("note_value"),
    )
    return orders.join(notes, "ss", "left").select(
        *_PASSTHROUGH_COLUMNS,
        "line_count",
        col("quantidade").alias("units"),
        col("valor_item").cast(money_type).alias("goods_value"),
        "note_count",
        "note_value",
        "ano",
    )
