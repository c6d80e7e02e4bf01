"""Jobs that rebuild individual gold tables.

Each job derives its table from ``source`` (a staging folder or a lake), overwrites it in ``lake``
and returns the stored table. Facts reuse the vehicle and supplier keys already in ``lake``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cargolake.gold.build import write_table
from cargolake.gold.dimensions import key_column
from cargolake.gold.keys import extend_stored_dimensions
from cargolake.gold.model import FACTS, DerivedStar
from cargolake.operators.reshape import union_all
from cargolake.policy import TODAY
from cargolake.session import run_concurrently
from cargolake.silver.conformed import open_silver
from cargolake.sources.lake import Lake
from cargolake.sources.scratch import temporary_steps

_SMALL_DIMENSIONS = (
    "dim_modalidade",
    "dim_fase",
    "dim_transportador",
    "dim_motivo_atraso",
    "dim_tipo_operacao",
    "dim_faixa_peso",
    "dim_meta_frete",
)


def dim_data(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the date dimension, including a placeholder member for nulled dates."""
    return _rebuild_table(spark, source, lake, "dim_data")


def dim_cliente(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the client dimension, excluding the bases and head office in its source table."""
    return _rebuild_table(spark, source, lake, "dim_cliente")


def dim_item(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the item dimension with owner code, unit volume and missing-price flag."""
    return _rebuild_table(spark, source, lake, "dim_item")


def dim_geografia(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the geography dimension: towns with their state and commercial region."""
    return _rebuild_table(spark, source, lake, "dim_geografia")


def dim_galpao(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the warehouse dimension with owner and town."""
    return _rebuild_table(spark, source, lake, "dim_galpao")


def dim_veiculo(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the vehicle dimension from manifests and appointments. New types may shift keys."""
    return _rebuild_table(spark, source, lake, "dim_veiculo")


def dim_fornecedor(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the supplier dimension from appointments. New names may shift keys."""
    return _rebuild_table(spark, source, lake, "dim_fornecedor")


def dim_small_lookups(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the seven lookup dimensions as separate tables and return their union.

    The result includes only descriptions that come from the source.
    """
    star = DerivedStar(open_silver(spark, source))
    gold = Lake(spark, lake).gold

    def rebuild_dimension(name: str) -> DataFrame:
        return (
            write_table(star, gold, name)
            .withColumns(
                {"dimension": lit(name), "sk": col(key_column(name)).cast("bigint")}
            )
            .withColumnsRenamed(
                {"tipo_destino": "codigo", "regiao_comercial": "descricao"}
            )
        )

    return union_all(
        run_concurrently(spark, rebuild_dimension, _SMALL_DIMENSIONS)
    ).select(
        "dimension",
        "sk",
        "codigo",
        when(col("dimension") != "dim_tipo_operacao", col("descricao")).alias(
            "descricao"
        ),
        "ordem",
        "fl_esporadica",
        "peso_min",
        "peso_max",
        "target_rs_kg",
    )


def ft_tracking(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the order line fact with promised and delivery dates, service flags and days late."""
    return _rebuild_table(spark, source, lake, "ft_tracking")


def ft_saida(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the stock issue fact with each order's days in handling and awaiting pick-up."""
    return _rebuild_table(spark, source, lake, "ft_saida")


def ft_recebimento(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the receipt line fact with value, volume and lead times."""
    return _rebuild_table(spark, source, lake, "ft_recebimento")


def ft_agendamento(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the inbound appointment fact with outcome, minutes late and value received."""
    return _rebuild_table(spark, source, lake, "ft_agendamento")


def ft_estoque_foto(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the stock snapshot fact with storage cost and a damage flag."""
    return _rebuild_table(spark, source, lake, "ft_estoque_foto")


def ft_validade(
    spark: SparkSession, source: str, lake: str | None = None, today: date = TODAY
) -> DataFrame:
    """Rebuild the lot expiry fact with days to expiry as of ``today`` and item stock balance."""
    return _rebuild_table(spark, source, lake, "ft_validade", today)


def ft_inventario(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the stock-take fact with duration and a completion flag."""
    return _rebuild_table(spark, source, lake, "ft_inventario")


def ft_frete(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild the freight invoice fact with weight band, target price, carrier and goods moved."""
    return _rebuild_table(spark, source, lake, "ft_frete")


def ft_mc_operacao(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the contribution margin fact for freight invoices, returns and storage invoices."""
    return _rebuild_table(spark, source, lake, "ft_mc_operacao")


def ft_armazenagem_cobranca(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild the storage invoice fact, comparing each invoice with its month's tariff."""
    return _rebuild_table(spark, source, lake, "ft_armazenagem_cobranca")


@temporary_steps()
def _rebuild_table(
    spark: SparkSession, source: str, lake: str | None, name: str, today: date = TODAY
) -> DataFrame:
    silver = open_silver(spark, source)
    gold = Lake(spark, lake).gold
    dimensions = extend_stored_dimensions(silver, gold, name) if name in FACTS else {}
    return write_table(DerivedStar(silver, today, dimensions), gold, name)
