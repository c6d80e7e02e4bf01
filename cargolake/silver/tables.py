"""Jobs that rebuild a single silver table.

Each job reads the raw tables at ``source``, overwrites the silver table in ``lake`` and returns
the stored key columns and the columns involved in its cleaning rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cargolake.silver.conformed import ConformedTables
from cargolake.sources.lake import Lake, open_raw


def silver_pedido(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild orders, flagging out-of-sequence phases without attempting to correct them."""
    return _rebuild_table(spark, source, lake, "pedido").select(
        "ss", "organizacao_id", "dt_solicitacao", "fase_id", "fl_timeline_inconsistente"
    )


def silver_entrega(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild deliveries, nulling invalid dates that would otherwise count as early or late."""
    return _rebuild_table(spark, source, lake, "entrega").select(
        "ss",
        "prazo_inicial_cliente",
        "dt_entrega",
        "dt_entrega_original",
        "fl_data_entrega_invalida",
    )


def silver_item(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild items, flagging missing prices and dropping all-null columns."""
    conformed = ConformedTables(open_raw(spark, source))
    silver = Lake(spark, lake).silver
    silver.write("item", conformed.read_as_found("item"))
    items_df = silver.read(
        "item",
        "id",
        "organizacao_id",
        "cod_item",
        "valor_unitario",
        "fl_sem_valor_unitario",
    )
    dropped_columns = ",".join(conformed.evidence.dead_item_columns)
    return items_df.withColumn("dropped_columns", lit(dropped_columns))


def silver_lote(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Rebuild lots, nulling implausible expiry dates. Lots that have simply expired are valid."""
    return _rebuild_table(spark, source, lake, "lote")


def silver_movimento_estoque(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild stock movements, flagging items whose ledger differs from the official snapshot."""
    return _rebuild_table(spark, source, lake, "movimento_estoque").select(
        "id", "item_id", "tipo", "quantidade", "fl_razao_nao_concilia"
    )


def silver_lancamento(
    spark: SparkSession, source: str, lake: str | None = None
) -> DataFrame:
    """Rebuild invoices and costs, flagging nominal freight and nulling invalid cost dates."""
    return _rebuild_table(spark, source, lake, "lancamento").select(
        "id",
        "tipo",
        "valor",
        "competencia",
        "dt_lancamento",
        "competencia_original",
        "dt_lancamento_original",
        "fl_frete_simbolico",
        "fl_competencia_invalida",
    )


def _rebuild_table(
    spark: SparkSession, source: str, lake: str | None, name: str
) -> DataFrame:
    silver = Lake(spark, lake).silver
    silver.write(name, ConformedTables(open_raw(spark, source)).read_as_found(name))
    return silver.read(name)
