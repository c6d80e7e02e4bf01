"""Table profiling: row counts, date ranges and column statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cargolake.operators.profile import profile
from cargolake.operators.reshape import union_all
from cargolake.session import run_concurrently
from cargolake.sources.lake import open_raw
from cargolake.sources.schemas import STAGING_TABLES

# The column used to determine each table's date range.
MAIN_DATE_COLUMNS = {
    "organizacao": "dt_inicio_contrato",
    "pedido": "dt_solicitacao",
    "pedido_fase": "dt_entrada",
    "entrega": "dt_entrega",
    "agendamento": "dt_cadastro",
    "movimento_estoque": "dt_movimento",
    "estoque_snapshot": "dt_foto",
    "lancamento": "competencia",
}


def table_census(
    spark: SparkSession, source: str, tables: Collection[str] = STAGING_TABLES
) -> DataFrame:
    """Return each table's row count and date range to expose empty tables and implausible dates."""
    raw = open_raw(spark, source)
    return union_all(
        raw.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(*) = 0 AS is_empty",
            f"CAST(min({MAIN_DATE_COLUMNS.get(name, 'NULL')}) AS date) AS first_day",
            f"CAST(max({MAIN_DATE_COLUMNS.get(name, 'NULL')}) AS date) AS last_day",
        )
        for name in tables
    )


def column_profile(
    spark: SparkSession,
    source: str,
    tables: Collection[str] = ("item", "pedido", "movimento_estoque"),
) -> DataFrame:
    """Profile each scalar column: exact null count, min and max, and approximate distinct count."""
    raw = open_raw(spark, source)

    def profile_table(name: str) -> DataFrame:
        return profile(raw.read_as_found(name)).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(run_concurrently(spark, profile_table, tables))
