"""Ingest the text file feeds: organizations and postings (invoices and costs)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim, year
from pyspark.sql.types import StructType

from cargolake.bronze.extract import with_lineage
from cargolake.sources.lake import Layer
from cargolake.sources.manifest import Manifest
from cargolake.sources.schemas import staging_schema
from cargolake.sources.text import read_csv, read_json_lines

CLIENT_FEED_COLUMNS = (
    "id",
    "sigla",
    "razao_social",
    "nome_fantasia",
    "cnpj",
    "tipo_parceria",
    "porte",
    "segmento",
    "fl_entrega_agendada",
    "otif_contratual",
    "dt_inicio_contrato",
    "dt_cancelamento",
    "ativo",
)
_CONTRACT_COLUMNS = ("porte", "fl_entrega_agendada", "otif_contratual")
NETWORK_FEED_COLUMNS = tuple(
    name for name in CLIENT_FEED_COLUMNS if name not in _CONTRACT_COLUMNS
)


class RowCountMismatchError(RuntimeError):
    """Raised when the ingested table's row count differs from the feed's record count."""


def load_organizations(client_feed: str, network_feed: str, target: Layer) -> DataFrame:
    """Union the two organization CSV feeds into the typed table ``organizacao_parceira``.

    The client feed is loaded in full. The operator's network feed has no contract columns and is
    filtered to partner bases, since the head office is not a partner.
    """
    schema = staging_schema("organizacao")

    def read_feed(path: str, columns: tuple[str, ...]) -> DataFrame:
        return read_csv(
            target.spark, path, StructType([schema[name] for name in columns])
        )

    clients = read_feed(client_feed, CLIENT_FEED_COLUMNS)
    bases = read_feed(network_feed, NETWORK_FEED_COLUMNS).filter(
        col("tipo_parceria") == "BASE"
    )
    target.write(
        "organizacao_parceira", clients.unionByName(bases, allowMissingColumns=True)
    )
    return target.read("organizacao_parceira")


def ingest_postings(feed_path: str, bronze: Layer) -> DataFrame:
    """Ingest a JSON Lines feed of invoices and costs into ``lancamento`` without precision loss.

    Returns control totals of the written table by ``tipo`` and year, for financial reconciliation.
    Raises :class:`RowCountMismatchError` if the table and feed row counts differ.
    """
    spark = bronze.spark
    manifest = Manifest(spark, bronze.location("_lancamento_feed.json"))
    postings = read_json_lines(spark, feed_path, staging_schema("lancamento"))
    bronze.write(
        "lancamento", with_lineage(postings, "lancamento", lit(manifest.started_at))
    )

    bronze_df = bronze.read("lancamento")
    feed_count = spark.read.text(str(feed_path)).filter(trim("value") != "").count()
    bronze_count = bronze_df.count()
    manifest.close(
        feed_count == bronze_count, feed_records=feed_count, bronze_rows=bronze_count
    )
    if feed_count != bronze_count:
        raise RowCountMismatchError(
            f"the feed has {feed_count} records but bronze has {bronze_count} rows"
        )
    return bronze_df.groupBy("tipo", year("competencia").alias("ano")).agg(
        count("*").alias("row_count"),
        *(
            F.sum(column).alias(column)
            for column in ("valor", "valor_frete", "peso_faturado")
        ),
    )
