"""Derived stock movements and balances. Both jobs write to the ``target`` folder."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cargolake.domain.registry import with_code
from cargolake.domain.stock import get_latest_snapshot
from cargolake.functions.lists import entry_count
from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.policy import HANDLING_PHASE
from cargolake.sources.lake import Layer, open_raw
from cargolake.sources.scratch import new_scratch_folder
from cargolake.sources.tables import Tables

# Shares of each balance reserved for open orders and for sales quotas.
RESERVED_SHARE = Decimal("0.06")
QUOTA_SHARE = Decimal("0.12")

_ISSUES_TABLE = "movimento_saida"
_BALANCES_TABLE = "estoque_saldo"


def stock_issue_movements(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Post a stock issue for each line of a storage client's order that has reached handling.

    The ledger is append-only. Lines already posted are skipped, so reruns are idempotent.
    Returns the full ledger.
    """
    layer = Layer(spark, target or new_scratch_folder(spark, "stock"))
    issues = _build_issue_movements(open_raw(spark, source))
    if layer.has(_ISSUES_TABLE):
        layer.append(
            _ISSUES_TABLE,
            issues.join(layer.read(_ISSUES_TABLE, "line_id"), "line_id", "left_anti"),
        )
    else:
        layer.write(_ISSUES_TABLE, issues)
    return layer.read(_ISSUES_TABLE)


def _build_issue_movements(raw: Tables) -> DataFrame:
    storage_clients = raw.read("organizacao").filter(
        entry_count("tarifas_armazenagem") > 0
    )
    orders = lookup_join(
        raw.read("pedido", "ss", "organizacao_id"),
        storage_clients.selectExpr("id AS organizacao_id"),
        "organizacao_id",
        "left_semi",
        spread_by="ss",
    )
    handled_orders = (
        with_code(raw.read("pedido_fase"), raw, "fase")
        .filter(col("fase") == HANDLING_PHASE)
        .groupBy("ss")
        .agg(F.min("dt_entrada").alias("dt_movimento"))
        .join(orders.select("ss"), "ss")
    )
    return lookup_join(
        raw.read("pedido_item"), handled_orders, "ss", "inner", spread_by="id"
    ).selectExpr(
        "id AS line_id",
        "ss",
        "item_id",
        "'SAIDA' AS tipo",
        "-CAST(quantidade AS bigint) AS quantidade",
        "dt_movimento",
    )


def current_stock_balance(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the balance table from the latest snapshot, which takes precedence over the ledger.

    Snapshots have no bin location, so stock is assigned the lowest ``posicao_id`` in its
    warehouse's movement history.
    """
    raw = open_raw(spark, source)
    by_warehouse = raw.read("movimento_estoque").groupBy("galpao_id")
    positions = with_known_size(
        by_warehouse.agg(F.min("posicao_id").alias("posicao_id"))
    )

    def share_of_balance(share: Decimal) -> Column:
        return F.round(col("qtde_saldo") * lit(share)).cast("int")

    snapshot = lookup_join(
        get_latest_snapshot(raw), positions, "galpao_id", "left", spread_by="id"
    )
    balances = snapshot.select(
        "item_id",
        "galpao_id",
        "dt_foto",
        col("qtde_saldo").alias("saldo"),
        share_of_balance(RESERVED_SHARE).alias("reservado"),
        share_of_balance(QUOTA_SHARE).alias("em_cota"),
        "posicao_id",
    )
    layer = Layer(spark, target or new_scratch_folder(spark, "stock"))
    layer.write(_BALANCES_TABLE, balances)
    return layer.read(_BALANCES_TABLE)
