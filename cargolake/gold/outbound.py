"""Outbound facts: order line delivery tracking and stock issues."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from cargolake.domain.registry import with_code
from cargolake.functions.business import ITEM_SIZES, unit_m3
from cargolake.functions.dates import date_key, days_between
from cargolake.gold.facts import FactInputs, fact
from cargolake.operators.joins import filter_known_keys, lookup_join
from cargolake.policy import DELIVERY_PHASE, HANDLING_PHASE
from cargolake.sources.tables import Tables


@fact("""
    id sk_data_solicitacao sk_data_prazo_cliente sk_data_prazo_interno sk_data_entrega sk_cliente
    sk_item sk_geografia sk_modalidade transportador sk_veiculo sk_motivo_atraso ss quantidade
    valor_item peso_kg m3 fl_entregue fl_no_prazo fl_ocorrencia fl_reentrega fl_devolucao
    fl_timeline_inconsistente fl_data_entrega_invalida dias_atraso ano
""")
def tracking(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per line with a known order and item; ``ano`` is the order's request year."""
    return lookup_join(
        _build_tracked_lines(inputs.silver, wanted),
        inputs.orders.describe(wanted),
        "ss",
        "inner",
        spread_by="id",
        keys_from=inputs.silver.read("pedido_item", "ss"),
    )


def build_tracked_orders(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build the tracking fact at order grain, aggregating lines before the join."""
    lines = _build_tracked_lines(inputs.silver, wanted)
    totals = lines.groupBy("ss").agg(*line_aggregates({"line_count", *wanted}).values())
    return inputs.orders.describe(wanted).join(totals, "ss").select("ss", *wanted)


def line_aggregates(wanted: Collection[str]) -> dict[str, Column]:
    """Return aggregate expressions for the ``wanted`` columns that total an order's lines."""
    aggregates = {name: F.sum(name) for name in ("quantidade", "valor_item")}
    aggregates["line_count"] = count("*")
    return {
        name: expr.alias(name) for name, expr in aggregates.items() if name in wanted
    }


def _build_tracked_lines(silver: Tables, wanted: Collection[str]) -> DataFrame:
    lines = silver.read("pedido_item").selectExpr(
        "id", "ss", "item_id AS sk_item", "quantidade", "valor_total AS valor_item"
    )
    items = silver.read("item", "id", "peso_kg", *ITEM_SIZES).select(
        col("id").alias("sk_item"), "peso_kg", unit_m3().alias("m3")
    )
    measures = [name for name in ("peso_kg", "m3") if name in wanted]
    if not measures:
        return filter_known_keys(lines, items.select("sk_item"), spread_by="id")
    matched_lines = lookup_join(lines, items, "sk_item", "inner", spread_by="id")
    return matched_lines.withColumns(
        {name: col("quantidade") * col(name) for name in measures}
    )


@fact("""
    id sk_data_saida sk_cliente sk_item sk_galpao sk_modalidade ss quantidade dias_manuseio
    dias_retirada fl_razao_nao_concilia fl_timeline_inconsistente ano
""")
def stock_issues(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per outbound movement of a known order, with its handling and pick-up days."""
    ledger_flag = {"fl_razao_nao_concilia"} & set(wanted)
    timeline_flag = {"fl_timeline_inconsistente"} & set(wanted)

    def read_issues(*columns: str) -> DataFrame:
        ledger = inputs.silver.read("movimento_estoque", "tipo", "ss", *columns)
        return ledger.filter((col("tipo") == "SAIDA") & col("ss").isNotNull())

    orders = (
        inputs.orders.describe(
            {"sk_cliente", "sk_modalidade", "dt_solicitacao", *timeline_flag}
        )
        .join(_aggregate_milestones(inputs.silver), "ss", "left")
        .select(
            "ss",
            "sk_cliente",
            "sk_modalidade",
            *timeline_flag,
            days_between("dt_solicitacao", "handled").alias("dias_manuseio"),
            days_between("handled", "picked_up").alias("dias_retirada"),
        )
    )
    movements = read_issues(
        "id", "item_id", "galpao_id", "quantidade", "dt_movimento", *ledger_flag
    )
    joined = lookup_join(
        movements, orders, "ss", "inner", spread_by="id", keys_from=read_issues()
    )
    return joined.withColumns(
        {
            "sk_data_saida": date_key("dt_movimento"),
            "sk_item": col("item_id"),
            "sk_galpao": col("galpao_id"),
            "quantidade": -col("quantidade").cast("bigint"),
            "ano": year("dt_movimento"),
        }
    )


def _aggregate_milestones(silver: Tables) -> DataFrame:
    """Return the earliest handling phase end and delivery phase start for each order."""
    order_phases = silver.read("pedido_fase", "ss", "fase_id", "dt_entrada", "dt_saida")
    phase = col("fase")
    return (
        with_code(order_phases, silver, "fase")
        .filter(phase.isin(HANDLING_PHASE, DELIVERY_PHASE))
        .groupBy("ss")
        .agg(
            F.min(when(phase == HANDLING_PHASE, col("dt_saida"))).alias("handled"),
            F.min(when(phase == DELIVERY_PHASE, col("dt_entrada"))).alias("picked_up"),
        )
    )
