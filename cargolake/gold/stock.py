"""Inventory facts: stock snapshots, lot expiry and stock-takes."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year

from cargolake.domain.registry import read_code_lookup, latest_parameter
from cargolake.domain.stock import get_snapshot_balances
from cargolake.functions.dates import date_key, days_between
from cargolake.functions.lists import explode_entries
from cargolake.functions.numbers import coalesce_zero
from cargolake.gold.facts import FactInputs, fact
from cargolake.operators.joins import lookup_join
from cargolake.policy import SPACE_COST


@fact("""
    id sk_data_foto sk_cliente sk_item sk_galpao qtde_saldo m3_ocupado valor_material
    valor_danificado dias_sem_movimento custo_armazenagem fl_sem_valor_unitario fl_danificado ano
""")
def snapshots(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per snapshot of a known item.

    Storage cost uses the current rate so that years are comparable.
    """
    items = inputs.silver.read("item", "id", "organizacao_id", "fl_sem_valor_unitario")
    items = items.withColumnsRenamed({"id": "item_id", "organizacao_id": "sk_cliente"})
    stock = inputs.silver.read("estoque_snapshot")
    stock = lookup_join(stock, items, "item_id", "inner", spread_by="id")
    if "custo_armazenagem" in wanted:
        cost = col("m3_ocupado") * latest_parameter(inputs.silver, SPACE_COST)
        stock = stock.withColumn("custo_armazenagem", cost)
    return stock.withColumns(
        {
            "sk_data_foto": date_key("dt_foto"),
            "sk_item": col("item_id"),
            "sk_galpao": col("galpao_id"),
            "fl_danificado": col("valor_danificado") > 0,
            "ano": year("dt_foto"),
        }
    )


@fact("""
    sk_data_validade sk_cliente sk_item lote dt_validade fl_validade_invalida fl_vencido
    dias_para_vencer saldo_ultima_foto valor_em_estoque ano
""")
def lot_expiry(inputs: FactInputs, _: Collection[str]) -> DataFrame:
    """Build one row per lot.

    Snapshots have no lot-level detail, so each lot repeats its item's total balance.
    """
    balance = coalesce_zero("snapshot_balance")
    items = (
        inputs.silver.read("item", "id", "organizacao_id", "valor_unitario")
        .withColumnRenamed("id", "item_id")
        .join(get_snapshot_balances(inputs.silver), "item_id", "left")
        .select(
            "item_id",
            col("organizacao_id").alias("sk_cliente"),
            balance.alias("saldo_ultima_foto"),
            (balance * col("valor_unitario"))
            .cast("decimal(30,2)")
            .alias("valor_em_estoque"),
        )
    )
    lots = lookup_join(
        inputs.silver.read("lote"), items, "item_id", "inner", spread_by="codigo"
    )
    days_to_expiry = days_between(lit(inputs.today), "dt_validade")
    return lots.withColumns(
        {
            "sk_data_validade": date_key("dt_validade"),
            "sk_item": col("item_id"),
            "lote": col("codigo"),
            "fl_vencido": days_to_expiry < 0,
            "dias_para_vencer": days_to_expiry,
            "ano": year("dt_validade_original"),
        }
    )


@fact("sk_data_inicio sk_galpao inventario dias_duracao status fl_realizado ano")
def stock_takes(inputs: FactInputs, _: Collection[str]) -> DataFrame:
    """Build one row per warehouse stock-take; ``ano`` is null if it has not started."""
    warehouses = read_code_lookup(
        inputs.silver, "galpao", "id AS sk_galpao", "inventarios"
    )
    return warehouses.select("sk_galpao", explode_entries("inventarios")).withColumns(
        {
            "sk_data_inicio": date_key("dt_inicio"),
            "inventario": col("numero"),
            "dias_duracao": days_between("dt_inicio", "dt_termino"),
            "fl_realizado": col("status") == "CONCLUIDO",
            "ano": year("dt_inicio"),
        }
    )
