"""Finance fact tables: freight invoices, storage invoices and their contribution margin."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when, year

from cargolake.domain.registry import read_code_lookup, latest_parameter
from cargolake.domain.tariffs import metered_storage_charge, with_storage_tariff
from cargolake.functions.business import freight_icms, is_cost, is_freight, is_storage
from cargolake.functions.dates import date_key
from cargolake.functions.numbers import band_number, coalesce_zero
from cargolake.gold.dimensions import STORAGE, TRANSPORT, WEIGHT_BANDS
from cargolake.gold.facts import FactInputs, fact
from cargolake.operators.joins import broadcast_if_small, lookup_join
from cargolake.operators.reshape import union_all
from cargolake.policy import (
    AGING_POLICY_START,
    INVALID_DATE_KEY,
    REVENUE_TAX,
    SPACE_COST,
)
from cargolake.sources.tables import Tables

# Enough precision and scale for any amount times any rate, so fact measures are never rounded.
_DECIMAL_TYPE = "decimal(28,7)"


@fact("""
    id sk_data_faturamento sk_competencia sk_cliente sk_geografia sk_modalidade transportador
    sk_veiculo sk_faixa_peso sk_meta_frete tipo_destino ss valor_frete valor_frete_icms icms
    peso_faturado valor_material quantidade_material fl_frete_simbolico fl_dev_reentrega ano
""")
def freight(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per freight invoice of a known order, with its weight band and price target."""
    # Take the client and year from the invoice, as they may differ from the order's.
    order_cols = set(wanted) - {"sk_cliente", "ano"}
    if "sk_meta_frete" in wanted:
        orders = inputs.orders.describe({*order_cols, "sk_geografia", "tipo_destino"})
        orders = _with_price_target(inputs, orders)
    else:
        orders = inputs.orders.describe(order_cols)
    if "quantidade_material" in wanted:
        lines = inputs.silver.read("pedido_item", "ss", "quantidade")
        quantities = lines.groupBy("ss").agg(
            F.sum("quantidade").alias("quantidade_material")
        )
        orders = orders.join(quantities, "ss", "left")
    return _join_postings_to_orders(inputs.silver, is_freight(), orders).withColumns(
        {
            **_posting_keys(),
            "sk_faixa_peso": band_number("peso_faturado", WEIGHT_BANDS),
            "valor_frete_icms": col("valor"),
            "icms": freight_icms(),
        }
    )


def _with_price_target(inputs: FactInputs, orders: DataFrame) -> DataFrame:
    cities = read_code_lookup(
        inputs.silver, "municipio", "id AS sk_geografia", "regiao_id"
    )
    targets = (
        inputs.dimension("dim_meta_frete")
        .groupBy("regiao_id", "tipo_destino")
        .agg(F.min("sk_meta_frete").alias("sk_meta_frete"))
    )
    with_region = orders.join(broadcast_if_small(cities), "sk_geografia", "left")
    return with_region.join(
        broadcast_if_small(targets), ["regiao_id", "tipo_destino"], "left"
    )


@fact("""
    id sk_competencia sk_data_faturamento sk_cliente sk_tipo_operacao sk_modalidade sk_geografia
    sk_veiculo ss receita imposto_faturamento icms impostos_totais custo_variavel custos_impostos
    mc peso_kg valor_nf fl_frete_simbolico fl_dev_reentrega ano
""")
def margin(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per freight invoice, return cost and storage invoice, with its margin.

    The contribution margin is revenue minus taxes and variable cost.
    """
    dfs = [
        _build_transport_operations(inputs, wanted),
        _build_storage_operations(inputs.silver),
    ]
    operations = union_all(dfs).withColumns(_posting_keys())
    needs_costs = not set(wanted) <= set(operations.columns)
    return _with_costs(operations, inputs.silver) if needs_costs else operations


def _with_costs(operations: DataFrame, silver: Tables) -> DataFrame:
    """Add tax, cost and margin columns.

    Current tax and storage cost rates apply to all history, so that years are comparable.
    """
    tax = col("receita") * latest_parameter(silver, REVENUE_TAX)
    space_cost = col("m3_medio") * latest_parameter(silver, SPACE_COST)
    with_costs = operations.withColumns(
        {
            "imposto_faturamento": when(col("fl_dev_reentrega"), 0)
            .otherwise(tax)
            .cast(_DECIMAL_TYPE),
            "custo_variavel": when(is_storage(), space_cost)
            .otherwise(col("haulage"))
            .cast(_DECIMAL_TYPE),
        }
    )
    total_taxes = (col("imposto_faturamento") + col("icms")).cast(_DECIMAL_TYPE)
    total_cost = (total_taxes + col("custo_variavel")).cast(_DECIMAL_TYPE)
    return with_costs.withColumns(
        {
            "impostos_totais": total_taxes,
            "custos_impostos": total_cost,
            "mc": (col("receita") - total_cost).cast(_DECIMAL_TYPE),
        }
    )


def _build_transport_operations(
    inputs: FactInputs, wanted: Collection[str]
) -> DataFrame:
    """Build the margin rows for freight invoices and returns.

    Each freight invoice has its amount as revenue and is charged its order's full haulage cost.
    Returns have a cost but no revenue.
    """
    order_cols = {"sk_modalidade", "sk_geografia", "sk_veiculo"} & set(wanted)
    haulage = (
        _postings(inputs.silver, is_cost("CUSTO_FRETE"))
        .groupBy("ss")
        .agg(F.sum("valor").alias("haulage"))
    )
    orders = inputs.orders.describe({*order_cols, "valor_material"}).join(
        haulage, "ss", "left"
    )
    is_billed = is_freight()
    is_return = is_cost("DEV_REENTREGA")
    columns = {
        "sk_tipo_operacao": lit(TRANSPORT),
        "receita": when(is_billed, col("valor")).otherwise(0),
        "icms": when(is_billed, freight_icms()).otherwise(0),
        "haulage": when(is_billed, coalesce_zero("haulage")).otherwise(col("valor")),
        "peso_kg": when(is_billed, col("peso_faturado")),
        "valor_nf": when(is_billed, col("valor_material")),
        "fl_dev_reentrega": ~is_billed,
    }
    if "sk_veiculo" in wanted:
        columns["sk_veiculo"] = when(is_billed, col("sk_veiculo"))
    return _join_postings_to_orders(
        inputs.silver, is_billed | is_return, orders
    ).withColumns(columns)


def _build_storage_operations(silver: Tables) -> DataFrame:
    invoices = _postings(silver, is_storage()).drop("ss")
    return invoices.withColumns(
        {
            "sk_tipo_operacao": lit(STORAGE),
            "receita": col("valor"),
            "icms": lit(0),
            "valor_nf": col("valor_material_medio"),
            "fl_dev_reentrega": lit(False),
        }
    )


@fact("""
    id sk_competencia sk_cliente sk_tipo_operacao m3_medio valor_material_medio tarifa_valor_m3
    tarifa_ad_valorem tarifa_minimo valor_calculado_tarifa valor_cobrado diferenca_cobranca
    custo_galpao fl_politica_aging ano
""")
def storage_invoices(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per storage invoice, with the expected charge under that month's tariff."""
    invoices = _postings(inputs.silver, is_storage())
    invoices = with_storage_tariff(invoices, inputs.silver, spread_by="id")
    if "custo_galpao" in wanted:
        space_cost = col("m3_medio") * latest_parameter(inputs.silver, SPACE_COST)
        invoices = invoices.withColumn("custo_galpao", space_cost.cast(_DECIMAL_TYPE))
    expected_charge = greatest(metered_storage_charge(), "tarifa_minimo").cast(
        _DECIMAL_TYPE
    )
    return invoices.withColumns(
        {
            **_posting_keys(),
            "sk_tipo_operacao": lit(STORAGE),
            "valor_calculado_tarifa": expected_charge,
            "valor_cobrado": col("valor"),
            "diferenca_cobranca": (col("valor") - expected_charge).cast(_DECIMAL_TYPE),
            "fl_politica_aging": col("competencia") >= lit(AGING_POLICY_START),
        }
    )


def _postings(silver: Tables, condition: Column) -> DataFrame:
    return silver.read("lancamento").filter(condition)


def _join_postings_to_orders(
    silver: Tables, condition: Column, orders: DataFrame
) -> DataFrame:
    """Join postings matching ``condition`` to orders. Hot key detection is shared by all facts."""
    order_postings = _postings(silver, col("ss").isNotNull())
    filtered = order_postings.filter(condition)
    return lookup_join(
        filtered, orders, "ss", "inner", spread_by="id", keys_from=order_postings
    )


def _posting_keys() -> dict[str, Column]:
    """Return the client and date keys. Dates set to null in silver map to ``INVALID_DATE_KEY``."""
    invalid_key = lit(INVALID_DATE_KEY)
    return {
        "sk_cliente": col("organizacao_id"),
        "sk_competencia": coalesce(date_key("competencia"), invalid_key),
        "sk_data_faturamento": coalesce(date_key("dt_lancamento"), invalid_key),
        "ano": posting_year(),
    }


def posting_year() -> Column:
    """Return a posting's partition value: its accounting year, or ``INVALID_DATE_KEY`` if null."""
    return coalesce(year("competencia"), lit(INVALID_DATE_KEY))
