"""Inbound fact tables: dock appointments and received lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by, year

from cargolake.functions.business import ITEM_SIZES, unit_m3
from cargolake.functions.dates import date_key, days_between, minutes_late
from cargolake.functions.lists import explode_entries, entry_count
from cargolake.functions.numbers import coalesce_zero
from cargolake.gold.facts import FactInputs, fact
from cargolake.operators.joins import lookup_join
from cargolake.sources.tables import Tables


def explode_received_lines(silver: Tables, appointments_df: DataFrame) -> DataFrame:
    """Explode ``recebimentos`` into one row per line that matches one of the client's items.

    The other columns of ``appointments_df`` are preserved. Items are deduplicated by client and
    item code, keeping the lowest id, so the join cannot double-count a line.
    """
    items = (
        silver.read(
            "item", "id", "organizacao_id", "cod_item", "valor_unitario", *ITEM_SIZES
        )
        .groupBy("organizacao_id", "cod_item")
        .agg(
            F.min("id").alias("sk_item"),
            min_by("valor_unitario", "id").alias("valor_unitario"),
            min_by(unit_m3(), "id").alias("m3_unitario"),
        )
    )
    exploded = appointments_df.select("*", explode_entries("recebimentos")).drop(
        "recebimentos"
    )
    keys = silver.read("agendamento").select(
        "organizacao_id", explode("recebimentos.cod_item").alias("cod_item")
    )
    lines = lookup_join(
        exploded, items, keys.columns, "inner", spread_by="id", keys_from=keys
    )
    return lines.withColumns(
        {
            "valor_recebido": col("quantidade") * col("valor_unitario"),
            "m3_recebida": col("quantidade") * col("m3_unitario"),
            "dias_recebimento": days_between("dt_transporte", "dt_recebimento"),
            "dias_cota": days_between("dt_recebimento", "dt_subida_cota"),
        }
    )


@fact("""
    sk_data_recebimento sk_cliente sk_item sk_galpao sk_fornecedor ordem_recebimento quantidade
    valor_recebido m3_recebida dias_recebimento dias_cota fl_sem_valor_unitario ano
""")
def receipts(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per received line, with its value, volume and lead times."""
    return _with_supplier_and_vehicle_keys(
        inputs, _get_all_received_lines(inputs), wanted
    ).withColumns(
        {
            "sk_data_recebimento": date_key("dt_recebimento"),
            "sk_cliente": col("organizacao_id"),
            "sk_galpao": col("galpao_id"),
            "ordem_recebimento": col("ordem"),
            "fl_sem_valor_unitario": col("valor_unitario").isNull(),
            "ano": year("dt_recebimento"),
        }
    )


@fact("""
    agendamento sk_data_prevista sk_data_chegada sk_cliente sk_galpao sk_fornecedor sk_veiculo
    peso_geral peso_cubado qtde_volumes m3 minutos_atraso fl_chegou fl_no_show fl_cancelado
    fl_com_ocorrencia fl_agendamento_web valor_recebido ano
""")
def appointments(inputs: FactInputs, wanted: Collection[str]) -> DataFrame:
    """Build one row per appointment, with its outcome, received value and booking year."""
    appointments_df = inputs.silver.read("agendamento")
    lines = _get_all_received_lines(inputs)
    received_totals = lines.groupBy("id").agg(
        F.sum("valor_recebido").alias("valor_recebido")
    )
    enriched = appointments_df.withColumns(
        {
            "agendamento": col("id"),
            "sk_data_prevista": date_key("dt_prevista_chegada"),
            "sk_data_chegada": date_key("dt_chegada"),
            "sk_cliente": col("organizacao_id"),
            "sk_galpao": col("galpao_id"),
            "minutos_atraso": minutes_late("dt_prevista_chegada", "dt_chegada"),
            "fl_chegou": col("dt_chegada").isNotNull(),
            "fl_no_show": col("status") == "NO_SHOW",
            "fl_cancelado": col("dt_cancelamento").isNotNull(),
            "fl_com_ocorrencia": entry_count("ocorrencias") > 0,
            "ano": year("dt_cadastro"),
        }
    )
    return (
        _with_supplier_and_vehicle_keys(inputs, enriched, wanted)
        .join(received_totals, "id", "left")
        .withColumn(
            "valor_recebido", coalesce_zero("valor_recebido").cast("decimal(30,2)")
        )
    )


def _get_all_received_lines(inputs: FactInputs) -> DataFrame:
    source = inputs.silver.read(
        "agendamento", "id", "organizacao_id", "galpao_id", "fornecedor", "recebimentos"
    )
    return inputs.common(
        "received lines", lambda: explode_received_lines(inputs.silver, source)
    )


def _with_supplier_and_vehicle_keys(
    inputs: FactInputs, df: DataFrame, wanted: Collection[str]
) -> DataFrame:
    """Look up the requested supplier and vehicle surrogate keys by their free-text values."""
    result = df
    source = inputs.silver.read("agendamento")
    for dim_name, surrogate_key, join_key in (
        ("dim_veiculo", "sk_veiculo", "tipo_veiculo"),
        ("dim_fornecedor", "sk_fornecedor", "fornecedor"),
    ):
        if surrogate_key in wanted:
            lookup = inputs.dimension(dim_name).select(join_key, surrogate_key)
            result = lookup_join(
                result, lookup, join_key, "left", spread_by="id", keys_from=source
            )
    return result
