"""Client tariffs for storage and freight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from cargolake.functions.lists import effective_version
from cargolake.operators.joins import lookup_join
from cargolake.sources.tables import Tables


def with_storage_tariff(
    df: DataFrame, tables: Tables, spread_by: str | None = None
) -> DataFrame:
    """Add the three storage tariff columns for ``organizacao_id`` as of ``competencia``.

    Pass ``spread_by`` unless ``df`` is already aggregated to one row per client and month.
    """
    tariffs = tables.read("organizacao").selectExpr(
        "id AS organizacao_id", "tarifas_armazenagem"
    )
    if spread_by:
        joined = lookup_join(df, tariffs, "organizacao_id", "left", spread_by=spread_by)
    else:
        joined = df.join(tariffs, "organizacao_id", "left")
    return joined.withColumn(
        "tariff", effective_version("tarifas_armazenagem", "competencia")
    ).selectExpr(
        *df.columns,
        "tariff.valor_m3 AS tarifa_valor_m3",
        "tariff.aliquota_ad_valorem AS tarifa_ad_valorem",
        "tariff.valor_minimo_mensal AS tarifa_minimo",
    )


def metered_storage_charge() -> Column:
    """Return the volume charge plus the ad valorem charge, before any minimum is applied."""
    volume_charge = col("m3_medio") * col("tarifa_valor_m3")
    return volume_charge + col("valor_material_medio") * col("tarifa_ad_valorem")


def group_tariffs_by_lane(tables: Tables) -> DataFrame:
    """Collect a ``tariffs`` array per lane (client, ``modal``, ``uf``), preserving source order.

    Each order then joins to only the few tariffs for its lane. A group is a subset of one client's
    tariff array, so it is never larger than a source row.
    """
    entries = tables.read("organizacao").selectExpr(
        "id AS organizacao_id", "posexplode(tarifas_frete) AS (position, tariff)"
    )
    sorted_entries = sort_array(collect_list(struct("position", "tariff")))
    by_lane = entries.groupBy("organizacao_id", "tariff.modal", "tariff.uf")
    return by_lane.agg(sorted_entries["tariff"].alias("tariffs"))
