"""Builders for the 14 conformed dimensions shared by all fact tables.

Keys (``sk_*``) reuse the source id where one exists. Vehicles and suppliers are free text, so they
get generated surrogate keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    min_by,
    month,
    quarter,
    weekday,
    year,
)

from cargolake.domain.registry import read_code_lookup, read_commercial_regions
from cargolake.functions.business import ITEM_SIZES, unit_m3
from cargolake.functions.dates import date_key, month_from_key, month_label
from cargolake.operators.joins import broadcast_if_small, lookup_join
from cargolake.operators.numbering import assign_surrogate_keys
from cargolake.operators.reshape import union_all
from cargolake.policy import (
    CALENDAR_END,
    CALENDAR_START,
    INVALID_DATE_KEY,
    INVALID_MONTH_LABEL,
)
from cargolake.sources.literals import literal_table
from cargolake.sources.tables import Tables

# Billable operation types by code. The surrogate key is the 1-based position in this mapping.
OPERATION_TYPES = {
    "TRANSPORTE": "Delivery of an order to its destination",
    "ARMAZENAGEM": "Keeping a client's goods in a warehouse",
    "COLETA": "Collection of goods for return or disposal",
    "POSITIVACAO": "Setting up delivered material at the point of sale",
    "SERVICO_COMPLEMENTAR": "Other services billed beside transport and storage",
}
TRANSPORT, STORAGE = 1, 2

# Lower bounds of the freight weight bands in kilograms, also keyed by 1-based position.
WEIGHT_BANDS = (0, 30, 100, 300, 1000)


def calendar(silver: Tables) -> DataFrame:
    """Build the date dimension: one row per day, plus an invalid-date member.

    The extra member keeps facts whose date was set to null out of the valid years.
    """
    num_days = (CALENDAR_END - CALENDAR_START).days + 1
    days = silver.spark.range(num_days, numPartitions=1).select(
        date_add(lit(CALENDAR_START), col("id").cast("int")).alias("data")
    )
    valid_dates = days.select(
        date_key("data").alias("sk_data"),
        "data",
        year("data").alias("ano"),
        month("data").alias("mes"),
        month_label(month_from_key(date_key("data"))).alias("ano_mes"),
        quarter("data").alias("trimestre"),
        (weekday("data") + 1).alias("dia_semana_iso"),
        (weekday("data") >= 5).alias("fl_fim_de_semana"),
    )
    invalid_member = literal_table(
        silver.spark,
        "sk_data int, ano int, ano_mes string",
        [(INVALID_DATE_KEY, INVALID_DATE_KEY, INVALID_MONTH_LABEL)],
    )
    return union_all([valid_dates, invalid_member])


def clients(silver: Tables) -> DataFrame:
    """Build the client dimension, including former clients for historical reporting."""
    organizations = silver.read("organizacao")
    return organizations.filter(col("tipo_parceria") == "CLIENTE").selectExpr(
        "id AS sk_cliente",
        "sigla",
        "nome_fantasia",
        "porte",
        "segmento",
        "fl_entrega_agendada",
        "otif_contratual",
        "dt_inicio_contrato",
        "dt_cancelamento",
        "ativo",
    )


def items(silver: Tables) -> DataFrame:
    """Build the item dimension with owner code and unit volume, dropping items with no owner."""
    detail_cols = (
        "cod_item",
        "descricao",
        "grupo",
        "subgrupo",
        "marca",
        "categoria",
        "peso_kg",
    )
    price_cols = ("multiplo_saida", "valor_unitario", "fl_sem_valor_unitario")
    catalogue = silver.read(
        "item", "id", "organizacao_id", *detail_cols, *ITEM_SIZES, *price_cols
    )
    owners = silver.read("organizacao", "id", "sigla").toDF(
        "organizacao_id", "sigla_cliente"
    )
    return lookup_join(
        catalogue, owners, "organizacao_id", "inner", spread_by="id"
    ).select(
        col("id").alias("sk_item"),
        col("organizacao_id").alias("sk_cliente"),
        "sigla_cliente",
        *detail_cols,
        unit_m3().alias("m3_unitario"),
        *price_cols,
    )


def geography(silver: Tables) -> DataFrame:
    """Build the geography dimension: cities with a known state and optional commercial region."""
    cities = read_code_lookup(
        silver, "municipio", "id AS sk_geografia", "nome AS cidade", "uf", "regiao_id"
    )
    states = (
        read_code_lookup(
            silver, "uf", "codigo AS uf", "id", "nome", "regiao_geografica"
        )
        .groupBy("uf")
        .agg(
            min_by("nome", "id").alias("nome_uf"),
            min_by("regiao_geografica", "id").alias("regiao_geografica"),
        )
    )
    return (
        cities.join(broadcast_if_small(states), "uf")
        .join(read_commercial_regions(silver), "regiao_id", "left")
        .select(
            "sk_geografia",
            "cidade",
            "uf",
            "nome_uf",
            "regiao_geografica",
            "regiao_comercial",
        )
    )


def warehouses(silver: Tables) -> DataFrame:
    """Build the warehouse dimension, keeping only sites with a matching owner, address and city."""
    sites = read_code_lookup(
        silver,
        "galpao",
        "id AS sk_galpao",
        "codigo",
        "nome AS descricao",
        "organizacao_id",
        "endereco_id",
    )
    owners = silver.read("organizacao", "id", "sigla", "tipo_parceria")
    addresses = silver.read("endereco", "id", "municipio_id").withColumnRenamed(
        "id", "endereco_id"
    )
    cities = read_code_lookup(
        silver, "municipio", "id AS municipio_id", "nome AS cidade", "uf"
    )
    # Broadcast the few warehouses to filter each large table during its scan, so only matching
    # rows reach the final join.
    site_owners = owners.toDF("organizacao_id", "sigla_dona", "tipo_dona").join(
        broadcast_if_small(sites), "organizacao_id"
    )
    site_locations = addresses.join(
        broadcast_if_small(sites.select("sk_galpao", "endereco_id")), "endereco_id"
    ).join(broadcast_if_small(cities), "municipio_id")
    return site_owners.join(site_locations, "sk_galpao").select(
        "sk_galpao", "codigo", "descricao", "sigla_dona", "tipo_dona", "cidade", "uf"
    )


def vehicle_types(silver: Tables) -> DataFrame:
    """Return the vehicle types from shipping manifests and appointments, including duplicates."""
    manifest_vehicles = silver.read("pedido", "minutas").select(
        explode("minutas.tipo_veiculo").alias("tipo_veiculo")
    )
    return manifest_vehicles.unionByName(silver.read("agendamento", "tipo_veiculo"))


def vehicles(silver: Tables) -> DataFrame:
    """Build the vehicle dimension, assigning sequential surrogate keys to unnormalized types."""
    return assign_surrogate_keys(vehicle_types(silver), "sk_veiculo")


def supplier_names(silver: Tables) -> DataFrame:
    """Return the supplier names from appointments, including duplicates."""
    return silver.read("agendamento", "fornecedor")


def suppliers(silver: Tables) -> DataFrame:
    """Build the supplier dimension, assigning sequential surrogate keys to unnormalized names."""
    return assign_surrogate_keys(supplier_names(silver), "sk_fornecedor")


def delivery_modes(silver: Tables) -> DataFrame:
    """Build the delivery mode dimension."""
    return read_code_lookup(
        silver, "modalidade", "id AS sk_modalidade", "codigo", "nome AS descricao"
    )


def phases(silver: Tables) -> DataFrame:
    """Build the order phase dimension, with each phase's sequence and whether it is optional."""
    return read_code_lookup(
        silver,
        "fase",
        "id AS sk_fase",
        "codigo",
        "nome AS descricao",
        "ordem",
        "fl_esporadica",
    )


def carriers(silver: Tables) -> DataFrame:
    """Build the carrier dimension. Facts reference it by ``codigo``, as shipping manifests do."""
    return read_code_lookup(
        silver, "transportador", "id AS sk_transportador", "codigo", "nome AS descricao"
    )


def delay_reasons(silver: Tables) -> DataFrame:
    """Build the delivery delay reason dimension."""
    return read_code_lookup(
        silver, "motivo_atraso", "id AS sk_motivo_atraso", "codigo", "nome AS descricao"
    )


def operation_types(silver: Tables) -> DataFrame:
    """Build the operation type dimension, used to break down the margin."""
    rows = (
        (key, *attributes)
        for key, attributes in enumerate(OPERATION_TYPES.items(), start=1)
    )
    schema = "sk_tipo_operacao int, codigo string, descricao string"
    return literal_table(silver.spark, schema, rows)


def weight_bands(silver: Tables) -> DataFrame:
    """Build the freight weight band dimension. The last band has no upper bound."""
    bounds = zip(WEIGHT_BANDS, (*WEIGHT_BANDS[1:], None), strict=True)
    rows = (
        (key, f"{low}-{high} kg" if high else f"{low}+ kg", low, high)
        for key, (low, high) in enumerate(bounds, start=1)
    )
    schema = "sk_faixa_peso int, faixa string, peso_min int, peso_max int"
    return literal_table(silver.spark, schema, rows)


def freight_targets(silver: Tables) -> DataFrame:
    """Build the freight target dimension: price per kg by known region and destination type."""
    targets = read_code_lookup(
        silver, "meta_frete", "id", "regiao_id", "codigo", "valor"
    )
    return targets.join(read_commercial_regions(silver), "regiao_id").selectExpr(
        "id AS sk_meta_frete",
        "regiao_id",
        "regiao_comercial",
        "codigo AS tipo_destino",
        "valor AS target_rs_kg",
    )


DIMENSIONS: dict[str, Callable[[Tables], DataFrame]] = {
    "dim_data": calendar,
    "dim_cliente": clients,
    "dim_item": items,
    "dim_geografia": geography,
    "dim_galpao": warehouses,
    "dim_veiculo": vehicles,
    "dim_fornecedor": suppliers,
    "dim_modalidade": delivery_modes,
    "dim_fase": phases,
    "dim_transportador": carriers,
    "dim_motivo_atraso": delay_reasons,
    "dim_tipo_operacao": operation_types,
    "dim_faixa_peso": weight_bands,
    "dim_meta_frete": freight_targets,
}


def key_column(dimension: str) -> str:
    """Return a dimension's surrogate key column name, e.g. ``sk_item`` for ``dim_item``."""
    return dimension.replace("dim_", "sk_", 1)
