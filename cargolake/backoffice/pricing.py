"""Freight and storage pricing based on client tariffs."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    trunc,
    when,
)

from cargolake.backoffice.orders import aggregate_order_lines, with_transport_class
from cargolake.domain.registry import (
    read_code_lookup,
    latest_value,
    read_parameter_versions,
)
from cargolake.domain.tariffs import (
    group_tariffs_by_lane,
    metered_storage_charge,
    with_storage_tariff,
)
from cargolake.functions.business import CM3_PER_M3
from cargolake.functions.dates import to_calendar_date
from cargolake.functions.lists import effective_version
from cargolake.functions.numbers import coalesce_zero, safe_divide, total
from cargolake.operators.joins import broadcast_if_small, lookup_join
from cargolake.policy import AGING_POLICY_START, PICKUP_MODE
from cargolake.sources.lake import open_raw
from cargolake.sources.literals import literal_table

# Freight pricing terms: volumetric weight factor, default price per kg when no tariff applies,
# minimum charge, nominal pick-up charge, and intrastate and interstate ICMS tax rates.
KG_PER_M3 = 300
LIST_PRICE = Decimal("1.50")
MINIMUM_FREIGHT = Decimal("18.00")
PICKUP_FREIGHT = Decimal("0.01")
HOME_STATE = "XA"
HOME_ICMS = Decimal("0.12")
INTERSTATE_ICMS = Decimal("0.07")

# Assumed share of stock in each aging surcharge tier.
AGED_SHARE = Decimal("0.045")

# Target price per kg for each region, in id order, and multipliers by destination type.
REGION_BASE_PRICES = tuple(map(Decimal, ("0.9", "1.1", "1.4", "1.8", "2.6", "3.2")))
DESTINATION_FACTORS = {
    "LOJA": Decimal("1.15"),
    "BASE": Decimal("0.85"),
    "DISTRIBUIDOR": Decimal("0.95"),
    "REPS": Decimal("1.05"),
}


def freight_rating(spark: SparkSession, source: str) -> DataFrame:
    """Price each order by chargeable weight, using the tariff effective on the order date.

    Chargeable weight is the greater of actual and volumetric weight.
    """
    raw = open_raw(spark, source)
    order_headers = with_transport_class(
        raw.read(
            "pedido", "ss", "organizacao_id", "modalidade_id", "uf", "dt_solicitacao"
        ),
        raw,
    )
    # Reduce precision first, or Spark would reduce the product's scale to fit it into 38 digits.
    cm3 = coalesce_zero("cm3").cast("decimal(32,6)")
    volumetric_weight = F.round(cm3 * lit(Decimal(KG_PER_M3) / CM3_PER_M3), 3)
    orders = order_headers.join(aggregate_order_lines(raw), "ss", "left").withColumn(
        "peso_taxado",
        greatest(coalesce_zero("peso_kg"), volumetric_weight).cast("decimal(24,3)"),
    )
    join_keys = ["organizacao_id", "modal", "uf"]
    orders = lookup_join(
        orders,
        group_tariffs_by_lane(raw),
        join_keys,
        "left",
        spread_by="ss",
        keys_from=order_headers,
    )

    weight = col("peso_taxado")

    def covers_weight(tariff: Column) -> Column:
        low = tariff["faixa_peso_min"]
        high = tariff["faixa_peso_max"]
        return (low.isNull() | (weight >= low)) & (high.isNull() | (weight < high))

    tariff = effective_version(
        F.filter("tariffs", covers_weight), to_calendar_date("dt_solicitacao")
    )
    weight_charge = greatest(F.round(weight * col("preco_kg"), 2), lit(MINIMUM_FREIGHT))
    freight = when(col("modalidade") == PICKUP_MODE, PICKUP_FREIGHT).otherwise(
        weight_charge
    )
    icms_rate = when(col("uf") == HOME_STATE, HOME_ICMS).otherwise(INTERSTATE_ICMS)
    return (
        orders.withColumn(
            "preco_kg", coalesce(tariff["preco_teorico"], lit(LIST_PRICE))
        )
        .withColumn("frete", freight.cast("decimal(28,2)"))
        .withColumn("icms", F.round(col("frete") * icms_rate, 2).cast("decimal(28,2)"))
        .select("ss", "modal", "peso_taxado", "preco_kg", "frete", "icms")
    )


def storage_billing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each client's monthly storage charge.

    Applies the tariff and aging surcharge to average stock, subject to the monthly minimum.
    """
    raw = open_raw(spark, source)
    item_owners = raw.read("item").selectExpr("id AS item_id", "organizacao_id")
    daily_stock = (
        lookup_join(
            raw.read("estoque_snapshot"),
            item_owners,
            "item_id",
            "inner",
            spread_by="id",
        )
        .groupBy("organizacao_id", "dt_foto")
        .agg(F.sum("m3_ocupado").alias("m3"), F.sum("valor_material").alias("value"))
    )
    monthly_stock = daily_stock.groupBy(
        "organizacao_id", trunc("dt_foto", "month").alias("competencia")
    ).agg(
        safe_divide(F.sum("m3"), count("*")).alias("m3_medio"),
        safe_divide(F.sum("value"), count("*")).alias("valor_material_medio"),
    )
    surcharge = (
        read_parameter_versions(raw)
        .filter(col("codigo").startswith("aging"))
        .groupBy("codigo")
        .agg(latest_value().alias("step"))
        .agg(total("step") * lit(AGED_SHARE))
        .scalar()
    )
    surcharge_applies = col("competencia") >= lit(AGING_POLICY_START)
    aging_factor = (1 + when(surcharge_applies, surcharge).otherwise(0)).cast("double")
    return with_storage_tariff(monthly_stock, raw).select(
        *monthly_stock.columns,
        aging_factor.alias("aging_factor"),
        greatest(metered_storage_charge() * aging_factor, "tarifa_minimo").alias(
            "charge"
        ),
    )


def freight_target_grid(
    spark: SparkSession,
    source: str,
    base_prices: Sequence[Decimal] = REGION_BASE_PRICES,
) -> DataFrame:
    """Return the standard and stored target price per kg for each region and destination type."""
    raw = open_raw(spark, source)
    regions = read_code_lookup(raw, "regiao", "id AS regiao_id")
    region_ids = (
        row.regiao_id for row in regions.orderBy("regiao_id").take(len(base_prices))
    )
    region_prices = literal_table(
        spark,
        "regiao_id bigint, base decimal(12,4)",
        zip(region_ids, base_prices, strict=False),
    )
    factors = map_from_arrays(
        lit(list(DESTINATION_FACTORS)), lit(list(DESTINATION_FACTORS.values()))
    )
    grid = regions.join(region_prices, "regiao_id", "left").select(
        "*", explode(factors).alias("tipo_destino", "factor")
    )
    stored_targets = (
        read_code_lookup(
            raw, "meta_frete", "id", "regiao_id", "codigo AS tipo_destino", "valor"
        )
        .groupBy("regiao_id", "tipo_destino")
        .agg(min_by("valor", "id").alias("stored_rs_kg"))
    )
    return grid.join(
        broadcast_if_small(stored_targets), ["regiao_id", "tipo_destino"], "left"
    ).select(
        "regiao_id",
        "tipo_destino",
        (col("base") * col("factor")).cast("decimal(8,3)").alias("standard_rs_kg"),
        "stored_rs_kg",
    )
