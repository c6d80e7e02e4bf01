"""Freight reports: revenue by region, rate per kilogram and material shipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cargolake.functions.numbers import safe_divide, total
from cargolake.gold.model import Star, open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.joins import broadcast_if_small


def freight_revenue_by_region(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Sum gross freight revenue by destination commercial region, in units and in millions."""
    star = open_star(spark, source, selection)
    regions = star.read("dim_geografia", "sk_geografia", "regiao_comercial")
    return (
        _read_non_nominal_invoices(star, "sk_geografia")
        .join(broadcast_if_small(regions), "sk_geografia")
        .groupBy("regiao_comercial")
        .agg(count("*").alias("invoices"), F.sum("valor_frete_icms").alias("receita"))
        .withColumn("receita_mm", safe_divide("receita", lit(1_000_000)))
    )


def freight_rate_vs_target(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compare the actual and target rates per kilogram by region, destination and weight band.

    The rate is total revenue over total weight; a simple average would be skewed by light parcels.
    """
    star = open_star(spark, source, selection)
    invoice_totals = (
        _read_non_nominal_invoices(
            star, "sk_meta_frete", "sk_faixa_peso", "peso_faturado"
        )
        .filter(col("peso_faturado") > 0)
        .groupBy("sk_meta_frete", "sk_faixa_peso")
        .agg(
            count("*").alias("invoices"),
            F.sum("valor_frete_icms").alias("receita"),
            F.sum("peso_faturado").alias("peso_kg"),
        )
    )
    actual_rate = safe_divide("receita", "peso_kg")
    return invoice_totals.join(
        broadcast_if_small(star.read("dim_meta_frete")), "sk_meta_frete"
    ).select(
        "sk_meta_frete",
        "sk_faixa_peso",
        "regiao_comercial",
        "tipo_destino",
        "target_rs_kg",
        "invoices",
        "receita",
        "peso_kg",
        actual_rate.alias("rs_kg"),
        safe_divide(actual_rate, "target_rs_kg").alias("vs_target"),
    )


def freight_material_moved(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate freight billed and material shipped by year, destination state, mode and carrier.

    An order's material is counted once per year, even if it has multiple invoices in that year.
    """
    star = open_star(spark, source, selection)
    transport_columns = ("sk_modalidade", "transportador")
    material_columns = ("valor_material", "quantidade_material")
    order_columns = ("ano", "ss", "sk_geografia", *transport_columns, *material_columns)
    states = broadcast_if_small(star.read("dim_geografia", "sk_geografia", "uf"))
    return (
        star.read("ft_frete", *order_columns, "valor_frete_icms", "peso_faturado")
        .groupBy(*order_columns)
        .agg(
            count("*").alias("invoices"),
            F.sum("valor_frete_icms").alias("receita"),
            F.sum("peso_faturado").alias("peso_kg"),
        )
        .join(states, "sk_geografia", "left")
        .groupBy("ano", "uf", *transport_columns)
        .agg(
            F.sum("invoices").alias("invoices"),
            count("*").alias("fretes"),
            total("receita").cast("decimal(24,2)").alias("receita"),
            total("peso_kg").cast("decimal(22,3)").alias("peso_kg"),
            *(total(name).alias(name) for name in material_columns),
        )
    )


def _read_non_nominal_invoices(star: Star, *columns: str) -> DataFrame:
    invoices = star.read("ft_frete", *columns, "valor_frete_icms", "fl_frete_simbolico")
    return invoices.filter(~col("fl_frete_simbolico"))
