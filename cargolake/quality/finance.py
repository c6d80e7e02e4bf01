"""Sanity checks on raw invoices and costs. Duplicate postings are counted, as in the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, year

from cargolake.functions.business import (
    freight_icms,
    is_cost,
    is_freight,
    is_nominal_freight,
)
from cargolake.functions.numbers import rounded_ratio, sum_where
from cargolake.policy import (
    FIRST_TRADING_YEAR,
    STANDARD_REVENUE_TAX,
    TODAY,
    TRANSPORT_COSTS,
)
from cargolake.sources.lake import open_raw


def freight_ticket(spark: SparkSession, source: str) -> DataFrame:
    """Compare the average freight invoice amount with and without nominal-value invoices."""
    is_nominal = is_nominal_freight()
    invoice_count = count("*")
    nominal_count = count_if(is_nominal)
    avg_amount = rounded_ratio(F.sum("valor"), invoice_count, 2)
    avg_non_nominal = rounded_ratio(
        sum_where(~is_nominal, "valor"), invoice_count - nominal_count, 2
    )
    postings = open_raw(spark, source).read("lancamento")
    return postings.filter(is_freight()).agg(
        invoice_count.alias("invoices"),
        nominal_count.alias("token_invoices"),
        rounded_ratio(100 * nominal_count, invoice_count, 1)
        .cast("decimal(4,1)")
        .alias("pct_token"),
        avg_amount.cast("decimal(14,2)").alias("ticket_all"),
        avg_non_nominal.cast("decimal(14,2)").alias("ticket_without_token"),
    )


def cost_category_map(spark: SparkSession, source: str) -> DataFrame:
    """Count and sum cost postings by category to show which costs a margin can include."""
    costs = open_raw(spark, source).read("lancamento").filter(is_cost())
    return costs.groupBy("categoria").agg(
        count("*").alias("postings"), F.sum("valor").alias("total")
    )


def transport_margin_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the freight margin for each trading year that has both revenue and costs.

    Uses the standard tax rate. No joins or cleaning are involved, so the result is an independent
    baseline for the margin fact table.
    """
    is_revenue = is_freight()
    is_transport_cost = is_cost(*TRANSPORT_COSTS)
    revenue = col("receita")
    margin = revenue * lit(1 - STANDARD_REVENUE_TAX) - col("icms") - col("custo")
    return (
        open_raw(spark, source)
        .read("lancamento")
        .filter(
            (is_revenue | is_transport_cost)
            & year("competencia").between(FIRST_TRADING_YEAR, TODAY.year)
        )
        .groupBy(year("competencia").alias("ano"))
        .agg(
            sum_where(is_revenue, "valor").alias("receita"),
            sum_where(is_revenue, freight_icms()).cast("decimal(24,2)").alias("icms"),
            sum_where(is_transport_cost, "valor").alias("custo"),
        )
        .dropna(subset=["receita", "custo"])
        .withColumn("mc_pct", rounded_ratio(margin, revenue, 3).cast("decimal(24,3)"))
    )
