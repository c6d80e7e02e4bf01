"""Reports on contribution margin (revenue less taxes and variable cost) and underbilling."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    struct,
    when,
)

from cargolake.domain.registry import (
    read_code_lookup,
    latest_parameter,
    with_effective_parameter,
)
from cargolake.functions.business import is_freight, is_storage
from cargolake.functions.dates import month_from_key, month_label
from cargolake.functions.numbers import coalesce_zero, safe_divide, sum_where, total
from cargolake.gold.model import Star, open_star
from cargolake.gold.selection import SELECT_ALL, Selection
from cargolake.operators.joins import broadcast_if_small, lookup_join, with_known_size
from cargolake.operators.numbering import with_rank
from cargolake.operators.reshape import union_all
from cargolake.policy import INVALID_DATE_KEY, INVALID_MONTH_LABEL, REVENUE_TAX
from cargolake.silver.conformed import open_silver
from cargolake.sources.scratch import materialize

MARGIN_SELECTIONS = {
    "all": SELECT_ALL,
    "home": Selection(since=date(2025, 1, 1), until=date(2026, 8, 31), states=["XA"]),
    "trucks": Selection(modes=["RODO_FRAC"], vehicles=["TRUCK"]),
}

_DIMENSION_KEYS = """
    sk_tipo_operacao sk_cliente sk_modalidade sk_veiculo sk_geografia sk_competencia
""".split()
_BREAKDOWN_DIMENSIONS = {
    "client": "sk_cliente",
    "mode": "sk_modalidade",
    "vehicle": "sk_veiculo",
    "state": "uf",
    "month": "ano_mes",
}


def margin_breakdown(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute margin per operation type across five dimensions and in total, in one fact scan.

    Operations with no dimension value are grouped under null, so each dimension sums to the total.
    """
    measures = ("receita", "impostos_totais", "custo_variavel", "mc")
    star = open_star(spark, source, selection)
    operations = star.read("ft_mc_operacao", *_DIMENSION_KEYS, *measures)
    return _aggregate_by_dimensions(star, operations, [], measures).withColumn(
        "mc_pct", safe_divide("mc", "receita")
    )


def margins_panel(
    spark: SparkSession,
    source: str,
    selections: Mapping[str, Selection] = MARGIN_SELECTIONS,
) -> DataFrame:
    """Compute ticket, weight, invoice value, taxes and margin per dimension and named selection.

    ``ticket`` is the average revenue per operation, excluding nominal freight charges and returns.
    """
    margin_cols = ("receita", "imposto_faturamento", "icms", "custo_variavel", "mc")
    cargo_cols = ("peso_kg", "valor_nf")
    flag_cols = ("fl_frete_simbolico", "fl_dev_reentrega")
    star = open_star(spark, source)
    is_billed = ~col("fl_frete_simbolico") & ~col("fl_dev_reentrega")
    ticket_exprs = {
        "ticket_operations": is_billed.cast("int"),
        "ticket": when(is_billed, col("receita")),
    }
    operations = star.tagged(
        "ft_mc_operacao",
        selections,
        *_DIMENSION_KEYS,
        *margin_cols,
        *cargo_cols,
        *flag_cols,
    )
    measures = (*margin_cols, *cargo_cols, *ticket_exprs)
    return _aggregate_by_dimensions(
        star, operations.withColumns(ticket_exprs), ["selection"], measures
    ).select(
        *(
            "selection",
            "axis",
            "sk_tipo_operacao",
            *_BREAKDOWN_DIMENSIONS.values(),
            "operations",
        ),
        *(
            col(name).cast("decimal(25,2)") if name == "icms" else name
            for name in margin_cols
        ),
        safe_divide("mc", "receita").alias("mc_pct"),
        col("peso_kg").cast("decimal(22,3)"),
        col("valor_nf").cast("decimal(26,2)"),
        "ticket_operations",
        safe_divide("ticket", "ticket_operations").alias("ticket"),
    )


def _aggregate_by_dimensions(
    star: Star,
    operations: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Count operations and sum ``measures`` by ``group_keys``, operation type and dimension."""
    states = read_code_lookup(star.silver, "municipio", "id AS sk_geografia", "uf")
    period_key = col("sk_competencia")
    enriched = operations.join(
        broadcast_if_small(states), "sk_geografia", "left"
    ).withColumn(
        "ano_mes", when(period_key != INVALID_DATE_KEY, month_from_key(period_key))
    )
    # Client has high cardinality, but the other dimensions have few combinations. Pre-aggregating
    # those in one grouping set processes each fact row twice instead of six times.
    base_keys, (client_key, *other_keys) = [
        *group_keys,
        "sk_tipo_operacao",
    ], _BREAKDOWN_DIMENSIONS.values()
    sums = [F.sum(measure).alias(measure) for measure in measures]
    pre_aggregated = enriched.groupingSets(
        [[*base_keys, client_key], [*base_keys, *other_keys]],
        *base_keys,
        client_key,
        *other_keys,
    ).agg(
        (grouping(client_key) == 0).alias("of_client"),
        count("*").alias("operations"),
        *sums,
    )
    non_client_dims = lit(
        [dim for dim in (*_BREAKDOWN_DIMENSIONS, "total") if dim != "client"]
    )
    dims = when(col("of_client"), lit(["client"])).otherwise(non_client_dims)
    dim_values = (
        when(col("axis") == dim, col(key)).alias(key)
        for dim, key in _BREAKDOWN_DIMENSIONS.items()
    )
    return (
        pre_aggregated.withColumn(
            "ano_mes", coalesce(month_label("ano_mes"), lit(INVALID_MONTH_LABEL))
        )
        .withColumn("axis", explode(dims))
        .groupBy("axis", *base_keys, *dim_values)
        .agg(F.sum("operations").alias("operations"), *sums)
        .withColumn("receita", col("receita").cast("decimal(24,2)"))
    )


def billing_leak(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Summarize storage billed below tariff per client and year, including the worst month."""
    billing_diff = col("diferenca_cobranca")
    is_underbilled = billing_diff < 0
    worst_invoice = F.min(when(is_underbilled, struct(billing_diff, "sk_competencia")))
    columns = (
        "sk_cliente",
        "ano",
        "sk_competencia",
        "valor_cobrado",
        "diferenca_cobranca",
    )
    invoices = open_star(spark, source, selection).read(
        "ft_armazenagem_cobranca", *columns
    )
    return invoices.groupBy("sk_cliente", "ano").agg(
        count("*").alias("invoices"),
        count_if(billing_diff.isNull()).alias("unpriced"),
        count_if(is_underbilled).alias("underbilled"),
        F.sum("valor_cobrado").alias("billed"),
        total(billing_diff).alias("net_difference"),
        coalesce_zero(sum_where(is_underbilled, -billing_diff)).alias("leaked"),
        worst_invoice["sk_competencia"].alias("worst_competencia"),
    )


def client_year_scorecard(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Compute yearly orders, margin and revenue per client, with rank, share and prior year."""
    star = open_star(spark, source, selection)
    # Union the two fact tables, since a join would fan out and inflate the measures.
    activity = union_all(
        [
            star.orders("sk_cliente", "ano"),
            star.read("ft_mc_operacao", "sk_cliente", "ano", "receita", "mc"),
        ]
    )
    client_years = materialize(
        activity.filter(col("ano") != INVALID_DATE_KEY)
        .groupBy("sk_cliente", "ano")
        .agg(
            count("ss").alias("pedidos"),
            total("receita").alias("receita"),
            total("mc").alias("mc"),
        )
    )
    yearly_totals = with_known_size(
        client_years.groupBy("ano").agg(F.sum("receita").alias("year_total"))
    )
    ranked = with_rank(client_years, "ano", "receita", "sk_cliente", "revenue_rank")
    prior_year_window = (
        Window.partitionBy("sk_cliente").orderBy("ano").rangeBetween(-1, -1)
    )
    return lookup_join(
        ranked,
        yearly_totals,
        "ano",
        "inner",
        spread_by="sk_cliente",
        keys_from=client_years,
    ).select(
        *ranked.columns,
        safe_divide("receita", "year_total").alias("revenue_share"),
        F.max("receita").over(prior_year_window).alias("receita_prior_year"),
    )


def tax_as_of_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Compare revenue tax at the rate in effect each month with tax at the latest rate.

    The margin fact table applies the latest rate to all history to keep years comparable. This
    report shows how much that misstates each month.
    """
    silver = open_silver(spark, source)
    monthly_revenue = (
        silver.read("lancamento", "tipo", "competencia", "valor")
        .filter(is_freight() | is_storage())
        .groupBy("tipo", "competencia")
        .agg(count("*").alias("invoices"), F.sum("valor").alias("receita"))
    )
    revenue_with_rate = with_effective_parameter(
        monthly_revenue, silver, REVENUE_TAX, "competencia", "rate_in_force"
    )
    as_of_tax = col("receita") * col("rate_in_force")
    latest_tax = col("receita") * latest_parameter(silver, REVENUE_TAX)
    taxes = {
        "tax_in_force": as_of_tax,
        "tax_newest": latest_tax,
        "difference": latest_tax - as_of_tax,
    }
    return revenue_with_rate.withColumns(
        {name: tax.cast("decimal(34,6)") for name, tax in taxes.items()}
    )
