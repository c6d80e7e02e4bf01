"""Material flow reports that combine the receipt, stock and issue fact tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_if, grouping_id, lit

from cargolake.functions.dates import key_in_calendar, month_from_key, month_label
from cargolake.functions.numbers import safe_divide, sum_where, total
from cargolake.gold.model import Star, open_star
from cargolake.gold.selection import FACT_DATE_KEYS, SELECT_ALL, Selection
from cargolake.operators.reshape import union_all

MATERIAL_SELECTIONS = {
    "all": SELECT_ALL,
    "home": Selection(since=date(2025, 1, 1), until=date(2026, 8, 31), states=["XA"]),
    "flasks": Selection(groups=["FRASCO"], warehouses=["AZ01"]),
    "air": Selection(modes=["AEREO"]),
}

_HIERARCHY = ("grupo", "subgrupo", "marca")
_MONEY_TYPE = "decimal(24,2)"


def materials_panel(
    spark: SparkSession,
    source: str,
    selections: Mapping[str, Selection] = MATERIAL_SELECTIONS,
) -> DataFrame:
    """Compute monthly KPIs from eight fact tables for each named selection.

    Each fact table is read once for all selections. Stock is valued at each month's last snapshot.
    """
    star = open_star(spark, source)

    def read_with_month(fact_name: str, *columns: str) -> DataFrame:
        df = star.tagged(fact_name, selections, FACT_DATE_KEYS[fact_name], *columns)
        valid_df = df.filter(key_in_calendar(FACT_DATE_KEYS[fact_name]))
        return valid_df.withColumn("ano_mes", month_from_key(FACT_DATE_KEYS[fact_name]))

    def aggregate(df: DataFrame, **measures: Column) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(expr.alias(name) for name, expr in measures.items())
        )

    group_keys = ("selection", "ano_mes")
    row_count = count("*")
    is_closing_snapshot = _is_last_snapshot(star, month_from_key("sk_data_foto"))
    unioned = union_all(
        [
            aggregate(
                read_with_month("ft_estoque_foto", "valor_material"),
                stock_value=sum_where(is_closing_snapshot, "valor_material"),
            ),
            aggregate(
                read_with_month("ft_recebimento", "quantidade"),
                received_units=F.sum("quantidade"),
            ),
            aggregate(
                read_with_month("ft_saida", "quantidade"),
                issued_units=F.sum("quantidade"),
            ),
            aggregate(
                read_with_month("ft_frete", "valor_frete_icms"),
                freight_revenue=F.sum("valor_frete_icms"),
            ),
            aggregate(read_with_month("ft_agendamento"), appointments=row_count),
            aggregate(read_with_month("ft_validade"), expiring_lots=row_count),
            aggregate(read_with_month("ft_inventario"), stock_takes=row_count),
            aggregate(
                read_with_month(
                    "ft_tracking", "ss", "fl_entregue", "fl_no_prazo"
                ).distinct(),
                promised=row_count,
                delivered=count_if("fl_entregue"),
                on_time=count_if("fl_no_prazo"),
            ),
        ]
    )
    return aggregate(
        unioned, **{name: total(name) for name in unioned.columns[2:]}
    ).withColumns(
        {
            "ano_mes": month_label("ano_mes"),
            **{
                name: col(name).cast(_MONEY_TYPE)
                for name in ("stock_value", "freight_revenue")
            },
            "otif": safe_divide("on_time", "delivered"),
        }
    )


def item_hierarchy_flow(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Roll up yearly receipts, issues and closing stock by item group, subgroup and brand.

    An item is unmoved if it is in stock at year end and had no receipts or issues that year.
    """
    unfiltered_star = open_star(spark, source)
    star = unfiltered_star.selected(selection)
    item_keys = ("ano", "sk_item")
    stock_aliases = {
        "qtde_saldo": "stock_units",
        "valor_material": "stock_value",
        "m3_ocupado": "m3",
    }
    units_col_by_fact = {"ft_recebimento": "received_units", "ft_saida": "issued_units"}
    movements = (
        star.read(fact_name, *item_keys, "quantidade")
        .toDF(*item_keys, units_col)
        .withColumn("moved", lit(True))
        for fact_name, units_col in units_col_by_fact.items()
    )
    snapshots = star.read("ft_estoque_foto", *item_keys, "sk_data_foto", *stock_aliases)
    closing_stock = snapshots.filter(
        _is_last_snapshot(unfiltered_star, col("ano"))
    ).withColumnsRenamed(stock_aliases)

    sums = [
        total(name).alias(name)
        for name in (*units_col_by_fact.values(), *stock_aliases.values())
    ]
    depth = len(_HIERARCHY) - bit_count(grouping_id())
    return (
        union_all([*movements, closing_stock])
        .filter(col("ano").isNotNull())
        .groupBy(*item_keys)
        .agg(count("moved").alias("moves"), *sums)
        .join(
            unfiltered_star.read("dim_item", "sk_item", *_HIERARCHY), "sk_item", "left"
        )
        .groupingSets([["ano", *_HIERARCHY[:n]] for n in range(4)], "ano", *_HIERARCHY)
        .agg(
            lit(["total", *_HIERARCHY])[depth].alias("level"),
            count("*").alias("item_count"),
            count_if((col("moves") == 0) & (col("stock_units") > 0)).alias(
                "unmoved_items"
            ),
            *sums,
        )
        .selectExpr(
            *(
                "ano",
                "level",
                *_HIERARCHY,
                "item_count",
                "unmoved_items",
                *units_col_by_fact.values(),
            ),
            "stock_units",
            f"CAST(stock_value AS {_MONEY_TYPE})",
            "CAST(m3 AS decimal(22,4))",
        )
    )


def _is_last_snapshot(star: Star, period: Column) -> Column:
    """Return a predicate matching each period's last snapshot date across the whole fact table."""
    snapshot_dates = star.read("ft_estoque_foto", "sk_data_foto", "ano")
    closing_dates = snapshot_dates.groupBy(period).agg(F.max("sk_data_foto")).collect()
    return col("sk_data_foto").isin([date_key for _, date_key in closing_dates])
