"""Read interface for the star schema, whether stored in gold or derived from silver on demand."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from cargolake.gold import finance, inbound, outbound, stock
from cargolake.gold.dimensions import DIMENSIONS
from cargolake.gold.facts import Fact, FactInputs
from cargolake.gold.selection import (
    SELECT_ALL,
    Selection,
    filter_columns,
    prepare_selection_filters,
)
from cargolake.policy import TODAY
from cargolake.silver.conformed import open_silver
from cargolake.sources.lake import Lake
from cargolake.sources.tables import Tables

FACTS: dict[str, Fact] = {
    "ft_tracking": outbound.tracking,
    "ft_saida": outbound.stock_issues,
    "ft_mc_operacao": finance.margin,
    "ft_frete": finance.freight,
    "ft_armazenagem_cobranca": finance.storage_invoices,
    "ft_recebimento": inbound.receipts,
    "ft_agendamento": inbound.appointments,
    "ft_estoque_foto": stock.snapshots,
    "ft_validade": stock.lot_expiry,
    "ft_inventario": stock.stock_takes,
}
GOLD_TABLES = (*FACTS, *DIMENSIONS)
ORDER_SUMMARY = "resumo_pedido"


class Star(Tables):
    """Dimension and fact tables accessed by name, along with their ``silver`` source tables."""

    def __init__(self, silver: Tables):
        super().__init__(silver.spark)
        self.silver = silver

    def names(self) -> list[str]:
        return list(GOLD_TABLES)

    def orders(self, *columns: str) -> DataFrame:
        """Return ``ft_tracking`` at order grain, with ``ss`` and the given order-level columns.

        Service KPIs count orders, not lines. ``line_count``, ``quantidade`` and ``valor_item``
        are aggregated over each order's lines.
        """
        aggregates = outbound.line_aggregates(columns)
        lines = self.read(
            "ft_tracking", "ss", *(name for name in columns if name != "line_count")
        )
        if not aggregates:
            return lines.distinct()
        return lines.groupBy(*lines.drop(*aggregates).columns).agg(*aggregates.values())

    def selected(self, selection: Selection) -> "Star":
        """Return a view of this star schema with its facts filtered by ``selection``."""
        return self if selection == SELECT_ALL else _FilteredStar(self, selection)

    def tagged(
        self, name: str, selections: Mapping[str, Selection], *columns: str
    ) -> DataFrame:
        """Return each fact row once per matching selection, labelled in a ``selection`` column."""
        required_columns = dict.fromkeys(
            [*columns, *filter_columns(name, FACTS[name], *selections.values())]
        )
        df, predicates = prepare_selection_filters(
            self.read(name, *required_columns), name, self, selections
        )
        matched_labels = array(
            *(when(predicate, label) for label, predicate in predicates.items())
        )
        filtered = df.filter(reduce(or_, predicates.values(), lit(False)))
        labelled = filtered.select(explode(matched_labels).alias("selection"), *columns)
        return labelled.filter(col("selection").isNotNull())


class _FilteredStar(Star):
    def __init__(self, base_star: Star, selection: Selection):
        super().__init__(base_star.silver)
        self._whole = base_star
        self._selection = selection

    def read(self, name: str, *columns: str) -> DataFrame:
        if name not in FACTS:
            return self._whole.read(name, *columns)
        output_columns = columns or FACTS[name].columns
        return self._whole.tagged(name, {"": self._selection}, *output_columns).drop(
            "selection"
        )


class StoredStar(Star):
    """Star schema read from the gold layer, using the order ``summary`` if one is up to date."""

    def __init__(self, silver: Tables, gold: Tables, summary: DataFrame | None = None):
        super().__init__(silver)
        self._gold = gold
        self._summary = summary

    def read(self, name: str, *columns: str) -> DataFrame:
        return self._gold.read(name, *columns)

    def orders(self, *columns: str) -> DataFrame:
        if self._summary is not None and set(columns) <= set(self._summary.columns):
            return self._summary.select("ss", *columns)
        return super().orders(*columns)


class DerivedStar(Star):
    """Star schema defined as query plans over the silver layer.

    ``dimensions`` supplies prebuilt dimensions, such as a stored one whose keys must stay stable.
    Set ``many_facts`` when building most of the facts, so they share intermediate results.
    """

    def __init__(
        self,
        silver: Tables,
        today: date = TODAY,
        dimensions: Mapping[str, DataFrame] | None = None,
        many_facts: bool = False,
    ):
        super().__init__(silver)
        self._inputs = FactInputs(silver, today, dimensions or {}, many_facts)

    def read(self, name: str, *columns: str) -> DataFrame:
        if name in FACTS:
            output_columns = columns or FACTS[name].columns
            return (
                FACTS[name].build(self._inputs, output_columns).select(*output_columns)
            )
        dimension = self._inputs.dimension(name)
        return dimension.select(*columns) if columns else dimension

    def orders(self, *columns: str) -> DataFrame:
        return outbound.build_tracked_orders(self._inputs, columns)


def open_star(
    spark: SparkSession, source: str, selection: Selection = SELECT_ALL
) -> Star:
    """Open the star schema stored at ``source``, or derive it if there is no gold manifest."""
    silver = open_silver(spark, source)
    lake = Lake(spark, source)
    if not lake.gold.manifest():
        return DerivedStar(silver).selected(selection)
    return StoredStar(
        silver, lake.gold.completed(), _read_current_summary(lake)
    ).selected(selection)


def _read_current_summary(lake: Lake) -> DataFrame | None:
    manifest = lake.marts.manifest() or {}
    if manifest.get("verdict") != "OK" or manifest[
        "tracking_version"
    ] != lake.gold.version("ft_tracking"):
        return None
    return lake.marts.read(ORDER_SUMMARY).withColumnRenamed("goods_value", "valor_item")
