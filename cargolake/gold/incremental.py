"""Incrementally update gold tables without a full rebuild, preserving existing surrogate keys."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from cargolake.functions.dates import is_loaded_since
from cargolake.gold.keys import extend_stored_dimensions
from cargolake.gold.model import DerivedStar
from cargolake.operators.joins import lookup_join, with_known_size
from cargolake.operators.numbering import assign_new_surrogate_keys
from cargolake.operators.reshape import union_all
from cargolake.session import run_concurrently
from cargolake.silver.conformed import ConformedTables
from cargolake.sources.lake import Layer
from cargolake.sources.literals import literal_table
from cargolake.sources.scratch import temporary_steps
from cargolake.sources.tables import FilteredTables, Tables
from cargolake.sources.upsert import UpsertTable

# Source tables of the tracking fact that are loaded nightly, all keyed by order.
ORDER_TABLES = ("pedido", "pedido_item", "pedido_fase", "entrega")

_REFRESH_REPORT_SCHEMA = """
    ano int, affected boolean, rows_before bigint, rows_after bigint,
    delivered_before bigint, delivered_after bigint
"""


@temporary_steps()
def merge_suppliers(
    gold: Layer,
    load_name: str,
    appointments: DataFrame,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Upsert a load's suppliers into ``dim_fornecedor`` and return the updated dimension.

    Existing suppliers keep their surrogate keys and new ones get the next keys in sequence, so
    foreign keys stay valid in fact partitions that are not reloaded. ``first_loaded`` and
    ``last_loaded`` are a supplier's earliest and latest load timestamps. A full build does not
    store them, so the first merge after one requires that build's appointments as ``earlier``.
    """
    table = UpsertTable(gold, "dim_fornecedor", ["fornecedor"])
    if gold.has("dim_fornecedor") and "first_loaded" not in table.read().columns:
        if earlier is None:
            raise ValueError(
                "dim_fornecedor has no load spans yet; pass its earlier appointments"
            )
        appointments = union_all([earlier, appointments])
        load_name = f"{load_name}-after-{gold.version('dim_fornecedor')}"
    updates = appointments.filter(col("fornecedor").isNotNull()).selectExpr(
        "CAST(NULL AS bigint) AS sk_fornecedor",
        "fornecedor",
        "_carregado_em AS first_loaded",
        "_carregado_em AS last_loaded",
    )
    table.merge(load_name, updates, _deduplicate_suppliers)
    return table.read()


def _deduplicate_suppliers(rows: DataFrame) -> DataFrame:
    has_key = col("sk_fornecedor").isNotNull()
    incoming = rows.filter(~has_key).select("fornecedor")
    new_keys = assign_new_surrogate_keys(
        rows.filter(has_key), incoming, "sk_fornecedor"
    )
    return (
        union_all([rows, new_keys])
        .groupBy("fornecedor")
        .agg(
            F.max("sk_fornecedor").alias("sk_fornecedor"),
            F.min("first_loaded").alias("first_loaded"),
            F.max("last_loaded").alias("last_loaded"),
        )
        .select("sk_fornecedor", "fornecedor", "first_loaded", "last_loaded")
    )


@temporary_steps()
def refresh_tracking(raw: Tables, gold: Layer, loaded_since: datetime) -> DataFrame:
    """Rebuild the ``ft_tracking`` year partitions affected by loads at or after ``loaded_since``.

    A late-arriving order line, phase event or delivery affects the year its order was requested
    in, however long ago. A corrected order also affects the year it was previously stored under.
    Other partitions are not rewritten. Returns row counts per year before and after the refresh.
    """
    counts_before, affected_years, dimensions = run_concurrently(
        raw.spark,
        lambda task: task(),
        [
            partial(_count_tracking_rows, gold),
            partial(_find_affected_years, raw, gold, loaded_since),
            partial(extend_stored_dimensions, raw, gold, "ft_tracking"),
        ],
    )
    if order_ranges := [bounds for bounds in affected_years.values() if bounds]:
        # Order numbers increase over time, so a range filter lets scans skip other years' files.
        lower_bounds, upper_bounds = zip(*order_ranges, strict=True)
        in_order_range = col("ss").between(min(lower_bounds), max(upper_bounds))
        filters = dict.fromkeys(ORDER_TABLES, in_order_range)
        filters["pedido"] = in_order_range & F.year("dt_solicitacao").isin(
            *affected_years
        )
        star = DerivedStar(
            ConformedTables(FilteredTables(raw, filters)), dimensions=dimensions
        )
        gold.replace_partitions("ft_tracking", star.read("ft_tracking"), "ano")
        written_years = {
            row.ano for row in star.orders("ano").select("ano").distinct().collect()
        }
        for year in (affected_years.keys() & counts_before.keys()) - written_years:
            gold.empty_partition("ft_tracking", "ano", year)

    report = []
    for year, (rows, delivered) in sorted(_count_tracking_rows(gold).items()):
        rows_before, delivered_before = counts_before.get(year, (0, 0))
        report.append(
            (
                year,
                year in affected_years,
                rows_before,
                rows,
                delivered_before,
                delivered,
            )
        )
    return literal_table(raw.spark, _REFRESH_REPORT_SCHEMA, report)


def _find_affected_years(
    raw: Tables, gold: Layer, loaded_since: datetime
) -> dict[int, tuple[int, int] | None]:
    """Map each year that has or had a changed order to its current order number range, if any."""
    increments = (
        raw.read(name).filter(is_loaded_since(loaded_since)) for name in ORDER_TABLES
    )
    changed_keys = with_known_size(
        union_all(df.select("ss") for df in increments).distinct()
    )
    stored = lookup_join(
        gold.read("ft_tracking"), changed_keys, "ss", "left_semi", spread_by="id"
    )
    affected_years = {
        row.ano: None for row in stored.select("ano").distinct().collect()
    }
    year_stats = (
        raw.read("pedido")
        .join(changed_keys.withColumn("is_new", lit(True)), "ss", "left")
        .groupBy(F.year("dt_solicitacao"))
        .agg(bool_or("is_new"), F.min("ss"), F.max("ss"))
    )
    for year, has_changes, lower_bound, upper_bound in year_stats.collect():
        if has_changes or year in affected_years:
            affected_years[year] = (lower_bound, upper_bound)
    return affected_years


def _count_tracking_rows(gold: Layer) -> dict[int, tuple[int, int]]:
    by_year = (
        gold.read("ft_tracking").groupBy("ano").agg(count("*"), count_if("fl_entregue"))
    )
    return {year: (rows, delivered) for year, rows, delivered in by_year.collect()}
