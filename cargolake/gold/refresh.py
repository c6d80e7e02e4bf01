"""Incrementally refresh all facts except tracking, rewriting only the changed year partitions.

Newly loaded rows determine which years may be affected. Only those years are rebuilt and compared
with the stored data. Tables without a load timestamp, such as items and code lookups, are assumed
to be unchanged.
"""

from collections.abc import Collection, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit

from cargolake.functions.dates import is_loaded_since
from cargolake.gold.build import census
from cargolake.gold.finance import posting_year
from cargolake.gold.keys import extend_stored_dimensions
from cargolake.gold.model import FACTS, DerivedStar, Star
from cargolake.operators.cleaning import flag_members
from cargolake.operators.joins import with_known_size
from cargolake.operators.reshape import union_all
from cargolake.policy import TODAY
from cargolake.session import ResultCache, run_concurrently
from cargolake.silver.conformed import ConformedTables
from cargolake.sources.files import read_json, write_json
from cargolake.sources.lake import Layer
from cargolake.sources.literals import literal_table
from cargolake.sources.scratch import materialize, temporary_steps
from cargolake.sources.tables import Tables

REFRESHED_FACTS = tuple(name for name in FACTS if name != "ft_tracking")

_REPORT_SCHEMA = """
    table_name string, ano int, rewritten boolean, rows_before bigint, rows_after bigint,
    rows_added bigint, rows_removed bigint
"""


@temporary_steps()
def refresh_facts(
    raw: Tables, gold: Layer, loaded_since: datetime, today: date = TODAY
) -> DataFrame:
    """Apply rows loaded at or after ``loaded_since`` and report row counts per fact and year.

    Existing suppliers and vehicles keep their keys. An updated row counts as removed and added.
    The refresh is idempotent: a rerun, even after an interruption, rewrites only partitions that
    still differ.
    """
    silver = ConformedTables(raw)
    dimensions = extend_stored_dimensions(raw, gold, *REFRESHED_FACTS)
    star = DerivedStar(silver, today, dimensions, many_facts=True)
    change_set = _ChangeSet(silver, loaded_since)
    partition_counts = census({name: gold.read(name) for name in REFRESHED_FACTS})

    def refresh_fact(name: str) -> list[tuple]:
        # An interrupted rewrite can lose a partition, so journal the years first for recovery.
        stored = gold.read(name)
        journal_path = gold.location("_refreshing", f"{name}.json")
        pending_years = read_json(raw.spark, journal_path) or []
        before = {
            year: count
            for (table, year), count in partition_counts.items()
            if table == name
        }
        years = list({*pending_years, *change_set.years_borne_on(name, stored, before)})
        write_json(raw.spark, journal_path, years)
        report = _rewrite_changed_partitions(gold, star, name, years, before)
        write_json(raw.spark, journal_path, [])
        return report

    reports = run_concurrently(raw.spark, refresh_fact, REFRESHED_FACTS)
    return literal_table(
        raw.spark, _REPORT_SCHEMA, (row for report in reports for row in report)
    )


def _rewrite_changed_partitions(
    gold: Layer,
    star: Star,
    name: str,
    years: list[int | None],
    before: Mapping[int | None, int],
) -> list[tuple]:
    """Rebuild a fact's ``years``, overwrite those that changed, and report on every partition."""
    stored = gold.read(name)
    changes = {}
    if years:
        rebuilt = materialize(_filter_by_years(star.read(name), years))
        changes = _count_changes_by_year(_filter_by_years(stored, years), rebuilt)
    report = []
    for year in before.keys() | changes.keys():
        rows_before, (added, removed) = before.get(year, 0), changes.get(year, (0, 0))
        rows_after = rows_before + added - removed
        report.append(
            (name, year, year in changes, rows_before, rows_after, added, removed)
        )
        if not rows_after:
            gold.empty_partition(name, "ano", year)
    if changes:
        gold.replace_partitions(name, _filter_by_years(rebuilt, list(changes)), "ano")
    return report


class _ChangeSet:
    """Identifies newly loaded rows and the fact partitions they affect."""

    def __init__(self, silver: ConformedTables, loaded_since: datetime):
        self._silver = silver
        self._is_new = is_loaded_since(loaded_since)
        self._found = ResultCache()

    def years_borne_on(
        self, name: str, stored: DataFrame, stored_years: Collection[int | None]
    ) -> set[int | None]:
        """Return the years of a fact that are affected by newly loaded rows.

        A year is affected if a new row belongs to it, was previously stored in it, or changes its
        existing rows. One match is enough, so each search of the stored rows skips the years
        already found.
        """
        source_search, *stored_searches = {
            "ft_saida": (self._issues, self._reflagged, self._moved_issues),
            "ft_frete": (partial(self._postings, "pedido_item"), self._moved_postings),
            "ft_mc_operacao": (
                partial(self._postings, "lancamento"),
                self._moved_postings,
            ),
            "ft_armazenagem_cobranca": (self._new_postings, self._moved_postings),
            "ft_recebimento": (self._new_receipts, self._moved_receipts),
            "ft_agendamento": (self._new_appointments, self._moved_appointments),
            "ft_estoque_foto": (self._new_snapshots, self._moved_snapshots),
            "ft_validade": (None, self._lots),
            "ft_inventario": (None,),
        }[name]
        years = _collect_years(source_search()) if source_search else set()
        for search in stored_searches:
            if remaining_years := [year for year in stored_years if year not in years]:
                years |= _collect_years(
                    search(_filter_by_years(stored, remaining_years))
                )
        return years

    def _issues(self) -> DataFrame:
        ledger = self._silver.read(
            "movimento_estoque", "id", "ss", "dt_movimento", "_carregado_em"
        )
        ledger = ledger.withColumn("ano", F.year("dt_movimento"))
        return self._new_or_of_changed_orders(ledger, "pedido", "pedido_fase")

    def _postings(self, order_table: str) -> DataFrame:
        postings = self._silver.read("lancamento").withColumn("ano", posting_year())
        return self._new_or_of_changed_orders(postings, "pedido", order_table)

    def _new_or_of_changed_orders(self, rows: DataFrame, *tables: str) -> DataFrame:
        changed_orders = with_known_size(
            union_all(map(self._orders_with_new, tables)).distinct()
        )
        candidates = rows.filter(self._is_new | col("ss").isNotNull())
        flagged = flag_members(
            candidates, changed_orders, "order_changed", row_key="id"
        )
        return flagged.filter(self._is_new | col("order_changed"))

    def _orders_with_new(self, table: str) -> DataFrame:
        if table == "lancamento":
            return self._new_postings().select("ss")
        return (
            self._silver.read(table, "ss", "_carregado_em")
            .filter(self._is_new)
            .select("ss")
        )

    def _new_postings(self) -> DataFrame:
        postings = self._silver.read("lancamento").withColumn("ano", posting_year())
        return self._once(
            "postings", postings.filter(self._is_new).select("id", "ss", "ano")
        )

    def _new_receipts(self) -> DataFrame:
        lines = self._silver.read("agendamento").select(
            "_carregado_em", inline("recebimentos")
        )
        lines = lines.selectExpr(
            "*", "year(dt_recebimento) AS ano", "ordem AS ordem_recebimento"
        )
        receipts = (
            lines.filter(self._is_new).select("ordem_recebimento", "ano").distinct()
        )
        return self._once("receipts", receipts)

    def _new_appointments(self) -> DataFrame:
        appointments = self._silver.read("agendamento").withColumn(
            "ano", F.year("dt_cadastro")
        )
        return self._once(
            "appointments", appointments.filter(self._is_new).select("id", "ano")
        )

    def _new_snapshots(self) -> DataFrame:
        stock = self._silver.read("estoque_snapshot").withColumn(
            "ano", F.year("dt_foto")
        )
        return self._once("snapshots", stock.filter(self._is_new).select("id", "ano"))

    def _once(self, kind: str, new_rows: DataFrame) -> DataFrame:
        """Cache the keys and years of the new rows by ``kind``, for reuse across all facts."""
        return self._found.get(kind, partial(with_known_size, new_rows))

    def _reflagged(self, stored: DataFrame) -> DataFrame:
        flags = stored.selectExpr(
            "sk_item AS item_id", "ano", "fl_razao_nao_concilia AS was"
        )
        unreconciled = self._silver.evidence.unreconciled_items
        reflagged = flag_members(
            flags.distinct(), unreconciled, "now", row_key="item_id"
        )
        return reflagged.filter("was != now")

    def _lots(self, stored: DataFrame) -> DataFrame:
        """Return all lots if any snapshot is new, since each uses the latest snapshot balance."""
        return stored.limit(0) if self._new_snapshots().isEmpty() else stored

    def _moved_issues(self, stored: DataFrame) -> DataFrame:
        ledger = self._silver.read("movimento_estoque", "id", "_carregado_em")
        return _find_reloaded_rows(
            stored, with_known_size(ledger.filter(self._is_new).select("id")), "id"
        )

    def _moved_postings(self, stored: DataFrame) -> DataFrame:
        return _find_reloaded_rows(stored, self._new_postings(), "id")

    def _moved_receipts(self, stored: DataFrame) -> DataFrame:
        return _find_reloaded_rows(stored, self._new_receipts(), "ordem_recebimento")

    def _moved_appointments(self, stored: DataFrame) -> DataFrame:
        appointments = stored.withColumnRenamed("agendamento", "id")
        return _find_reloaded_rows(appointments, self._new_appointments(), "id")

    def _moved_snapshots(self, stored: DataFrame) -> DataFrame:
        return _find_reloaded_rows(stored, self._new_snapshots(), "id")


def _find_reloaded_rows(stored: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Return stored rows whose key is in ``new_rows``, as they may have moved to another year."""
    return stored.select(key, "ano").join(new_rows.select(key), key, "left_semi")


def _collect_years(rows: DataFrame) -> set[int | None]:
    return {row.ano for row in rows.select("ano").distinct().collect()}


def _filter_by_years(rows: DataFrame, years: list[int | None]) -> DataFrame:
    return rows.filter(
        col("ano").isin(years) | (col("ano").isNull() & lit(None in years))
    )


def _count_changes_by_year(
    old_df: DataFrame, new_df: DataFrame
) -> dict[int | None, tuple[int, int]]:
    """Count rows added and removed in each changed year, comparing whole rows as multisets."""
    signed = new_df.withColumn("_net", lit(1)).unionByName(
        old_df.withColumn("_net", lit(-1))
    )
    deltas = (
        signed.groupBy(*new_df.columns)
        .agg(F.sum("_net").alias("net"))
        .filter("net != 0")
    )
    sums = (F.sum(greatest(sign * col("net"), lit(0))) for sign in (1, -1))
    return {
        year: (added, removed)
        for year, added, removed in deltas.groupBy("ano").agg(*sums).collect()
    }
