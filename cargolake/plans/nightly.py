"""Apply nightly incremental loads to existing bronze and silver layers without a full rebuild.

Tables with a load timestamp are append-only. Two flags are derived from other tables, and a silver
table is rewritten only if such a flag changes on one of its existing rows.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from cargolake.bronze.extract import NIGHTLY_JOURNAL, with_lineage
from cargolake.functions.dates import timestamp_ntz_literal
from cargolake.functions.numbers import total
from cargolake.operators.cleaning import flag_members
from cargolake.operators.reshape import union_all
from cargolake.session import ResultCache, run_concurrently
from cargolake.silver.conformed import ConformedTables
from cargolake.silver.rules import RULES
from cargolake.sources.files import read_json, write_json
from cargolake.sources.lake import Lake, Layer
from cargolake.sources.literals import literal_table
from cargolake.sources.schemas import LOADED_TABLES, staging_schema
from cargolake.sources.scratch import materialize, temporary_steps
from cargolake.sources.tables import FilteredTables, Tables

# Flags derived from other tables: (join key, flag column, getter for the keys to flag).
_DERIVED_FLAGS = {
    "pedido": ("ss", "fl_timeline_inconsistente", attrgetter("broken_orders")),
    "movimento_estoque": (
        "item_id",
        "fl_razao_nao_concilia",
        attrgetter("unreconciled_items"),
    ),
}

_REPORT_SCHEMA = "table_name string, source_rows long, bronze_rows long, silver_rows long, ok boolean"
_COMPARISON_SCHEMA = """
    table_name string, rows_before bigint, rows_after bigint, flagged_before bigint,
    flagged_after bigint, reflagged bigint
"""


class _LoadStats(NamedTuple):
    """A table's row count and high watermark (its latest load timestamp, as a sortable string)."""

    rows: int = 0
    latest: str | None = None


def apply_load(
    source: Tables, lake: Lake, until: datetime, counted: ResultCache | None = None
) -> DataFrame:
    """Append the rows loaded after the bronze watermark and up to ``until``, and reconcile counts.

    The load is recorded in a journal before it starts. An interrupted load is completed first, and
    repeating a load adds no rows. Loads that share the ``counted`` cache recount a layer only after
    it has been written to.
    """
    spark = lake.spark
    path = lake.bronze.location(NIGHTLY_JOURNAL)
    counted = counted or ResultCache()
    journal = read_json(spark, path) or {"applied": [], "open": None}
    if journal["open"]:
        _carry(source, lake, journal["open"], counted, resumed=True)
        journal["applied"].append(journal["open"]["until"])
    bronze_stats = _get_bronze_load_stats(
        lake.bronze.completed(accept_failed=True), counted
    )
    watermarks = {name: stats.latest for name, stats in bronze_stats.items()}
    load = {"id": uuid.uuid4().hex, "after": watermarks, "until": str(until)}
    write_json(spark, path, {**journal, "open": load})
    report_df = _carry(
        source, lake, load, counted, repeated=str(until) in journal["applied"]
    )
    write_json(
        spark,
        path,
        {"applied": sorted({*journal["applied"], str(until)}), "open": None},
    )
    return report_df


def apply_loads(source: Tables, lake: Lake, cutoffs: Sequence[datetime]) -> DataFrame:
    """Apply one load per cutoff, and compare each silver table's rows and flags before and after.

    ``reflagged`` counts the pre-existing rows whose flag status changed.
    """
    flag_tables = [name for name in LOADED_TABLES if _flag_columns(name)]
    no_flag_tables = [name for name in LOADED_TABLES if name not in flag_tables]
    initial_dfs = [_count_by_key_and_flag(lake.silver, name) for name in flag_tables]
    before_dfs = run_concurrently(lake.spark, materialize, initial_dfs)
    rows_before = lake.silver.row_counts(no_flag_tables)
    counted = ResultCache()
    for until in cutoffs:
        apply_load(source, lake, until, counted)
    silver = lake.silver.completed()
    rows_after = _get_silver_row_counts(silver, counted)

    def compare_table(name: str, before_df: DataFrame) -> DataFrame:
        joined_df = before_df.toDF("key", "was", "old").join(
            _count_by_key_and_flag(silver, name), "key", "full"
        )
        return joined_df.agg(
            lit(name).alias("table_name"),
            total("old").alias("rows_before"),
            total("count").alias("rows_after"),
            count_if("was").alias("flagged_before"),
            count_if("flagged").alias("flagged_after"),
            count_if(col("was") != col("flagged")).alias("reflagged"),
        )

    no_flag_rows = (
        (name, rows_before[name], rows_after[name], 0, 0, 0) for name in no_flag_tables
    )
    no_flag_df = literal_table(lake.spark, _COMPARISON_SCHEMA, no_flag_rows)
    return union_all([*map(compare_table, flag_tables, before_dfs), no_flag_df])


@temporary_steps()
def _carry(
    source: Tables,
    lake: Lake,
    load: dict,
    counted: ResultCache,
    *,
    resumed: bool = False,
    repeated: bool = False,
) -> DataFrame:
    """Apply one load to bronze and silver, appending only to the tables that have new rows.

    A ``resumed`` load may have been interrupted at any point, so it reruns every step; each is
    idempotent. A ``repeated`` load with no new rows skips the flag refresh, which it already did.
    """
    spark = lake.spark
    bronze = lake.bronze
    silver = lake.silver
    manifests = bronze.begin_build(), silver.begin_build()
    cutoff_filter = col("_carregado_em") <= timestamp_ntz_literal(load["until"])
    source_stats = _compute_load_stats(
        FilteredTables(source, dict.fromkeys(LOADED_TABLES, cutoff_filter))
    )

    def has_new_rows(name: str) -> bool:
        return (source_stats[name].latest or "") > (load["after"][name] or "")

    def build_load_filter(name: str) -> Column:
        watermark = load["after"][name]
        return (
            cutoff_filter & (col("_carregado_em") > timestamp_ntz_literal(watermark))
            if watermark
            else cutoff_filter
        )

    def append_to_bronze(name: str) -> DataFrame:
        source_df = source.read_as_found(name).filter(build_load_filter(name))
        ingested_at = lit(manifests[0].started_at)
        appended_df = bronze.append_once(
            name, load["id"], with_lineage(source_df, name, ingested_at)
        )
        # Files committed before an interruption look like older ones, so filter bronze on resume.
        return (
            bronze.read(name).filter(build_load_filter(name))
            if resumed
            else appended_df
        )

    def update_silver(name: str) -> None:
        if silver.has(name) and name in increments:
            silver.append_once(
                name, load["id"], conformed.conform(name, increments[name])
            )
        if not silver.has(name) or (
            check_flags and _has_stale_flags(silver, conformed, name)
        ):
            silver.write(name, conformed.read_as_found(name))

    pending_tables = [name for name in LOADED_TABLES if resumed or has_new_rows(name)]
    increments = dict(
        zip(
            pending_tables,
            run_concurrently(spark, append_to_bronze, pending_tables),
            strict=True,
        )
    )
    conformed = ConformedTables(bronze)
    check_flags = bool(increments) or not repeated
    run_concurrently(spark, update_silver, LOADED_TABLES)

    layer_counts = [
        {name: stats.rows for name, stats in source_stats.items()},
        {
            name: stats.rows
            for name, stats in _get_bronze_load_stats(bronze, counted).items()
        },
        _get_silver_row_counts(silver, counted),
    ]
    table_counts = {
        name: [counts[name] for counts in layer_counts] for name in LOADED_TABLES
    }
    for manifest, target_counts in zip(manifests, layer_counts[1:], strict=True):
        manifest.close(
            target_counts == layer_counts[0],
            loaded_until=load["until"],
            source_bronze_silver=table_counts,
        )
    report_rows = (
        (name, *counts, len(set(counts)) == 1) for name, counts in table_counts.items()
    )
    return literal_table(spark, _REPORT_SCHEMA, report_rows)


def _compute_load_stats(tables: Tables) -> dict[str, _LoadStats]:
    """Compute each incremental table's row count and watermark in one scan of the load timestamps."""
    load_times_df = union_all(
        tables.read(name, "_carregado_em").withColumn("number", lit(index))
        for index, name in enumerate(LOADED_TABLES)
    )
    stats_df = load_times_df.groupBy("number").agg(
        count("*"), F.max("_carregado_em").cast("string")
    )
    table_stats = {
        LOADED_TABLES[index]: _LoadStats(*stats) for index, *stats in stats_df.collect()
    }
    return dict.fromkeys(LOADED_TABLES, _LoadStats()) | table_stats


def _get_bronze_load_stats(
    bronze: Layer, counted: ResultCache
) -> dict[str, _LoadStats]:
    return counted.get(_versions(bronze), partial(_compute_load_stats, bronze))


def _get_silver_row_counts(silver: Layer, counted: ResultCache) -> dict[str, int]:
    return counted.get(_versions(silver), partial(silver.row_counts, LOADED_TABLES))


def _versions(layer: Layer) -> tuple[str, ...]:
    return layer.path, *map(layer.version, LOADED_TABLES)


def _has_stale_flags(silver: Layer, conformed: ConformedTables, name: str) -> bool:
    if name not in _DERIVED_FLAGS:
        return False
    key_col, flag_col, get_keys_to_flag = _DERIVED_FLAGS[name]
    stored_df = silver.read(name, key_col, flag_col).distinct()
    comparison_df = flag_members(
        stored_df, get_keys_to_flag(conformed.evidence), "deserved", row_key=key_col
    )
    return not comparison_df.filter(col(flag_col) != col("deserved")).isEmpty()


def _flag_columns(name: str) -> list[str]:
    return [rule.writes[0] for rule in RULES if rule.table == name and rule.writes]


def _count_by_key_and_flag(silver: Layer, name: str) -> DataFrame:
    """Count rows by key and by whether any flag is set."""
    key = col(staging_schema(name).names[0])
    is_flagged = expr(" OR ".join(_flag_columns(name)))
    return (
        silver.read(name).groupBy(key.alias("key"), is_flagged.alias("flagged")).count()
    )
