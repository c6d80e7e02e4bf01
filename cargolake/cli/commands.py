"""CLI commands. Each parameter after ``spark`` becomes an option of the same name."""

import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cargolake.bronze.extract import extract_tables
from cargolake.bronze.feeds import ingest_postings, load_organizations
from cargolake.bronze.mirror import upsert_order_phases, get_order_phase_mirror
from cargolake.catalog import discover_jobs, get_doc_summary
from cargolake.gold.build import build_gold
from cargolake.gold.incremental import merge_suppliers, refresh_tracking
from cargolake.gold.refresh import refresh_facts
from cargolake.gold.selection import Selection
from cargolake.plans.chain import Settings, run_pipeline
from cargolake.plans.nightly import apply_load
from cargolake.policy import TODAY
from cargolake.quality.bands import Bands
from cargolake.quality.gold_checks import validate_gold
from cargolake.quality.staging_checks import staging_ruler
from cargolake.silver.build import build_silver
from cargolake.silver.rules import APPROVED_MEASURES
from cargolake.sources.changelog import LoggedTable
from cargolake.sources.database import Database, StagingDatabase
from cargolake.sources.files import join_path
from cargolake.sources.lake import Lake, open_raw
from cargolake.sources.literals import literal_table
from cargolake.sources.tables import StagingFolder, Tables
from cargolake.streaming.daily_otif import daily_otif_tables, follow_daily_otif
from cargolake.streaming.ledger import ingest_ledger
from cargolake.streaming.order_state import follow_orders, order_state_table
from cargolake.warehouse.load import load_warehouse, reload_years
from cargolake.warehouse.targets import DatabaseWarehouse, FolderWarehouse, Warehouse

_Properties = Mapping[str, str] | None

_DEFAULT_SCHEMAS = ("public",)


def run(
    spark: SparkSession,
    source: str,
    lake: str,
    target: str,
    run_id: str,
    schemas: Sequence[str] = _DEFAULT_SCHEMAS,
    source_login: _Properties = None,
    target_login: _Properties = None,
    tables: Sequence[str] | None = None,
    bands: Bands | None = None,
    expected: Mapping[str, int] = APPROVED_MEASURES,
    today: date = TODAY,
    years: Sequence[int] | None = None,
    until: str | None = None,
    keep_going: bool = False,
) -> DataFrame:
    """Run the pipeline from staging to warehouse, stopping at the first failed quality gate."""
    config = Settings(
        source=_open_staging(spark, source, schemas, source_login),
        lake=Lake(spark, lake),
        warehouse=_open_warehouse(spark, target, target_login),
        tables=tables,
        bands=bands,
        expected=expected,
        today=today,
        years=years,
    )
    return run_pipeline(config, run_id, until, keep_going)


def check_staging(
    spark: SparkSession,
    source: str,
    schemas: Sequence[str] = _DEFAULT_SCHEMAS,
    source_login: _Properties = None,
    bands: Bands | None = None,
) -> DataFrame:
    """Validate staging data with volume, service level, flow and margin checks."""
    return staging_ruler(
        spark, _open_staging(spark, source, schemas, source_login), bands
    )


def bronze(
    spark: SparkSession,
    source: str,
    lake: str,
    tables: Sequence[str] | None = None,
    schemas: Sequence[str] = _DEFAULT_SCHEMAS,
    source_login: _Properties = None,
) -> DataFrame:
    """Ingest a staging folder or database into bronze and reconcile the row counts."""
    staging = _open_staging(spark, source, schemas, source_login)
    return extract_tables(staging, Lake(spark, lake).bronze, tables)


def silver(
    spark: SparkSession,
    lake: str,
    expected: Mapping[str, int] = APPROVED_MEASURES,
    keep_going: bool = False,
) -> DataFrame:
    """Apply the cleaning rules to bronze and audit each against its approved baseline."""
    layers = Lake(spark, lake)
    return build_silver(layers.bronze.completed(keep_going), layers.silver, expected)


def gold(
    spark: SparkSession,
    lake: str,
    today: date = TODAY,
    keep_keys: bool = False,
    keep_going: bool = False,
) -> DataFrame:
    """Build the star schema from silver."""
    layers = Lake(spark, lake)
    return build_gold(
        layers.silver.completed(keep_going), layers.gold, today, keep_keys
    )


def check_gold(
    spark: SparkSession,
    lake: str,
    bands: Bands | None = None,
    invalid_rows: int | None = None,
) -> DataFrame:
    """Validate stored gold tables with reconciliation, referential integrity and KPI checks."""
    return validate_gold(Lake(spark, lake), bands, invalid_rows)


def publish(
    spark: SparkSession,
    lake: str,
    target: str,
    target_login: _Properties = None,
    years: Sequence[int] | None = None,
    max_partitions: int | None = None,
) -> DataFrame:
    """Load gold into the warehouse and reconcile every table and year."""
    warehouse = _open_warehouse(spark, target, target_login)
    return load_warehouse(Lake(spark, lake), warehouse, years, max_partitions)


def republish(
    spark: SparkSession,
    lake: str,
    target: str,
    years: Sequence[int],
    fact: str = "ft_frete",
    amount: str = "valor_frete_icms",
) -> DataFrame:
    """Reload selected years of a fact table in a folder warehouse and report any stale years."""
    return reload_years(
        Lake(spark, lake).gold, FolderWarehouse(spark, target), fact, years, amount
    )


def refresh(spark: SparkSession, source: str, lake: str, since: datetime) -> DataFrame:
    """Rebuild only the tracking fact's year partitions affected by new or late-arriving rows."""
    return refresh_tracking(open_raw(spark, source), Lake(spark, lake).gold, since)


def refresh_others(
    spark: SparkSession, source: str, lake: str, since: datetime, today: date = TODAY
) -> DataFrame:
    """Rewrite only the other nine facts' year partitions changed by new or late-arriving rows."""
    return refresh_facts(open_raw(spark, source), Lake(spark, lake).gold, since, today)


def nightly(
    spark: SparkSession, source: str, lake: str, last_load: datetime
) -> DataFrame:
    """Append new loads to bronze and silver, and update the affected flags."""
    return apply_load(StagingFolder(spark, source), Lake(spark, lake), last_load)


def compact(spark: SparkSession, lake: str) -> DataFrame:
    """Compact the change logs of the mirror and streaming tables."""
    batch_counts = [
        (view, table.compact())
        for view, table in _get_logged_tables(Lake(spark, lake)).items()
    ]
    return literal_table(spark, "view string, batches int", batch_counts)


def mirror_passages(
    spark: SparkSession, load: str, load_name: str, lake: str
) -> DataFrame:
    """Upsert a nightly load of order phase records into the mirror and list the applied loads."""
    mirror = get_order_phase_mirror(Lake(spark, lake).bronze)
    upsert_order_phases(mirror, load_name, spark.read.parquet(load))
    return literal_table(spark, "load_name string", zip(mirror.applied_batches()))


def add_suppliers(spark: SparkSession, load: str, load_name: str, lake: str) -> None:
    """Merge suppliers from an appointments load into their dimension, preserving existing keys."""
    layers = Lake(spark, lake)
    existing_appointments = (
        layers.silver.read("agendamento") if layers.silver.has("agendamento") else None
    )
    merge_suppliers(
        layers.gold, load_name, spark.read.parquet(load), existing_appointments
    )


def land_organizations(
    spark: SparkSession, clients: str, network: str, lake: str
) -> None:
    """Load the two organization CSV feeds into one typed bronze table."""
    load_organizations(clients, network, Lake(spark, lake).bronze)


def land_postings(spark: SparkSession, feed: str, lake: str) -> DataFrame:
    """Ingest a JSON Lines feed of invoices and costs into bronze without precision loss."""
    return ingest_postings(feed, Lake(spark, lake).bronze)


def stream_ledger(
    spark: SparkSession, landing: str, lake: str, every: str | None = None
) -> None:
    """Stream stock movements from the landing folder into bronze exactly once."""
    input_path = join_path(landing, "movimento_estoque")
    ingest_ledger(input_path, Lake(spark, lake).bronze, every=every).awaitTermination()


def stream_orders(
    spark: SparkSession, landing: str, source: str, lake: str, every: str | None = None
) -> None:
    """Stream each order's furthest phase into gold, using the phase lookup from the source."""
    input_path = join_path(landing, "pedido_fase")
    layer = Lake(spark, lake).gold
    follow_orders(
        input_path, open_raw(spark, source), layer, every=every
    ).awaitTermination()


def stream_otif(
    spark: SparkSession, landing: str, lake: str, every: str | None = None
) -> None:
    """Stream each client's daily on-time delivery metrics into gold."""
    orders_path = join_path(landing, "pedido")
    deliveries_path = join_path(landing, "entrega")
    follow_daily_otif(
        orders_path, deliveries_path, Lake(spark, lake).gold, every=every
    ).awaitTermination()


def jobs(spark: SparkSession) -> DataFrame:
    """List the reports, audits, checks, models and single-table builds that can be run by name."""
    rows = (
        (name, get_doc_summary(function)) for name, function in discover_jobs().items()
    )
    return literal_table(spark, "job string, purpose string", rows)


def job(
    spark: SparkSession,
    name: str,
    source: str,
    into: str | None = None,
    selection: Selection | None = None,
    selections: Mapping[str, Selection] | None = None,
    today: date | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Run one job by name."""
    function = discover_jobs().get(name)
    if function is None:
        raise SystemExit(
            f"cargolake: no job is named {name}; the jobs command lists them"
        )
    parameter_names = inspect.signature(function).parameters.keys()
    options = {
        "selection": selection,
        "selections": selections,
        "today": today,
        "years": years,
    }
    job_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - parameter_names:
        raise SystemExit(f"cargolake: {name} takes no --{min(unsupported)}")
    output_kwargs = dict.fromkeys({"lake", "target", "report"} & parameter_names, into)
    return function(spark, source, **output_kwargs, **job_kwargs)


def tables(spark: SparkSession, lake: str) -> DataFrame:
    """List the SQL view names of the lake's tables."""
    return literal_table(spark, "view string", zip(Lake(spark, lake).register_views()))


def sql(spark: SparkSession, lake: str, statement: str) -> DataFrame:
    """Run a SQL statement over the lake's tables."""
    Lake(spark, lake).register_views()
    for view, table in _get_logged_tables(Lake(spark, lake)).items():
        table.read().createOrReplaceTempView(view)
    return spark.sql(statement)


def _get_logged_tables(lake: Lake) -> dict[str, LoggedTable]:
    """Return the existing merge-on-read tables, keyed by view name."""
    tables_by_layer = {
        "bronze": [get_order_phase_mirror(lake.bronze)],
        "gold": [order_state_table(lake.gold), *daily_otif_tables(lake.gold)],
    }
    tables_by_view = {
        f"{layer}_{table.name}": table
        for layer in tables_by_layer
        for table in tables_by_layer[layer]
    }
    return {view: table for view, table in tables_by_view.items() if table.exists()}


def _open_staging(
    spark: SparkSession, source: str, schemas: Sequence[str], credentials: _Properties
) -> Tables:
    if source.startswith("jdbc:"):
        return StagingDatabase(Database(spark, source, credentials), schemas)
    return StagingFolder(spark, source)


def _open_warehouse(
    spark: SparkSession, target: str, credentials: _Properties
) -> Warehouse:
    if target.startswith("jdbc:"):
        return DatabaseWarehouse(Database(spark, target, credentials))
    return FolderWarehouse(spark, target)


COMMANDS = {
    command.__name__.replace("_", "-"): command
    for command in (
        run,
        check_staging,
        bronze,
        silver,
        gold,
        check_gold,
        publish,
        republish,
        nightly,
        refresh,
        refresh_others,
        mirror_passages,
        add_suppliers,
        land_organizations,
        land_postings,
        stream_ledger,
        stream_orders,
        stream_otif,
        compact,
        jobs,
        job,
        tables,
        sql,
    )
}
