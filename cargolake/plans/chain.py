"""The nightly staging-to-warehouse pipeline, run as a single resumable job."""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from cargolake.bronze.extract import extract_tables
from cargolake.gold.build import build_gold
from cargolake.gold.model import GOLD_TABLES
from cargolake.operators.counts import YearCounts
from cargolake.policy import TODAY
from cargolake.quality.bands import BANDS_VERSION, Bands
from cargolake.quality.gold_checks import validate_gold
from cargolake.quality.staging_checks import staging_ruler
from cargolake.session import with_defaults
from cargolake.silver.build import build_silver
from cargolake.silver.rules import APPROVED_MEASURES
from cargolake.sources.files import join_path, read_json, write_json
from cargolake.sources.lake import Lake
from cargolake.sources.literals import literal_table
from cargolake.sources.schemas import STAGING_TABLES
from cargolake.sources.scratch import new_scratch_folder
from cargolake.sources.tables import StagingFolder, Tables
from cargolake.warehouse.load import load_warehouse
from cargolake.warehouse.targets import FolderWarehouse, Warehouse

_SUMMARY_SCHEMA = """
    stage string, stage_order int, tables_written int, rows_written bigint, failed_checks int
"""


@dataclass(frozen=True)
class Settings:
    """A run's source, targets and acceptance criteria. ``tables`` defaults to all tables."""

    source: Tables
    lake: Lake
    warehouse: Warehouse
    tables: Sequence[str] | None = None
    bands: Bands | None = None
    expected: Mapping[str, int] = field(default_factory=APPROVED_MEASURES.copy)
    today: date = TODAY
    years: Collection[int] | None = None
    # Cached row counts of the gold tables built by this run, keyed by their table versions.
    gold_rows: dict[tuple[str, ...], YearCounts] = field(
        default_factory=dict, init=False
    )


class StageResult(NamedTuple):
    """A stage's report and the number of tables and rows it wrote."""

    report: list[Row]
    tables_written: int = 0
    rows_written: int = 0


def _check_staging(run: Settings) -> StageResult:
    return StageResult(staging_ruler(run.lake.spark, run.source, run.bands).collect())


def _write_bronze(run: Settings) -> StageResult:
    report = extract_tables(run.source, run.lake.bronze, run.tables).collect()
    return StageResult(report, len(report), sum(row.bronze_rows for row in report))


def _write_silver(run: Settings) -> StageResult:
    # Accept a failed layer, since the pipeline only continues past one when keep_going is set.
    bronze = run.lake.bronze.completed(accept_failed=True)
    report = build_silver(bronze, run.lake.silver, run.expected).collect()
    row_counts = run.lake.silver.manifest()["rows_written"]
    return StageResult(report, len(row_counts), sum(row_counts.values()))


def _write_gold(run: Settings) -> StageResult:
    silver = run.lake.silver.completed(accept_failed=True)
    is_partial_load = run.years is not None
    report = build_gold(
        silver, run.lake.gold, run.today, keep_keys=is_partial_load
    ).collect()
    run.gold_rows[_gold_versions(run.lake)] = {
        (name, year): count for name, year, count in report
    }
    return StageResult(report, len(GOLD_TABLES), sum(row.row_count for row in report))


def _check_gold(run: Settings) -> StageResult:
    return StageResult(validate_gold(run.lake, run.bands).collect())


def _publish(run: Settings) -> StageResult:
    cached_counts = run.gold_rows.get(_gold_versions(run.lake))
    report = load_warehouse(
        run.lake, run.warehouse, run.years, gold_rows=cached_counts
    ).collect()
    return StageResult(
        report, len(GOLD_TABLES), sum(row.warehouse_rows for row in report)
    )


STAGES: dict[str, Callable[[Settings], StageResult]] = {
    "staging_ruler": _check_staging,
    "bronze_extract": _write_bronze,
    "silver_build": _write_silver,
    "gold_build": _write_gold,
    "gold_ruler": _check_gold,
    "warehouse_load": _publish,
}


def run_pipeline(
    run: Settings, run_id: str, until: str | None = None, keep_going: bool = False
) -> DataFrame:
    """Run the stages in order, each reading the previous persisted layer, and return a summary.

    Each completed stage saves its report under ``_runs/<run_id>`` in the lake and is skipped when
    that run is resumed. A stage with failed checks stops the run and is retried next time, unless
    ``keep_going`` is set, in which case the failures are recorded and the run continues. ``until``
    names the last stage to run.
    """
    if until is not None and until not in STAGES:
        raise ValueError(f"no such stage: {until}")
    spark, summary = run.lake.spark, []
    for order, (stage, run_stage) in enumerate(STAGES.items(), start=1):
        path = _stage_record_path(run.lake, run_id, stage)
        record = read_json(spark, path)
        if record is None or (record["failed_checks"] and not keep_going):
            if record is not None:
                _invalidate_records_from(run.lake, run_id, stage)
            record = _build_stage_record(run_stage(run))
            write_json(spark, path, record)
        num_failed = record["failed_checks"]
        summary.append(
            (stage, order, record["tables_written"], record["rows_written"], num_failed)
        )
        if stage == until or (num_failed and not keep_going):
            break
    return literal_table(spark, _SUMMARY_SCHEMA, summary)


def lake_full_run(
    spark: SparkSession, source: str, lake: str | None = None, target: str | None = None
) -> DataFrame:
    """Run the pipeline through silver, then resume it to the end; failed checks are only recorded.

    This suits the first run on new data, which has no approved ranges or expected metrics yet.
    """
    session = with_defaults(spark)
    warehouse = FolderWarehouse(
        session, target or new_scratch_folder(session, "warehouse")
    )
    run = Settings(
        StagingFolder(session, source), Lake(session, lake), warehouse, STAGING_TABLES
    )
    run_id = f"full-{uuid.uuid4().hex}"
    run_pipeline(run, run_id, until="silver_build", keep_going=True)
    return literal_table(
        spark, _SUMMARY_SCHEMA, run_pipeline(run, run_id, keep_going=True).collect()
    )


def _gold_versions(lake: Lake) -> tuple[str, ...]:
    return tuple(map(lake.gold.version, GOLD_TABLES))


def _build_stage_record(result: StageResult) -> dict:
    report = [row.asDict() for row in result.report]
    return {
        **result._asdict(),
        "report": report,
        "failed_checks": sum(not row.get("ok", True) for row in report),
        "bands_version": BANDS_VERSION,
    }


def _stage_record_path(lake: Lake, run_id: str, stage: str) -> str:
    return join_path(lake.path, "_runs", run_id, f"{stage}.json")


def _invalidate_records_from(lake: Lake, run_id: str, stage: str) -> None:
    """Invalidate the records of ``stage`` and all later stages, since a rerun makes them stale."""
    stage_names = list(STAGES)
    for stale_stage in reversed(stage_names[stage_names.index(stage) :]):
        write_json(lake.spark, _stage_record_path(lake, run_id, stale_stage), None)
