"""Full build of the gold layer."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cargolake.gold.keys import extend_stored_dimensions
from cargolake.gold.model import FACTS, DerivedStar, Star
from cargolake.operators.counts import YearCounts, count_rows_by_year
from cargolake.policy import TODAY
from cargolake.session import run_concurrently, with_defaults
from cargolake.silver.build import SILVER_TABLES, build_silver
from cargolake.sources.lake import Lake, Layer, open_raw
from cargolake.sources.literals import literal_table
from cargolake.sources.scratch import temporary_steps
from cargolake.sources.tables import Tables

_ROW_COUNT_SCHEMA = "table_name string, ano int, row_count bigint"


def write_table(star: Star, gold: Layer, name: str) -> DataFrame:
    """Overwrite a gold table and read it back. Fact tables are partitioned by ``ano``."""
    gold.write(name, star.read(name), partition_by="ano" if name in FACTS else None)
    return gold.read(name)


def census(tables: Mapping[str, DataFrame]) -> YearCounts:
    """Count rows per table and year, using ``None`` as the year for dimensions."""
    return count_rows_by_year(tables, by_year=FACTS)


@temporary_steps()
def build_gold(
    silver: Tables, gold: Layer, today: date = TODAY, keep_keys: bool = False
) -> DataFrame:
    """Rebuild all dimensions and facts, and return their row counts.

    Facts are fully overwritten, leaving no stale partitions. With ``keep_keys``, the vehicle and
    supplier dimensions keep their existing surrogate keys and new members are appended, which is
    required if only some years will be reloaded. The row counts are also saved to the layer's
    ``_manifest.json``.
    """
    manifest = gold.begin_build()
    stored_dims = extend_stored_dimensions(silver, gold, *FACTS) if keep_keys else {}
    star = DerivedStar(silver, today, stored_dims, many_facts=True)
    names = [name for name in star.names() if name not in stored_dims]
    written_tables = run_concurrently(
        silver.spark, partial(write_table, star, gold), names
    )
    counts = census(dict(zip(names, written_tables, strict=True)) | stored_dims)
    rows = [(name, year, count) for (name, year), count in counts.items()]
    manifest.close(
        True,
        today=today,
        partitions=[
            {"table": name, "ano": year, "rows": count} for name, year, count in rows
        ],
    )
    return literal_table(silver.spark, _ROW_COUNT_SCHEMA, rows)


def gold_build(spark: SparkSession, source: str, lake: str | None = None) -> DataFrame:
    """Build silver from the raw tables at ``source``, then build gold from that silver only."""
    target = Lake(with_defaults(spark), lake)
    build_silver(open_raw(target.spark, source), target.silver, names=SILVER_TABLES)
    row_counts = build_gold(target.silver.completed(accept_failed=True), target.gold)
    return literal_table(spark, _ROW_COUNT_SCHEMA, row_counts.collect())


def get_or_build_lake(spark: SparkSession, source: str) -> Lake:
    """Return the lake at ``source`` if its gold layer is complete, or build a new lake from it."""
    lake = Lake(spark, source)
    if not lake.gold.manifest():
        lake = Lake(spark)
        gold_build(spark, source, lake.path)
    return lake
