"""Validate metrics against their accepted ranges and compute a report's overall status."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cargolake.sources.literals import literal_table


@dataclass(frozen=True)
class Band:
    """The inclusive range of accepted values for a metric."""

    lo: float
    hi: float

    def __post_init__(self) -> None:
        if not self.lo <= self.hi:
            raise ValueError(f"a band cannot run from {self.lo} down to {self.hi}")


def evaluate_checks(metrics: DataFrame, bands: Mapping[str, Band]) -> DataFrame:
    """Return one row per band with its metric (``check_name``, ``observed``) and an ``ok`` flag.

    A band with no matching metric is reported as a failed check, so missing data cannot pass.
    """
    bounds = literal_table(
        metrics.sparkSession,
        "check_name string, lo double, hi double",
        ((name, float(band.lo), float(band.hi)) for name, band in bands.items()),
    )
    observed = col("observed").cast("double")
    in_range = coalesce(observed.between(col("lo"), col("hi")), lit(False))
    return bounds.join(metrics, "check_name", "left").select(
        "check_name", observed.alias("observed"), "lo", "hi", in_range.alias("ok")
    )


def with_approval_status(report: DataFrame) -> DataFrame:
    """Collect a report with one row per check and add ``approved``, true if all are ``ok``."""
    checks = report.toArrow()
    approved = all(checks["ok"].to_pylist())
    return report.sparkSession.createDataFrame(checks).withColumn(
        "approved", lit(approved)
    )
