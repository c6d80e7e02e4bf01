"""JSON run manifests written alongside a job's output."""

import time
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from cargolake.sources.files import read_json, write_json


class Manifest:
    """A run manifest. It starts as ``RUNNING`` so a stale status never applies to new files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._clock = time.monotonic()
        self.started_at = datetime.now(UTC)
        self._write("RUNNING", {})

    def close(self, ok: bool, **details: Any) -> None:
        """Record the final status, duration and job-specific metrics."""
        duration = round(time.monotonic() - self._clock, 3)
        self._write("OK" if ok else "FAILED", {"duration_seconds": duration, **details})

    def _write(self, status: str, details: dict[str, Any]) -> None:
        manifest = {
            "started_at": self.started_at.isoformat(),
            "verdict": status,
            **details,
        }
        write_json(self._spark, self._path, manifest)


def finished_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return the manifest at ``path`` if its job finished, successfully or not; otherwise None."""
    manifest = read_json(spark, path)
    return manifest if manifest and manifest["verdict"] != "RUNNING" else None
