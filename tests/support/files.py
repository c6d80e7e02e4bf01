"""Helpers for inspecting job output files and simulating crashes."""

import json
from pathlib import Path


def list_parquet_files(root_dir: str | Path) -> set[str]:
    """Return relative paths of Parquet files under ``root_dir``. Each write generates new file names."""
    return {
        str(path.relative_to(root_dir)) for path in Path(root_dir).rglob("*.parquet")
    }


def document(path: str | Path) -> dict:
    """Read and parse a JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash at a specific point."""


def stop(*_, **__) -> None:
    """Raise ``SimulatedCrash``. Patch a function with this stub to inject a failure."""
    raise SimulatedCrash
