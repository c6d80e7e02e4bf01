"""Help text and parsers for the command-line options, keyed by command parameter name."""

import json
from argparse import ArgumentTypeError
from datetime import date, datetime
from pathlib import Path
from typing import Any

from cargolake.gold.model import FACTS
from cargolake.gold.selection import Selection
from cargolake.plans.chain import STAGES
from cargolake.quality.bands import Bands, parse_bands


def json_file(path: str) -> Any:
    """Read and parse a local JSON file."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def bands_file(path: str) -> Bands:
    """Load tolerance bands from a local JSON file."""
    try:
        return parse_bands(json_file(path))
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def selection_text(text: str) -> Selection:
    """Parse a JSON object of filters into a ``Selection``."""
    return _selection(json.loads(text))


def selections_file(path: str) -> dict[str, Selection]:
    """Load named sets of filters from a local JSON file."""
    return {name: _selection(filters) for name, filters in json_file(path).items()}


def _selection(filters: dict[str, Any]) -> Selection:
    def parse_value(name: str, value: Any) -> date | list:
        if name in ("since", "until"):
            return date.fromisoformat(value)
        return value if isinstance(value, list) else [value]

    return Selection(
        **{name: parse_value(name, value) for name, value in filters.items()}
    )


OPTIONS: dict[str, dict[str, Any]] = {
    "source": {
        "help": "a staging folder of <table>.parquet; a JDBC URL will also do for run, "
        "check-staging and bronze, and a lake for the other commands"
    },
    "lake": {"help": "location of the lake, as a path or Hadoop URI"},
    "target": {"help": "the warehouse: a folder or a JDBC URL"},
    "source_login": {
        "type": json_file,
        "help": "JSON file of the source's JDBC user and password",
    },
    "target_login": {
        "type": json_file,
        "help": "JSON file of the target's JDBC user and password",
    },
    "schemas": {
        "nargs": "+",
        "help": "the schemas of a source database; by default, public",
    },
    "tables": {
        "nargs": "+",
        "help": "tables to extract; by default, all that the source lists",
    },
    "bands": {
        "type": bands_file,
        "help": "JSON file of {check: [lo, hi]} replacing default bands",
    },
    "expected": {"type": json_file, "help": "JSON file of {rule: approved measure}"},
    "invalid_rows": {
        "type": int,
        "help": "margin rows expected on the invalid date member",
    },
    "today": {
        "type": date.fromisoformat,
        "help": "the day that expiry and reports count from",
    },
    "keep_keys": {
        "action": "store_true",
        "help": "keep stored vehicle and supplier keys; use it before publishing only some years",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "help": "fact years to load, or to compare in a job",
    },
    "max_partitions": {
        "type": int,
        "help": "pause (exit 3) after this many fact years",
    },
    "fact": {"choices": list(FACTS), "help": "the fact to reload"},
    "amount": {"help": "the fact's column to total per year as a control"},
    "run_id": {"help": "names the run; starting it again under that name resumes it"},
    "until": {"choices": list(STAGES), "help": "the last stage to run"},
    "keep_going": {"action": "store_true", "help": "record failed checks and go on"},
    "since": {
        "type": datetime.fromisoformat,
        "help": "rows loaded from this time on are new",
    },
    "last_load": {
        "type": datetime.fromisoformat,
        "help": "rows loaded up to this time are taken",
    },
    "selection": {
        "type": selection_text,
        "help": 'filters for a report as JSON, such as {"since": "2025-01-01", "states": ["XA"]}',
    },
    "selections": {
        "type": selections_file,
        "help": "JSON file of {name: filters} for a panel",
    },
    "load": {"help": "Parquet file or folder of one nightly load"},
    "load_name": {"help": "identifies the load; one that was merged before is skipped"},
    "clients": {"help": "CSV feed of clients"},
    "network": {"help": "CSV feed of bases and the head office"},
    "feed": {"help": "JSON-lines feed of invoices and costs"},
    "landing": {
        "help": "folder in which Parquet files land, in one sub-folder per table"
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of once"
    },
    "name": {"help": "a job, as listed by the jobs command"},
    "into": {
        "help": "where a job that stores tables puts them; by default, a new shared folder"
    },
    "statement": {"help": "Spark SQL over views named <layer>_<table>"},
}
