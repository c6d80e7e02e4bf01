"""Reference SQL definitions of job outputs, written in DuckDB's dialect over the staging tables.

Each definition is in the ``sql`` folder of the package that implements it, and the tests compare
the Spark output against it. ``${name}`` references another definition, inlined as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition; estimates and models do not."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load the SQL definition for ``name`` with all references expanded."""
    text = _find_sql_files()[name].read_text(encoding="utf-8")
    return expand_references(text)


def expand_references(statement: str) -> str:
    """Replace each ``${name}`` with its definition as a parenthesized subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )
