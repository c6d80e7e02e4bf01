"""Helpers for inspecting Spark physical plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including subqueries."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
