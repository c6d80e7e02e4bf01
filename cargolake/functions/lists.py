"""Array column expressions. Null arrays are treated as empty and null elements are ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    get,
    inline,
    lit,
    when,
)

from cargolake.functions.columns import ColumnOrName, as_column


def explode_entries(array_col: ColumnOrName) -> Column:
    """Explode an array of structs into one row per non-null element, with fields as columns."""
    return inline(array_compact(array_col))


def entry_count(array_col: ColumnOrName) -> Column:
    """Count the non-null elements of an array; never null."""
    return coalesce(array_size(array_compact(array_col)), lit(0))


def holds(array_col: ColumnOrName, value: str) -> Column:
    """Check whether an array contains ``value``; never null."""
    return coalesce(array_contains(array_col, value), lit(False))


def effective_version(versions: ColumnOrName, as_of_date: ColumnOrName) -> Column:
    """Return the version with the latest ``vigencia_inicio`` on or before ``as_of_date``, or null.

    Ties resolve to the last element, and versions with a null start date are ignored. Selecting
    within the array avoids the row fan-out of a join on ``vigencia_inicio <= as_of_date``.
    """

    def pick_latest(acc: Column, version: Column) -> Column:
        start_date = version["vigencia_inicio"]
        supersedes = acc.isNull() | (start_date >= acc["vigencia_inicio"])
        return when(
            (start_date <= as_column(as_of_date)) & supersedes, version
        ).otherwise(acc)

    typed_null = get(versions, -1)
    return aggregate(versions, typed_null, pick_latest)
