"""Sums and ratios that preserve precision and safely handle empty groups and division by zero."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    lit,
    nullif,
    try_divide,
    when,
)

from cargolake.functions.columns import ColumnOrName, as_column


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum ``value`` over a group, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning null if none match."""
    return F.sum(when(condition, as_column(value)))


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide and round once to ``scale`` decimal places, rounding half away from zero.

    Decimal division already rounds its result, so rounding again can push up a value just below
    the midpoint. Integer division avoids this double rounding. A zero denominator returns null.
    """
    dividend = as_column(numerator)
    divisor = nullif(as_column(denominator), lit(0))
    half_units = call_function("div", dividend * (2 * 10**scale), divisor)
    return F.round(half_units * lit(Decimal("0.5").scaleb(-scale)), scale)


def band_number(value: ColumnOrName, lower_bounds: Sequence[int]) -> Column:
    """Return the 1-based index of the band containing ``value``, or null below the first bound.

    Lower bounds are inclusive and the last band is open-ended. The expression is evaluated during
    the scan, whereas a range join would require a nested loop join.
    """
    value = as_column(value)
    band = lit(None).cast("int")
    for index, bound in enumerate(lower_bounds, start=1):
        band = when(value >= bound, index).otherwise(band)
    return band
