"""Business rules and metrics, defined once to keep all reports consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from cargolake.functions.dates import to_calendar_date, is_in_calendar
from cargolake.policy import LATEST_PLAUSIBLE_EXPIRY, NOMINAL_FREIGHT

CM3_PER_M3 = 1_000_000
ITEM_SIZES = ("altura_cm", "largura_cm", "comprimento_cm")


def unit_cm3() -> Column:
    """Return an item's exact volume in cubic centimetres, or null if any measurement is null."""
    return col("altura_cm") * col("largura_cm") * col("comprimento_cm")


def unit_m3() -> Column:
    """Return an item's volume in cubic metres."""
    return unit_cm3().cast("double") / CM3_PER_M3


def is_on_time() -> Column:
    """Check whether a delivery arrived on or before its due date; null if either date is null."""
    return to_calendar_date("dt_entrega") <= col("prazo_inicial_cliente")


def has_implausible_expiry() -> Column:
    """Check whether a lot expires after ``LATEST_PLAUSIBLE_EXPIRY``; null if the date is null."""
    return col("dt_validade") > lit(LATEST_PLAUSIBLE_EXPIRY)


def is_freight() -> Column:
    """Check whether a posting is a freight invoice."""
    return col("tipo") == "FRETE"


def is_storage() -> Column:
    """Check whether a posting is a storage invoice."""
    return col("tipo") == "ARMAZENAGEM"


def is_cost(*categories: str) -> Column:
    """Check whether a posting is a variable cost, optionally restricted to ``categories``."""
    condition = col("tipo") == "CUSTO"
    return condition & col("categoria").isin(*categories) if categories else condition


def is_nominal_freight() -> Column:
    """Check whether a posting is a freight invoice for at most ``NOMINAL_FREIGHT``."""
    return is_freight() & (col("valor") <= lit(NOMINAL_FREIGHT))


def has_out_of_range_month() -> Column:
    """Check whether a posting is a cost booked in a month outside the business calendar."""
    return is_cost() & ~is_in_calendar("competencia")


def freight_icms() -> Column:
    """Return the ICMS tax included in a freight invoice (gross minus net amount)."""
    return col("valor") - col("valor_frete")
