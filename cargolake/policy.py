"""Business constants shared across jobs."""

from datetime import date
from decimal import Decimal

# Date of the last accounting close, and the default as-of date for expiry and volume reports.
TODAY = date(2026, 9, 1)

# First year of historical data.
FIRST_TRADING_YEAR = 2020

# Range of the date dimension. A business date outside it is a data entry or system error.
CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Date dimension member for invalid dates that were set to null.
INVALID_DATE_KEY = -1
INVALID_MONTH_LABEL = "inválida"

# No product has a valid expiry date later than this.
LATEST_PLAUSIBLE_EXPIRY = date(2040, 1, 1)

# Freight invoices up to this amount only record that goods were released, e.g. for a pickup.
NOMINAL_FREIGHT = Decimal("0.05")

# First accounting month in which idle stock incurs a surcharge.
AGING_POLICY_START = date(2024, 8, 1)

# Codes of the versioned financial parameters, and the defaults for checks without access to them.
REVENUE_TAX = "taxa_imposto_faturamento"
SPACE_COST = "custo_m3_galpao"
STANDARD_REVENUE_TAX = Decimal("0.0673")
STANDARD_SPACE_COST = Decimal("25")

# Client sizes from smallest to largest.
CLIENT_SIZES = ("MICRO", "PEQUENA", "MEDIA", "GRANDE", "MEGA")

# Order phase and delivery mode codes referenced by business rules.
HANDLING_PHASE = "ME"
DELIVERY_PHASE = "EC"
PICKUP_MODE = "RETIRA"

# Cost categories for transport and for ancillary services.
TRANSPORT_COSTS = ("CUSTO_FRETE", "DEV_REENTREGA")
SERVICE_COSTS = ("COLETA", "INSUMOS", "MAO_DE_OBRA", "IMPOSTO_DIFAL")
