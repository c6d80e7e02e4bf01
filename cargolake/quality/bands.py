"""Central registry of accepted ranges (bands). Bump ``BANDS_VERSION`` when changing a default."""

from collections.abc import Mapping, Sequence

from cargolake.operators.checks import Band

BANDS_VERSION = 1

Bands = Mapping[str, Band]

# Based on the history reported by the business: steady growth and better on-time rates from 2024.
_ORDERS_PER_MONTH_BANDS = {
    2020: Band(6_000, 9_500),
    2021: Band(8_000, 11_500),
    2022: Band(9_000, 13_000),
    2023: Band(11_000, 15_000),
    2024: Band(13_000, 17_500),
    2025: Band(15_000, 19_500),
    2026: Band(16_000, 21_000),
}
_ON_TIME_BANDS = {
    **dict.fromkeys(range(2020, 2024), Band(0.75, 0.90)),
    2024: Band(0.80, 0.93),
    2025: Band(0.93, 0.99),
    2026: Band(0.94, 0.99),
}
_TRANSPORT_MARGIN_BAND = Band(0.35, 0.60)
_STORAGE_MARGIN_BAND = Band(0, 0.15)

# Number of return-cost rows in the approved data that map to the date dimension's invalid member.
EXPECTED_INVALID_ROWS = 73

VOLUME_BANDS = {
    **{
        f"orders_per_month_{year}": band
        for year, band in _ORDERS_PER_MONTH_BANDS.items()
    },
    "lines_per_order": Band(3, 7),
    "total_lines": Band(4_000_000, 9_000_000),
    "top5_client_share": Band(0.50, 0.75),
}
OTIF_BANDS = {
    **{f"otif_{year}": band for year, band in _ON_TIME_BANDS.items()},
    "worst_client_otif_2020": Band(0.45, 0.62),
}
FLOW_BANDS = {
    "phase_ea": Band(0.999, 1),
    "phase_dc": Band(0.60, 0.95),
    "phase_ex": Band(0.10, 0.90),
    "ec_with_delivery": Band(0.99, 1),
    "sentinel_dates": Band(0.001, 0.02),
    "no_arrival": Band(0.05, 0.15),
    "item_without_value": Band(0.005, 0.03),
    "order_without_lines": Band(0, 0.005),
}
MARGIN_BANDS = {
    "margin_transport": _TRANSPORT_MARGIN_BAND,
    "margin_storage": _STORAGE_MARGIN_BAND,
}
INDICATOR_BANDS = {
    **{f"promise_otif_{year}": band for year, band in _ON_TIME_BANDS.items()},
    "fact_margin_transport": _TRANSPORT_MARGIN_BAND,
    "fact_margin_storage": _STORAGE_MARGIN_BAND,
    "tracking_years": Band(len(_ON_TIME_BANDS), len(_ON_TIME_BANDS)),
    "phantom_rows": Band(0, 0),
    "invalid_member_rows": Band(EXPECTED_INVALID_ROWS, EXPECTED_INVALID_ROWS),
}

DEFAULT_BANDS = VOLUME_BANDS | OTIF_BANDS | FLOW_BANDS | MARGIN_BANDS | INDICATOR_BANDS


def parse_bands(config: Mapping[str, Sequence[float]]) -> dict[str, Band]:
    """Parse ``{check_name: [lo, hi]}``. Unknown names raise, so typos are not silently ignored."""
    unknown_checks = sorted(config.keys() - DEFAULT_BANDS.keys())
    if unknown_checks:
        raise ValueError(f"no such checks: {', '.join(unknown_checks)}")
    return {name: Band(*bounds) for name, bounds in config.items()}


def apply_band_overrides(defaults: Bands, overrides: Bands | None) -> dict[str, Band]:
    """Return the bands in ``defaults``, replacing any that have an entry in ``overrides``."""
    return {name: (overrides or {}).get(name, band) for name, band in defaults.items()}
