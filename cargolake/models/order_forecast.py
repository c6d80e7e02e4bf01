"""Forecast the next twelve months of order volume for each established client.

Most clients have too few orders to estimate their own seasonality or trend, so both are fitted on
the total across all clients (the market). Each client's forecast applies its recent market share
and the drift in that share. Only the monthly market totals are collected to the driver; per-client
parameters are computed in a Spark aggregation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    year,
)

from cargolake.functions.numbers import coalesce_zero, sum_where
from cargolake.sources.files import write_json
from cargolake.sources.lake import Layer, open_raw
from cargolake.sources.scratch import new_scratch_folder, materialize

MONTHS_PER_YEAR = 12
MIN_HISTORY_MONTHS = 24

# Half-lives, in months, of the recency weights for the market trend and client share.
_TREND_HALF_LIFE = 18
_SHARE_HALF_LIFE = 9

# Pseudocounts, in orders, that shrink seasonal indices and client drift factors towards 1.
_SEASON_PRIOR = 50
_DRIFT_PRIOR = 2000

# A client has churned once the orders expected since its last active month reach this count.
_CHURN_INACTIVITY_THRESHOLD = 4


def order_volume_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    history_start: date = date(2020, 1, 1),
    forecast_start: date = date(2025, 9, 1),
) -> DataFrame:
    """Forecast twelve months starting at ``forecast_start``, using only earlier months.

    Each row includes the ``actual`` order count and a ``baseline``, the count a year earlier.
    Results are written to ``target``, with the absolute errors of the forecast and the baseline
    in ``_quality.json``.
    """
    start_month = history_start.year * MONTHS_PER_YEAR + history_start.month - 1
    history_months = (
        forecast_start.year * MONTHS_PER_YEAR + forecast_start.month - 1 - start_month
    )
    if history_months < MIN_HISTORY_MONTHS:
        raise ValueError(f"the history must span at least {MIN_HISTORY_MONTHS} months")

    month = (
        year("dt_solicitacao") * MONTHS_PER_YEAR
        + F.month("dt_solicitacao")
        - (start_month + 1)
    )
    client_months = materialize(
        open_raw(spark, source)
        .read("pedido")
        .filter(month.between(0, history_months + MONTHS_PER_YEAR - 1))
        .groupBy("organizacao_id", month.alias("month"))
        .agg(count("*").alias("orders"))
    )
    history = client_months.filter(col("month") < history_months)
    totals = dict(history.groupBy("month").sum("orders").collect())
    market_totals = forecast_market_totals(
        np.array([totals.get(index, 0) for index in range(history_months)], dtype=float)
    )

    month_labels = [
        f"{month_index // MONTHS_PER_YEAR:04d}-{month_index % MONTHS_PER_YEAR + 1:02d}"
        for month_index in range(
            start_month + history_months, start_month + history_months + MONTHS_PER_YEAR
        )
    ]
    output_layer = Layer(spark, target or new_scratch_folder(spark, "forecast"))
    output_layer.write(
        "order_forecast",
        _forecast_client_orders(
            _fit_client_models(client_months, market_totals),
            market_totals,
            month_labels,
        ),
    )

    forecast = output_layer.read("order_forecast")
    errors = forecast.agg(
        count("*").alias("client_months"),
        *(
            F.sum(F.abs(col(name) - col("actual"))).alias(f"{name}_absolute_error")
            for name in ("forecast", "baseline")
        ),
    )
    write_json(spark, output_layer.location("_quality.json"), errors.first().asDict())
    return forecast


def forecast_market_totals(totals: np.ndarray) -> np.ndarray:
    """Append a twelve-month forecast: a recency-weighted linear trend times a seasonal index."""
    past = np.arange(len(totals))
    future = len(totals) + np.arange(MONTHS_PER_YEAR)
    kernel = np.r_[0.5, np.ones(MONTHS_PER_YEAR - 1), 0.5] / MONTHS_PER_YEAR
    moving_average = np.convolve(totals, kernel, mode="valid")
    valid_months = past[MONTHS_PER_YEAR // 2 : -MONTHS_PER_YEAR // 2]
    observed = (
        np.bincount(
            valid_months % MONTHS_PER_YEAR, totals[valid_months], MONTHS_PER_YEAR
        )
        + _SEASON_PRIOR
    )
    seasonality = observed / (
        np.bincount(valid_months % MONTHS_PER_YEAR, moving_average, MONTHS_PER_YEAR)
        + _SEASON_PRIOR
    )

    weights = (
        _recency_weights(len(totals), _TREND_HALF_LIFE)
        * seasonality[past % MONTHS_PER_YEAR]
    )
    trend = np.polyfit(
        past, totals / seasonality[past % MONTHS_PER_YEAR], 1, w=np.sqrt(weights)
    )
    return np.r_[
        totals,
        np.maximum(np.polyval(trend, future), 0)
        * seasonality[future % MONTHS_PER_YEAR],
    ]


def _fit_client_models(
    client_months: DataFrame, market_totals: np.ndarray
) -> DataFrame:
    """Return each established client's market ``share``, yearly ``drift`` and monthly counts."""
    history_months = len(market_totals) - MONTHS_PER_YEAR
    weights = _recency_weights(history_months, _SHARE_HALF_LIFE)
    month, orders = col("month"), col("orders")
    is_history = month < history_months
    is_recent = month >= history_months - MONTHS_PER_YEAR
    clients = client_months.groupBy("organizacao_id").agg(
        count_if(is_history).alias("active_months"),
        F.min(month).alias("first_month"),
        F.max(when(is_history, month)).alias("last_month"),
        F.sum(orders * _series_value_at(weights, month)).alias("weighted_orders"),
        coalesce_zero(sum_where(is_history & is_recent, orders)).alias("last_year"),
        coalesce_zero(
            sum_where(
                ~is_recent & (month >= history_months - 2 * MONTHS_PER_YEAR), orders
            )
        ).alias("year_before"),
        # At most two years of counts, used for the baseline and actuals but not for fitting.
        map_from_entries(collect_list(when(is_recent, struct(month, orders)))).alias(
            "counts"
        ),
    )
    first_month = col("first_month")
    end_month = col("last_month") + 1
    share = col("weighted_orders") / _sum_series_range(
        weights * market_totals[:history_months], first_month, end_month
    )
    missed_orders = share * _sum_series_range(
        market_totals, end_month, lit(history_months)
    )

    year_before_total, last_year_total = (
        market_totals[history_months - 2 * MONTHS_PER_YEAR : history_months]
        .reshape(2, MONTHS_PER_YEAR)
        .sum(axis=1)
    )
    expected_last_year = col("year_before") * float(
        last_year_total / max(year_before_total, 1)
    )
    return clients.filter(col("active_months") >= MIN_HISTORY_MONTHS).select(
        "organizacao_id",
        "counts",
        when(missed_orders < _CHURN_INACTIVITY_THRESHOLD, share)
        .otherwise(0)
        .alias("share"),
        ((col("last_year") + _DRIFT_PRIOR) / (expected_last_year + _DRIFT_PRIOR)).alias(
            "drift"
        ),
    )


def _forecast_client_orders(
    clients: DataFrame, market_totals: np.ndarray, month_labels: list[str]
) -> DataFrame:
    month = col("ahead") + (len(market_totals) - MONTHS_PER_YEAR)
    mean = (
        col("share")
        * F.pow("drift", (col("ahead") + 1) / MONTHS_PER_YEAR)
        * _series_value_at(market_totals, month)
    )
    # Approximate the Poisson median, since the median minimises absolute error.
    median = floor(mean + 1 / 3).cast("double")
    return clients.select(
        "*", posexplode(lit(month_labels)).alias("ahead", "ano_mes")
    ).select(
        "organizacao_id",
        "ano_mes",
        coalesce_zero(try_element_at("counts", month)).alias("actual"),
        coalesce_zero(try_element_at("counts", month - MONTHS_PER_YEAR)).alias(
            "baseline"
        ),
        median.alias("forecast"),
    )


def _recency_weights(num_months: int, half_life: int) -> np.ndarray:
    return 0.5 ** (np.arange(num_months)[::-1] / half_life)


def _series_value_at(series: np.ndarray, index: Column) -> Column:
    """Return the value of a monthly series at ``index``, or null if out of bounds."""
    return get(lit(series), index)


def _sum_series_range(series: np.ndarray, start: Column, end: Column) -> Column:
    """Sum a monthly series from ``start`` (inclusive) to ``end`` (exclusive)."""
    prefix_sums = np.r_[0, np.cumsum(series)]
    return _series_value_at(prefix_sums, end) - _series_value_at(prefix_sums, start)
