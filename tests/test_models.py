"""Tests that the models beat their baselines on holdout periods without data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cargolake.definitions import load_definition
from cargolake.models.late_delivery import late_delivery_risk
from cargolake.models.order_forecast import (
    forecast_market_totals,
    order_volume_forecast,
)
from cargolake.sources.tables import StagingFolder
from tests.support.compare import assert_same_table, sort_rows, to_sorted_rows, run_sql
from tests.support.files import document


def compute_pairwise_auc(labelled_scores):
    late = np.array([score for label, score in labelled_scores if label is True])[
        :, None
    ]
    on_time = np.array([score for label, score in labelled_scores if label is False])
    return np.mean(late > on_time) + np.mean(late == on_time) / 2


def write_modified_copy(spark, source, output_dir, **transforms):
    for name in ("pedido", "entrega", "organizacao"):
        table = StagingFolder(spark, source).read(name)
        transforms.get(name, lambda df: df)(table).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_risk_auc_beats_transport_mode_baseline_on_holdout(
    spark, sample_data, tmp_path
):
    source = sample_data("sf0.1")
    scored = to_sorted_rows(late_delivery_risk(spark, source, tmp_path))
    expected = to_sorted_rows(
        run_sql(load_definition("late_labels_and_baseline"), source)
    )
    assert [row[:2] for row in scored] == [row[:2] for row in expected]

    model_auc, baseline_auc = (
        compute_pairwise_auc([row[1:] for row in rows]) for rows in (scored, expected)
    )
    assert model_auc > baseline_auc
    metrics = document(tmp_path / "_quality.json")
    assert metrics["model_auc"] == pytest.approx(model_auc, abs=1e-9)
    assert metrics["baseline_auc"] == pytest.approx(baseline_auc, abs=1e-9)


def test_holdout_outcomes_do_not_leak_into_risk_scores(spark, messy, tmp_path):
    holdout = (
        StagingFolder(spark, messy)
        .read("pedido")
        .filter("year(dt_solicitacao) >= 2024")
    )

    def mask_holdout_outcomes(deliveries):
        is_training = ~col("ss").isin([row.ss for row in holdout.collect()])
        return deliveries.withColumn("dt_entrega", when(is_training, col("dt_entrega")))

    masked_source = write_modified_copy(
        spark, messy, tmp_path, entrega=mask_holdout_outcomes
    )
    risks = [
        late_delivery_risk(spark, source).drop("fl_late")
        for source in (messy, masked_source)
    ]
    assert_same_table(*risks)
    assert all(0 < risk < 1 for _, risk in to_sorted_rows(risks[0]))


def test_rare_category_in_high_cardinality_feature_affects_risk(spark, staging):
    states = [f"state {number}" for number in range(600)] * 21 + ["remote"] * 20
    delivery_dates = [
        "2023-01-09" if state == "remote" else "2023-01-02" for state in states
    ]
    source = staging(
        pedido=[{"uf": state, "dt_solicitacao": "2023-01-01"} for state in states]
        + [{"uf": "remote"}, {"uf": "never seen"}],
        entrega=[
            {"prazo_inicial_cliente": "2023-01-02", "dt_entrega": day}
            for day in delivery_dates
        ],
    )
    (_, _, remote_risk), (_, _, unseen_risk) = to_sorted_rows(
        late_delivery_risk(spark, source)
    )
    assert remote_risk > 5 * unseen_risk


@pytest.mark.parametrize("delays", [[], [0, 0], [5], [0, 5]])
def test_risk_is_scored_with_little_or_no_training_data(spark, staging, delays):
    source = staging(
        pedido=[{"dt_solicitacao": "2023-01-01"}] * len(delays)
        + [{"uf": "never seen"}],
        entrega=[
            {
                "prazo_inicial_cliente": "2023-01-02",
                "dt_entrega": f"2023-01-{2 + days:02d}",
            }
            for days in delays
        ],
    )
    ((_, label, risk),) = to_sorted_rows(late_delivery_risk(spark, source))
    assert label is None and 0 < risk < 1


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("year", [2024, 2025])
def test_forecast_beats_seasonal_naive_baseline(
    spark, sample_data, tmp_path, data, year
):
    source = sample_data(data)
    start = date(year, 9, 1)
    rows = order_volume_forecast(
        spark, source, tmp_path, forecast_start=start
    ).collect()
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(abs(row.baseline - row.actual) for row in rows)
    assert document(tmp_path / "_quality.json")["forecast_absolute_error"] == error


def test_established_clients_get_twelve_month_forecast_with_actuals(spark, messy):
    orders = run_sql(
        "SELECT organizacao_id, strftime(dt_solicitacao, '%Y-%m') FROM pedido", messy
    )
    order_counts = Counter(to_sorted_rows(orders))
    active_months = Counter(
        client for client, month in order_counts if "2020-01" <= month <= "2025-08"
    )
    months = [(2025, month) for month in range(9, 13)] + [
        (2026, month) for month in range(1, 9)
    ]
    expected = [
        (
            client,
            period,
            order_counts[client, period],
            order_counts[client, prior_year_period],
        )
        for client in active_months
        for period, prior_year_period in (
            (f"{y}-{m:02d}", f"{y - 1}-{m:02d}") for y, m in months
        )
        if active_months[client] >= 24
    ]
    result = to_sorted_rows(order_volume_forecast(spark, messy))
    assert [row[:4] for row in result] == sort_rows(expected) != []
    assert all(0 <= row[4] < np.inf for row in result)


def test_holdout_orders_do_not_leak_into_forecast(spark, sample_data, tmp_path, empty):
    source = sample_data("sf0.01")
    training_source = write_modified_copy(
        spark,
        source,
        tmp_path,
        pedido=lambda df: df.filter("dt_solicitacao < '2025-09-01'"),
    )
    assert_same_table(
        *(
            order_volume_forecast(spark, s).drop("actual")
            for s in (source, training_source)
        )
    )
    assert order_volume_forecast(spark, empty).isEmpty()


def test_market_forecast_extrapolates_trend_and_seasonality():
    months = np.arange(72)
    volumes = (10_000 + 100 * months) * np.where(months % 12 == 10, 1.5, 1)
    assert forecast_market_totals(volumes[:60]) == pytest.approx(volumes, rel=0.02)
