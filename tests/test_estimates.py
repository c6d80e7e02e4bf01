"""Test that approximate aggregates stay within their stated error bounds."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cargolake.definitions import load_definition
from cargolake.quality.overview import column_profile
from cargolake.reports.lead_times import phase_duration_percentiles
from cargolake.reports.volume import approx_distinct_orders
from tests.support.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["sample", "messy", "empty"])
def source(request, sample_data, messy, empty):
    return {"sample": sample_data("sf0.1"), "messy": messy, "empty": empty}[
        request.param
    ]


def test_distinct_counts_are_within_five_percent(spark, source):
    actual = to_sorted_rows(approx_distinct_orders(spark, source))
    expected = to_sorted_rows(run_sql(load_definition("exact_distinct_orders"), source))
    for estimated, exact in zip(actual, expected, strict=True):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    actual = to_sorted_rows(phase_duration_percentiles(spark, source))
    expected = to_sorted_rows(
        run_sql(load_definition("sorted_phase_durations"), source)
    )
    for row, (phase, year, hours) in zip(actual, expected, strict=True):
        count, estimates = len(hours), list(row[4:])
        assert row[:4] == (phase, year, count, pytest.approx(hours[-1]))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert hours[min_rank - 1] - 1e-9 <= estimate <= hours[max_rank - 1] + 1e-9


def as_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return str(value.replace(microsecond=0) if isinstance(value, datetime) else value)


def test_column_profile_is_exact_except_for_distinct_counts(spark, source):
    actual = {row[:2]: row for row in column_profile(spark, source).collect()}
    for name in ("item", "pedido", "movimento_estoque"):
        table = pq.read_table(Path(source) / f"{name}.parquet")
        for field in (
            field for field in table.schema if not pa.types.is_list(field.type)
        ):
            row, values = (
                actual.pop((name, field.name)),
                table[field.name].drop_null().to_pylist(),
            )
            assert (row.row_count, row.null_count) == (
                len(table),
                len(table) - len(values),
            )
            assert row.fl_dead == (len(table) > 0 and not values)
            min_max = (
                (as_text(min(values)), as_text(max(values))) if values else (None, None)
            )
            assert (row.min_value, row.max_value) == min_max
            tolerance = 2 if values else 0
            assert row.approx_distinct == pytest.approx(
                len(set(values)), rel=0.1, abs=tolerance
            )
    assert not actual
