"""Test column expressions on boundary values and edge cases."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from cargolake.functions import dates, lists, numbers
from cargolake.sources.literals import literal_table
from tests.support.fixtures import session_settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        return [
            row[0]
            for row in literal_table(spark, schema, rows).select(expression).collect()
        ]

    return evaluate_expression


def parse_timestamps(*values):
    return tuple(value and datetime.fromisoformat(value) for value in values)


def test_is_in_calendar_ignores_time_of_day(evaluate):
    timestamps = parse_timestamps(
        "2018-12-31 23:59", "2019-01-01", "2027-12-31 23:59", "2028-01-01", None
    )
    actual = evaluate(dates.is_in_calendar("t"), "t timestamp_ntz", *zip(timestamps))
    assert actual == [False, True, True, False, None]


def test_date_keys_round_trip(evaluate):
    days = [date(1899, 12, 30), date(2024, 2, 29), date(9999, 12, 31), None]
    key = dates.date_key("d")
    assert evaluate(key, "d date", *zip(days)) == [18991230, 20240229, 99991231, None]
    assert evaluate(dates.date_from_key(key), "d date", *zip(days)) == days
    labels = evaluate(
        dates.month_label(dates.month_from_key(key)), "d date", *zip(days)
    )
    assert labels == ["1899-12", "2024-02", "9999-12", None]


def test_minutes_late_counts_minute_boundaries_crossed(evaluate):
    actual = evaluate(
        dates.minutes_late("due", "came"),
        "due timestamp_ntz, came timestamp_ntz",
        parse_timestamps("2024-05-05 10:00:50", "2024-05-05 10:01:10"),
        parse_timestamps("2024-05-05 10:00:00", "2024-05-05 10:00:59.999999"),
        parse_timestamps("1969-12-31 23:59:30", "1970-01-01 00:00:10"),
        parse_timestamps("2024-05-05 10:00:00", "2024-05-05 09:00:00"),
        parse_timestamps("2024-05-05 10:00:00", None),
    )
    assert actual == [1, 0, 1, 0, 0]


def test_durations_ignore_daylight_saving(spark, evaluate):
    spans_dst_gap = parse_timestamps("2024-03-10 01:30", "2024-03-10 03:30")
    starts_in_dst_gap = parse_timestamps("2024-03-10 02:30", "2024-03-10 03:30")
    schema_and_rows = (
        "a timestamp_ntz, b timestamp_ntz",
        spans_dst_gap,
        starts_in_dst_gap,
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(dates.hours_between("a", "b"), *schema_and_rows) == [2, 1]
        assert evaluate(dates.minutes_late("a", "b"), *schema_and_rows) == [120, 60]


def test_days_between_counts_calendar_days(evaluate):
    actual = evaluate(
        dates.days_between("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        parse_timestamps("2024-05-05 23:59", "2024-05-06 00:01"),
        parse_timestamps("2024-05-05 00:01", "2024-05-05 23:59"),
        parse_timestamps("2024-05-05", "2024-05-03"),
    )
    assert actual == [1, 0, -2]


def test_rounded_ratio_is_exact(evaluate):
    just_below_midpoint = (49_999_999_999_999, 10**16)
    pairs = [(1, 8), (-1, 8), (1, -8), (2, 3), (0, 5), (1, 200), just_below_midpoint]
    actual = evaluate(
        numbers.rounded_ratio("n", "d", 2), "n bigint, d bigint", *pairs, (1, 0)
    )
    cent = Decimal("0.01")
    assert actual == [
        *((Decimal(n) / d).quantize(cent, ROUND_HALF_UP) for n, d in pairs),
        None,
    ]


def test_bands_include_their_lower_bound(evaluate):
    weights = [-0.001, 0.0, 29.999, 30.0, 1000.0, 5000.0, None]
    band = numbers.band_number("kg", [0, 30, 100, 300, 1000])
    assert evaluate(band, "kg double", *zip(weights)) == [None, 1, 1, 2, 5, 5, None]


def test_null_arrays_and_elements_are_ignored(evaluate):
    schema_and_rows = (
        "l array<string>",
        (None,),
        ([],),
        ([None],),
        (["a", None, "a"],),
    )
    assert evaluate(lists.entry_count("l"), *schema_and_rows) == [0, 0, 0, 2]
    assert evaluate(lists.holds("l", "a"), *schema_and_rows) == [
        False,
        False,
        False,
        True,
    ]


def test_effective_version_is_latest_as_of_date_with_ties_broken_by_last_position(
    evaluate,
):
    start_dates = [
        date(2022, 1, 1),
        None,
        date(2020, 1, 1),
        date(2022, 1, 1),
        date(2030, 1, 1),
    ]
    versions = [
        {"vigencia_inicio": start, "place": idx}
        for idx, start in enumerate(start_dates)
    ]
    as_of_dates = [date(2019, 12, 31), date(2021, 12, 31), date(2022, 1, 1)]
    actual = evaluate(
        lists.effective_version("versions", col("day"))["place"],
        "versions array<struct<vigencia_inicio date, place int>>, day date",
        *(([None, *versions], as_of_date) for as_of_date in as_of_dates),
        (None, date(2022, 1, 1)),
    )
    assert actual == [None, 2, 3, None]
