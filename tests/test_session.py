"""Tests that builds use the library defaults without modifying an externally created session."""

import pytest

from cargolake.gold import build
from cargolake.plans import chain
from cargolake.session import with_defaults
from cargolake.sources.literals import literal_table

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def foreign(spark):
    session = spark.newSession()
    assert session.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    return session


def test_caller_settings_override_defaults(foreign):
    overrides = {MAX_FILE_WRITERS_KEY: "2", "spark.sql.session.timeZone": "Asia/Tokyo"}
    for setting, value in overrides.items():
        foreign.conf.set(setting, value)
    session = with_defaults(foreign)
    assert {setting: session.conf.get(setting) for setting in overrides} == overrides


def test_full_run_uses_concurrent_writers_without_modifying_caller_session(
    foreign, empty, monkeypatch
):
    def fake_stage(run):
        return chain.StageResult([], int(run.lake.spark.conf.get(MAX_FILE_WRITERS_KEY)))

    monkeypatch.setattr(chain, "STAGES", dict.fromkeys(chain.STAGES, fake_stage))
    summary = chain.lake_full_run(foreign, empty)
    assert [row.tables_written for row in summary.collect()] == [16] * 6
    assert (
        summary.sparkSession is foreign
        and foreign.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    )


def test_gold_build_uses_concurrent_writers_without_modifying_caller_session(
    foreign, empty, monkeypatch
):
    def fake_build_gold(silver, _):
        rows = [("open files", None, int(silver.spark.conf.get(MAX_FILE_WRITERS_KEY)))]
        return literal_table(
            silver.spark, "table_name string, ano int, row_count bigint", rows
        )

    monkeypatch.setattr(build, "build_gold", fake_build_gold)
    row_counts = build.gold_build(foreign, empty)
    assert row_counts.first().row_count == 16
    assert (
        row_counts.sparkSession is foreign
        and foreign.conf.get(MAX_FILE_WRITERS_KEY, None) is None
    )
