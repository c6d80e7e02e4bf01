"""Tests that query plans scale: no Cartesian joins, Python UDFs or unnecessary scans."""

import re

from cargolake.catalog import discover_jobs
from cargolake.domain.stock import get_snapshot_balances
from cargolake.gold.model import GOLD_TABLES, open_star
from cargolake.reports.margins import billing_leak
from cargolake.reports.service import otif_by_promise_year
from cargolake.reports.stock import idle_stock_aging
from cargolake.session import run_concurrently
from cargolake.sources.tables import StagingFolder
from tests.support.plans import get_formatted_plan


def get_scanned_columns(plan: str) -> dict[str, set[str]]:
    """Return the columns that the plan reads from each table."""
    scans = re.findall(
        r"Location: .*/(\w+)(?:\.parquet)?\]\n(?:.+\n)*?ReadSchema: (.*)", plan
    )
    return {table: set(re.findall(r"(\w+):", schema)) for table, schema in scans}


def test_plans_avoid_cartesian_products_nested_loops_and_python_udfs(spark, messy):
    star = open_star(spark, messy)
    builders = [lambda name=name: star.read(name) for name in GOLD_TABLES] + [
        lambda job=job: job(spark, messy)
        for job in discover_jobs().values()
        if job.__module__.split(".")[1] in ("reports", "backoffice")
        or "checks" in job.__name__
    ]
    for df in run_concurrently(spark, lambda build: build(), builders):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_formatted_plan(df)
        )


def test_otif_report_scans_only_required_columns(spark, messy):
    assert get_scanned_columns(
        get_formatted_plan(otif_by_promise_year(spark, messy))
    ) == {
        "pedido": {"ss"},
        "pedido_item": {"ss", "item_id"},
        "item": {"id"},
        "entrega": {"ss", "prazo_inicial_cliente", "dt_entrega"},
    }


def test_latest_snapshot_is_selected_without_join(spark, messy):
    assert "Join" not in get_formatted_plan(
        get_snapshot_balances(StagingFolder(spark, messy))
    )
