"""Run jobs for parametrised tests concurrently, since running them serially leaves cores idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession


def run_selected_jobs(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    source_dir: str,
) -> dict[str, Future]:
    """Run jobs matching a selected test's ``name`` parameter; return completed futures of Arrow tables."""
    selected_names = {
        item.callspec.params.get("name")
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def run_job(name: str):
        return jobs[name](spark, source_dir).toArrow()

    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_job, name) for name in jobs if name in selected_names
        }
