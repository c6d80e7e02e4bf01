"""Test how the nightly pipeline halts, resumes and reruns, using stub stages that record calls."""

import pytest
from pyspark.sql import Row
from cargolake.plans import chain
from cargolake.sources.lake import Lake
from tests.support.files import SimulatedCrash, stop

STAGE_NAMES = list(chain.STAGES)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a runner that injects check failures or crashes and returns the executed stages."""
    config = chain.Settings(source=None, lake=Lake(spark, tmp_path), warehouse=None)

    def run_with_stubs(failing=(), crashing=(), run_id="night", **options):
        executed_stages = []

        def make_stub_stage(name):
            def execute(_):
                if name in crashing:
                    raise SimulatedCrash
                executed_stages.append(name)
                return chain.StageResult([Row(ok=name not in failing)])

            return execute

        monkeypatch.setattr(
            chain, "STAGES", {name: make_stub_stage(name) for name in STAGE_NAMES}
        )
        chain.run_pipeline(config, run_id, **options)
        return executed_stages

    return run_with_stubs


def test_restart_skips_completed_stages(run):
    with pytest.raises(SimulatedCrash):
        run(crashing=["gold_build"])
    assert run() == STAGE_NAMES[3:]
    assert run() == []
    assert run(run_id="next-night") == STAGE_NAMES


def test_keep_going_resumes_halted_run(run):
    run(failing=["staging_ruler"])
    assert run(keep_going=True) == STAGE_NAMES[1:]


def test_unknown_stage_raises_value_error(run):
    with pytest.raises(ValueError):
        run(until="silver")
