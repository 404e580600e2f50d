"""Runs and alias moves are appended once and read by ranking, lookups and scoring alike."""

from __future__ import annotations

import pytest
from cardwatch.plans import models, promotion
from cardwatch.sources.registry import Registry


@pytest.fixture(scope="module")
def small():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001"


def test_moves_are_folded_and_earlier_runs_stay(spark, small):
    before = {r.run_id: r for r in models.model_runs(spark, small).collect()}
    registry = Registry(spark, small)
    first, second = [r for r in before.values() if r.model_version][:2]
    registry.log_run("new", "a run", registry.next_version(), {"optimal_threshold": "0.2"}, {"optimal_threshold_cost": 1, "test_pr_auc": None})
    for run in ("new", first.run_id, second.run_id, "new"):
        registry.move_alias("champion", run)
    registry.move_alias("Champion", first.run_id)
    after = {r.run_id: r for r in models.model_runs(spark, small).collect()}
    assert set(after) == {*before, "new"}
    assert {i for i, r in after.items() if "champion" in r.aliases} == {"new"}
    assert "Champion" in after[first.run_id].aliases
    for i, run in before.items():
        assert after[i][:6] == run[:6] and set(run.aliases) - {"champion"} == set(after[i].aliases) - {"champion", "Champion"}
    assert int(after["new"].model_version) == 1 + max(int(r.model_version) for r in before.values() if r.model_version)
    assert models.champion_resolve(spark, small).first().threshold == 0.2
    assert models.run_leaderboard(spark, small).where("run_id = 'new'").count() == 1
