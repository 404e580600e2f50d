"""Laws of the training jobs on the real tables."""

from __future__ import annotations

import pytest

from cardwatch.plans import models

GRID = {i * ((0.99 - 0.01) / 98) + 0.01 for i in range(99)}


@pytest.fixture(scope="module")
def sf0001():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001"


def test_setup_job_logs_a_sound_run(spark, sf001):
    run = models.fraud_model_train(spark, sf001).first()
    m = run.metrics
    for split in ("train", "test"):
        for k in ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc"):
            assert 0.0 <= m[f"{split}_{k}"] <= 1.0
    assert m["test_roc_auc"] >= 0.85
    assert float(run.params["optimal_threshold"]) in GRID
    assert m["optimal_threshold_cost"] == int(m["optimal_threshold_cost"])
    assert sum(m[f"importance_{f}"] for f in models.mdl.MODEL_INPUTS) == pytest.approx(1.0, abs=1e-9)
    assert run.model_version is not None


def test_sweep_has_one_sound_row_per_configuration(spark, sf0001):
    rows = models.hyperparameter_sweep(spark, sf0001).collect()
    assert sorted((r.trees, r.depth, r.class_weight) for r in rows) == sorted(
        (t, d, "balanced" if w else "None") for t, d, w in models.SWEEP_CONFIGS
    )
    for r in rows:
        assert r.optimal_threshold in GRID
        assert r.optimal_threshold_cost == int(r.optimal_threshold_cost)
        for v in (r.test_roc_auc, r.test_pr_auc, r.test_f1):
            assert v is None or 0.0 <= v <= 1.0
