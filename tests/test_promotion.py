"""The replay of logged traffic against a walk through the challenger's trees."""

from __future__ import annotations

import pandas as pd

from cardwatch.plans import promotion
from tests.test_saved_versions import walk


def test_replayed_verdicts_equal_a_walk_through_the_trees(spark, sf001):
    runs = pd.read_parquet(f"{sf001}/model_runs.parquet")
    run = runs[["challenger" in a for a in runs.aliases]].iloc[0]
    threshold = float({p["key"]: p["value"] for p in run.params}.get("optimal_threshold", 0.3))
    saved = pd.read_parquet(f"{sf001}/model_artifacts.parquet").set_index("run_id").loc[run.run_id]
    log = pd.read_parquet(f"{sf001}/prediction_log.parquet").sort_values("predicted_at").drop_duplicates("request_id")
    got = {r.merchant_category: r for r in promotion.promotion_impact(spark, sf001).collect()}
    assert sum(r.requests for r in got.values()) == len(log)
    assert all(r.flagged_challenger == r.flagged_logged + r.newly_flagged - r.cleared for r in got.values())
    category = min(got, key=lambda c: got[c].requests)
    rows, flagged = log[log.merchant_category == category], 0
    for r in rows.itertuples():
        stored = [r.feature_avg_amount, r.feature_tx_count, r.feature_fraud_rate]
        served = [100.0, 0, 0.05] if any(pd.isna(v) for v in stored) else stored
        values = dict(zip(["avg_amount", "transaction_count", "fraud_rate"], map(float, served)), amount=float(r.amount), hour=r.hour,
                      day_of_week=r.day_of_week, merchant_encoded=list(saved.categories).index(category))
        flagged += walk(saved.nodes, values) >= threshold
    assert got[category].flagged_challenger == flagged and got[category].unscored == 0
