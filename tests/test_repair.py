"""Requests missing from the log are scored with the version and the features of their own time."""

from __future__ import annotations

import pandas as pd

from cardwatch.plans import quality, repair
from cardwatch.plans.monitoring import read_prediction_log
from tests.test_saved_versions import walk


def test_repaired_rows_equal_a_search_of_log_features_and_trees(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    got = {r.request_id: r for r in repair.prediction_log_repair(spark, sf001, path).collect()}
    missing = {r.request_id for r in quality.unlogged_requests(spark, sf001).collect()}
    table = lambda name: pd.read_parquet(f"{sf001}/{name}.parquet")
    saved, runs = table("model_artifacts").set_index("model_version"), table("model_runs").set_index("run_id")
    log, features = table("prediction_log"), table("merchant_features")
    log = log[log.model_version.isin(saved.index)].sort_values("predicted_at")
    written = read_prediction_log(spark, path).collect()
    assert {r.request_id for r in written} == set(got) == missing
    for r in written:
        at = pd.Timestamp(r.predicted_at.timestamp(), unit="s", tz="UTC") + pd.Timedelta(microseconds=1)
        served = log[log.predicted_at <= at].model_version
        version = served.iloc[-1] if len(served) else runs[["champion" in a for a in runs.aliases]].iloc[0].model_version
        assert r.model_version == got[r.request_id].model_version == version
        seen = features[(features.merchant_category == r.merchant_category) & (features.event_timestamp <= at) & (features.created_at <= at)]
        seen = seen.sort_values(["event_timestamp", "created_at"]).tail(1)
        stored = [float(v) for v in seen[["avg_amount", "transaction_count", "fraud_rate"]].to_numpy(float).ravel()]
        live = len(seen) == 1 and seen.event_timestamp.iloc[0] >= at - pd.Timedelta(days=7) and not any(pd.isna(v) for v in stored)
        assert r.feature_status == ("live" if live else "fallback")
        forest = saved.loc[version]
        inputs = dict(zip(["avg_amount", "transaction_count", "fraud_rate"], stored if live else [100.0, 0.0, 0.05]), amount=float(r.amount),
                      hour=r.hour, day_of_week=r.day_of_week, merchant_encoded=list(forest.categories).index(r.merchant_category))
        probability = walk(forest.nodes, inputs)
        threshold = float({p["key"]: p["value"] for p in runs.loc[forest.run_id].params}.get("optimal_threshold", 0.3))
        assert abs(float(r.fraud_probability) - probability) < 0.000051 and r.is_fraud == (probability >= threshold)

    assert repair.prediction_log_repair(spark, sf001, path).count() == 0
    assert read_prediction_log(spark, path).count() == len(got)
