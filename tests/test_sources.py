"""The synthetic source and feature-view scans."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardwatch.sources import synthetic
from cardwatch.sources.feature_views import MERCHANT_VIEW, feature_scan

END = datetime(2025, 6, 1, tzinfo=timezone.utc)


def test_synthetic_transactions_follow_their_profiles(spark):
    df = synthetic.generate_transactions(spark, 20000, 0.02, 42, end=END).cache()
    assert df.count() == 20000
    assert df.filter("is_fraud = 1").count() == 400
    shares = {r.merchant_category: r.n / 19600 for r in
              df.filter("is_fraud = 0").groupBy("merchant_category").agg(F.count(F.lit(1)).alias("n")).collect()}
    for cat, w in zip(synthetic.CATEGORIES, synthetic.LEGIT_CATEGORY_WEIGHTS):
        assert shares[cat] == pytest.approx(w, abs=0.02)
    assert {r.hour for r in df.filter("is_fraud = 1").select("hour").distinct().collect()} <= set(synthetic.FRAUD_HOURS)
    lo, hi = df.agg(F.min("event_timestamp"), F.max("event_timestamp")).first()
    assert lo >= (END - timedelta(days=90)).replace(tzinfo=None) and hi < END.replace(tzinfo=None)
    medians = {r.is_fraud: r.m for r in df.groupBy("is_fraud").agg(F.median("amount").alias("m")).collect()}
    assert medians[0] == pytest.approx(33.1, rel=0.1) and medians[1] == pytest.approx(244.7, rel=0.25)


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    a = synthetic.generate_transactions(spark, 3000, seed=7, end=END, partitions=1)
    b = synthetic.generate_transactions(spark, 3000, seed=7, end=END, partitions=6)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.generate_transactions(spark, 3000, seed=8, end=END)
    assert a.exceptAll(c).count() > 2000


def test_feature_scan_selects_requested_features(spark, sf001):
    df = feature_scan(spark, sf001, MERCHANT_VIEW, ["merchant_features:avg_amount", "fraud_rate"])
    assert df.columns == ["merchant_category", "event_timestamp", "created_at", "avg_amount", "fraud_rate"]
    with pytest.raises(ValueError):
        feature_scan(spark, sf001, MERCHANT_VIEW, ["account_features:avg_amount"])
