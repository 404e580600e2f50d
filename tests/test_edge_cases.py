"""Small hand-built inputs with their expected results, including odd rows."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from cardwatch.operators import evaluation as ev
from cardwatch.operators import features as feat
from cardwatch.operators import monitoring as mon
from cardwatch.operators import validation as val
from cardwatch.operators.splits import split_by_time
from cardwatch.sources.tables import SCHEMAS
from tests.conftest import rows_of

UTC = timezone.utc
T0 = datetime(2025, 4, 1, 12, 0, tzinfo=UTC)


def txn_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["transactions"])


def test_transaction_rules_on_amount_edges(spark):
    amounts = [0.0, 0.005, 50000.0, 50000.01, float("nan"), None, -3.0]
    rows = [(i, 1, T0, a, 10, 2, "grocery", 0, T0) for i, a in enumerate(amounts)]
    out = {r.txn_id: r for r in val.validate_transactions(txn_rows(spark, rows)).collect()}
    assert [out[i].valid for i in range(len(amounts))] == [False, True, True, False, False, False, False]
    assert out[4].errors == ["amount"]


def test_transaction_rules_are_exact_on_categories(spark):
    cats = ["grocery", "Grocery", " grocery", "grocery​", "ｇｒｏｃｅｒｙ", "", None]
    rows = [(i, 1, T0, 5.0, 24 if i == 0 else 3, 7 if i == 0 else 1, c, 0, T0) for i, c in enumerate(cats)]
    out = {r.txn_id: r for r in val.validate_transactions(txn_rows(spark, rows)).collect()}
    assert out[0].errors == ["hour", "day_of_week"]
    assert all(out[i].errors == ["merchant_category"] for i in range(1, len(cats)))


def request_frame(spark, bodies):
    return spark.createDataFrame([(f"r{i}", T0, 1, b) for i, b in enumerate(bodies)], SCHEMAS["scoring_requests"])


def test_request_validation_messages(spark):
    # Request bodies made up for the test: each stands just inside or outside a field's limits.
    bodies = [
        '{"merchant_category": "online", "day_of_week": 6, "hour": 0, "amount": 50000}',
        '{"merchant_category": "online", "day_of_week": 0, "hour": 23, "amount": 0}',
        '{"merchant_category": "retail", "day_of_week": 1, "hour": 24, "amount": 0.01}',
        '{"merchant_category": "Retail", "day_of_week": 1, "hour": 9, "amount": 12}',
        '{"merchant_category": "", "day_of_week": 7, "hour": 3000000000, "amount": -0.01}',
        '{"amount": 60000.5, "hour": 14.0, "day_of_week": "2", "merchant_category": "travel"}',
        '{"amount": true, "hour": 14.5, "day_of_week": null, "merchant_category": 7}',
        '{"amount": 5.0, "hour": 1, "day_of_w',
        None,
        "[1, 2]",
    ]
    out = {r.request_id: r for r in val.parse_and_validate(request_frame(spark, bodies)).collect()}
    assert out["r0"].valid and out["r0"].errors == []
    assert out["r1"].errors == ["amount must be positive"]
    assert out["r2"].errors == ["hour must be between 0 and 23 (got 24)"]
    assert len(out["r3"].errors) == 1 and out["r3"].errors[0].endswith("(got 'Retail')")
    assert len(out["r4"].errors) == 4 and out["r4"].errors[1] == "hour must be between 0 and 23 (got 3000000000)"
    assert out["r4"].errors[2] == "day_of_week must be between 0 (Monday) and 6 (Sunday) (got 7)"
    assert out["r5"].errors == ["amount exceeds maximum allowed value of 50,000 (got 60,000.50)"]
    assert out["r5"].hour == 14 and out["r5"].day_of_week == 2
    assert out["r6"].errors == [
        "amount must be a number (got bool)",
        "hour must be an integer (got float)",
        "day_of_week is required",
        "merchant_category must be a string (got int)",
    ]
    for rid in ("r7", "r8", "r9"):
        assert out[rid].errors == [f"{f} is required" for f in val.REQUEST_FIELDS]


def test_request_parse_marks_bad_fields(spark):
    # Request bodies made up for the test.
    bodies = ['{"amount": "12.5", "hour": "3", "day_of_week": "1.5", "merchant_category": "x", "note": "long"}',
              '{"merchant_category": "retail", "amount": "NaN"}',
              '{"amount": 1, "hour": 5, "amount": 2.5}']
    out = {r.request_id: r for r in val.parse_requests(request_frame(spark, bodies)).collect()}
    assert (out["r0"].amount, out["r0"].hour, out["r0"].day_of_week) == (12.5, 3, None)
    assert out["r0"].bad_fields == ["day_of_week"]
    assert out["r1"].amount is None and out["r1"].bad_fields == []
    assert out["r2"].body_ok and (out["r2"].amount, out["r2"].hour) == (2.5, 5)


def test_batch_amount_range_allows_one_percent(spark):
    def suite(bad):
        rows = [(i, 1, T0, 60000.0 if i < bad else 10.0, 1, 1, "retail", 0, T0) for i in range(100)]
        return {r.check: r for r in val.validation_suite(txn_rows(spark, rows)).collect()}

    assert suite(1)["amount_range"].success
    assert not suite(2)["amount_range"].success
    assert suite(2)["amount_range"].unexpected == 2
    assert suite(2)["amount_not_null"].passed == 7


def test_merchant_stats_skip_missing_amounts(spark):
    rows = [(1, 1, T0, 10.0, 1, 1, "a", 0, T0), (2, 1, T0, 30.0, 1, 1, "a", 0, T0),
            (3, 1, T0 + timedelta(hours=1), None, 1, 1, "a", 1, T0), (4, 1, T0, float("nan"), 1, 1, None, 1, T0)]
    r = feat.merchant_stats(txn_rows(spark, rows)).collect()
    assert len(r) == 1
    assert r[0].avg_amount == 20.0 and r[0].transaction_count == 2
    assert abs(r[0].fraud_rate - 1 / 3) < 1e-6 and r[0].event_timestamp == T0.replace(tzinfo=None) + timedelta(hours=1)


def test_time_split_counts_copies_once(spark):
    rows = [(i, 1, T0 + timedelta(minutes=i), 1.0, 1, 1, "a", 0, T0) for i in range(7)]
    rows += [rows[6], rows[6], rows[0]]
    for parts in (1, 3):
        split = split_by_time(txn_rows(spark, rows).repartition(parts))
        assert split.train.count() == 5 and split.test.count() == 2
        assert sorted(r.txn_id for r in split.test.collect()) == [5, 6]


def test_time_split_breaks_time_ties_by_id(spark):
    rows = [(i, 1, T0, 1.0, 1, 1, "a", 0, T0) for i in (9, 3, 7, 1, 5)]
    split = split_by_time(txn_rows(spark, rows))
    assert sorted(r.txn_id for r in split.train.collect()) == [1, 3, 5, 7]


def feature_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["account_features"])


STRATEGIES = ["intervals", "buckets", "auto"]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_asof_join_ttl_edges(spark, strategy):
    t = T0
    features = feature_rows(spark, [(1, t, 1.0, 1, 0.1, t)])
    us = timedelta(microseconds=1)
    lookups = spark.createDataFrame(
        [(0, 1, t - us), (1, 1, t), (2, 1, t + timedelta(days=7)), (3, 1, t + timedelta(days=7) + us), (4, None, t)],
        "id INT, account_id BIGINT, ts TIMESTAMP",
    )
    out = {r.id: r for r in feat.asof_join(lookups, features, ["account_id"], "ts", strategy=strategy).collect()}
    assert [out[i].avg_amount for i in range(5)] == [None, 1.0, 1.0, None, None]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_asof_join_prefers_latest_write_and_keeps_null_features(spark, strategy):
    t = T0
    features = feature_rows(spark, [
        (1, t, 1.0, 1, 0.1, t),
        (1, t, 2.0, 2, None, t + timedelta(minutes=5)),
        (1, t - timedelta(days=1), 3.0, 3, 0.3, t),
    ])
    lookups = spark.createDataFrame([(0, 1, t + timedelta(hours=30))], "id INT, account_id BIGINT, ts TIMESTAMP")
    r = feat.asof_join(lookups, features, ["account_id"], "ts", strategy=strategy).first()
    assert (r.avg_amount, r.transaction_count, r.fraud_rate) == (2.0, 2, None)


@pytest.mark.parametrize("strategy, target_rows", [("intervals", 10**6), ("buckets", 10**6), ("buckets", 40), ("auto", 10**6)])
def test_asof_join_matches_brute_force_for_a_hot_key(spark, strategy, target_rows):
    import random

    rnd = random.Random(7)
    minutes = rnd.sample(range(60 * 24 * 20), 320)
    feats = [(a, T0 + timedelta(minutes=m), float(i), i, 0.1, T0)
             for i, (a, m) in enumerate(zip([1] * 300 + [2] * 20, minutes))]
    looks = [(i, rnd.choice([1, 1, 1, 2, 3]), T0 + timedelta(minutes=rnd.randrange(-600, 60 * 24 * 25))) for i in range(800)]
    lookups = spark.createDataFrame(looks, "id INT, account_id BIGINT, ts TIMESTAMP")
    got = {r.id: r.avg_amount for r in feat.asof_join(lookups, feature_rows(spark, feats), ["account_id"], "ts",
                                                     bucket_seconds=6 * 3600, strategy=strategy,
                                                     target_rows=target_rows).collect()}
    for i, acct, ts in looks:
        ok = [f for f in feats if f[0] == acct and ts - timedelta(days=7) <= f[1] <= ts]
        best = max(ok, key=lambda f: f[1])[2] if ok else None
        assert got[i] == best


def test_large_history_asof_join_reads_its_lookups_once(spark):
    features = feature_rows(spark, [(1, T0, 1.0, 1, 0.1, T0)])
    lookups = spark.range(50).select("id", (F.col("id") % 5).alias("account_id"), F.lit(T0).alias("ts"))
    joined = feat.asof_join(lookups, features, ["account_id"], "ts", strategy="buckets")
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    # Only a hot key needs its lookups' time buckets, which may come from a table with more rows.
    copies = lookups.unionByName(lookups)
    hot = feat.asof_join(lookups, features, ["account_id"], "ts", strategy="buckets", target_rows=10, drawn_from=copies)
    assert rows_of(hot.collect()) == rows_of(joined.collect())


@pytest.mark.parametrize("strategy, target_rows", [("intervals", 10**6), ("buckets", 10**6), ("buckets", 2)])
def test_asof_join_keeps_rows_without_key_or_time_and_copies(spark, strategy, target_rows):
    hour = timedelta(hours=1)
    features = feature_rows(spark, [(1, T0, 1.0, 1, 0.1, T0)] * 3 + [(None, T0, 9.0, 9, 0.9, T0)] * 3 + [(1, None, 8.0, 8, 0.8, T0), (2, T0, 2.0, 2, 0.2, None)])
    looks = [(0, 1, T0 + hour), (0, 1, T0 + hour), (1, None, T0 + hour), (2, None, T0 + hour), (3, None, None), (4, 1, None), (5, 2, T0 + 30 * hour), (6, 3, T0)]
    schema = "id INT, account_id BIGINT, ts TIMESTAMP"
    join = lambda looks, features: feat.asof_join(spark.createDataFrame(looks, schema), features, ["account_id"], "ts", strategy=strategy, target_rows=target_rows)
    found = sorted((r.id, r.avg_amount) for r in join(looks, features).collect() if r.avg_amount is not None)
    assert found == [(0, 1.0), (0, 1.0), (5, 2.0)]
    assert join(looks, features).count() == len(looks)
    assert [r.avg_amount for r in join(looks, features.limit(0)).collect()] == [None] * len(looks)
    assert join([], features).count() == 0


def test_fallback_replaces_all_three_features(spark):
    df = spark.createDataFrame([(1, 42.0, 7, None), (2, 42.0, 7, 0.2)], "id INT, avg_amount DOUBLE, transaction_count BIGINT, fraud_rate DOUBLE")
    out = {r.id: r for r in feat.with_fallback(df).collect()}
    assert (out[1].avg_amount, out[1].transaction_count, out[1].fraud_rate, out[1].feature_status) == (100.0, 0, 0.05, "fallback")
    assert (out[2].avg_amount, out[2].feature_status) == (42.0, "live")


LEAF = {"tree": 0, "node": 0, "input": None, "split": None, "left": None, "right": None}


def log_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["prediction_log"])


def test_prediction_stats_of_empty_log_are_zero(spark):
    r = mon.prediction_stats(mon.first_predictions(log_frame(spark, []))).first()
    assert tuple(r) == (0, 0, 0.0, 0.0, 0.0, 0)


def test_ranking_metrics_on_four_rows(spark):
    df = spark.createDataFrame([(0, 0.105), (0, 0.405), (1, 0.355), (1, 0.805)], "y INT, s DOUBLE")
    assert ev.roc_auc(df, "s", "y").first().roc_auc == pytest.approx(0.75)
    assert ev.average_precision(df, "s", "y").first().average_precision == pytest.approx(5 / 6)
    best = ev.optimal_threshold(ev.threshold_sweep(df, "s", "y")).first()
    assert best.threshold == pytest.approx(0.11) and best.cost == 1.0 and best.f1 == pytest.approx(0.8)


def test_ranking_metrics_single_class_are_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.2)], "y INT, s DOUBLE")
    assert ev.roc_auc(df, "s", "y").first().roc_auc is None
    assert ev.average_precision(df, "s", "y").first().average_precision is None


def test_threshold_grid_matches_double_arithmetic(spark):
    from cardwatch.functions.columns import threshold_grid_value

    got = [r.t for r in spark.range(99).select(threshold_grid_value("id").alias("t")).orderBy("t").collect()]
    assert got == [i * ((0.99 - 0.01) / 98) + 0.01 for i in range(99)]


def drift_rows(spark, shares):
    rows = [(f"c{i}", T0 + timedelta(hours=i), 100, 100, s, 3, 1, True, 0.1, ["amount"], [("amount", 0.2, 0.01)])
            for i, s in enumerate(shares)]
    schema = SCHEMAS["drift_checks"].replace("drift_share DECIMAL(8,6)", "drift_share DOUBLE").replace(
        "threshold DECIMAL(8,6)", "threshold DOUBLE")
    return spark.createDataFrame(rows, schema).withColumn("drift_share", F.col("drift_share").cast("decimal(8,6)"))


def test_alert_severity_and_message(spark):
    out = {r.check_id: r for r in mon.drift_alerts(drift_rows(spark, [0.1, 0.2, 0.3, 0.333333, 0.1625])).collect()}
    assert "c0" not in out
    assert [out[c].severity for c in ("c1", "c2", "c3")] == ["MEDIUM", "MEDIUM", "HIGH"]
    assert out["c3"].message == "Drift detected: 33.3% of features drifted"
    assert out["c4"].message == "Drift detected: 16.3% of features drifted"


def test_alert_tail_is_the_oldest_five(spark):
    alerts = mon.drift_alerts(drift_rows(spark, [0.5] * 8))
    assert [r.check_id for r in mon.alert_tail(alerts).collect()] == ["c4", "c3", "c2", "c1", "c0"]


def test_custom_expectation_suite(spark):
    rows = [(i, 1, T0, float(i), i % 30, 1, "retail" if i % 4 else "Retail", 0, T0) for i in range(100)]
    checks = [
        val.expect_between("amount_mostly_small", F.col("amount"), 0, 59, mostly=0.6),
        val.expect_between("hour_in_day", F.col("hour"), 0, 23),
        val.expect_in_set("category_known", F.col("merchant_category"), ["retail"]),
        val.expect_not_null("account_present", F.col("account_id")),
    ]
    out = {r.check: r for r in val.validation_suite(txn_rows(spark, rows), checks).collect()}
    assert out["amount_mostly_small"].success and out["amount_mostly_small"].unexpected == 40
    assert not out["hour_in_day"].success and out["hour_in_day"].unexpected == 18
    assert out["category_known"].unexpected == 25 and out["account_present"].success
    assert out["account_present"].passed == 2 and out["account_present"].pass_rate == 0.5


def test_values_are_checked_against_a_table_of_any_size(spark):
    allowed = spark.range(1_000_000).selectExpr("CASE WHEN id > 10 THEN id END AS id").unionByName(spark.range(20, 22))
    rows = spark.createDataFrame([(15,)] * 500 + [(20,), (None,), (5,), (5,), (-1,)], "v LONG")
    check = lambda df, words, **kw: tuple(val.expect_in_table(df, "v", words, "known", **kw).first())
    assert check(rows, allowed) == ("known", False, 3, 504)
    assert check(rows, allowed, mostly=0.99) == ("known", True, 3, 504)
    assert check(rows, allowed.limit(0)) == ("known", False, 504, 504)
    assert check(rows.limit(0), allowed) == ("known", True, 0, 0)
    nan = spark.createDataFrame([(float("nan"),), (0.0,)], "v DOUBLE")
    assert check(nan, nan) == ("known", True, 0, 2)
