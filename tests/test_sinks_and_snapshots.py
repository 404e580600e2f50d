"""Idempotent appends, versioned snapshots and the incremental-materialization law."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.plans import features as feature_jobs
from cardwatch.plans import monitoring
from cardwatch.sources.sinks import latest_snapshot_version, publish_snapshot
from cardwatch.sources.tables import read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_prediction_log_append_twice_equals_once(spark, odd):
    path = scratch() + "/log"
    batch = read_table(spark, odd, "prediction_log")
    first = monitoring.append_predictions(spark, batch, path)
    again = monitoring.append_predictions(spark, batch, path)
    log = monitoring.read_prediction_log(spark, path)
    assert again == 0
    assert log.count() == first == batch.select("request_id").distinct().count()
    earliest = batch.groupBy("request_id").agg(F.min("predicted_at").alias("t"))
    assert log.join(earliest, "request_id").filter(F.col("t") != F.col("predicted_at")).count() == 0


def test_drift_log_append_is_idempotent(spark, odd):
    path = scratch() + "/drift"
    checks = read_table(spark, odd, "drift_checks")
    monitoring.append_drift_checks(spark, checks, path)
    monitoring.append_drift_checks(spark, checks, path)
    assert spark.read.parquet(path).count() == checks.select("check_id").distinct().count()


def test_snapshots_get_new_versions(spark):
    root = scratch()
    assert latest_snapshot_version(spark, root) is None
    publish_snapshot(spark, spark.range(3), root)
    version, path = publish_snapshot(spark, spark.range(5), root)
    assert version == 2 and spark.read.parquet(path).count() == 5
    assert latest_snapshot_version(spark, root) == (2, path)


def test_incremental_materialization_equals_full(spark, sf001):
    incremental = feature_jobs.online_feature_materialize_incremental(spark, sf001, root=scratch())
    full = feat.newest_per_entity(
        read_table(spark, sf001, "merchant_features"), ["merchant_category"],
        start=feature_jobs.MATERIALIZE_START, end=feature_jobs.MATERIALIZE_END,
    ).select(*feature_jobs.SNAPSHOT_COLUMNS)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, full.collect()))


def test_first_incremental_run_starts_one_ttl_back(spark, sf001):
    root = scratch()
    end = datetime(2025, 5, 1, tzinfo=timezone.utc)
    out = feature_jobs.materialize_incremental(spark, read_table(spark, sf001, "merchant_features"), root, end)
    lo = end.replace(tzinfo=None) - feat.FEATURE_TTL
    assert out.filter((F.col("event_timestamp") < F.lit(lo)) | (F.col("event_timestamp") > F.lit(end.replace(tzinfo=None)))).count() == 0


def test_csv_round_trip_is_exact_on_odd_rows(spark, odd):
    from cardwatch.sources.sinks import write_csv
    from cardwatch.sources.tables import read_csv

    txns = read_table(spark, odd, "transactions")
    path = scratch() + "/csv"
    write_csv(txns, path)
    back = read_csv(spark, path)
    assert back.count() == txns.count()
    assert back.exceptAll(txns).count() == 0 and txns.exceptAll(back).count() == 0


def test_drift_stats_json_round_trip(spark):
    from cardwatch.functions.columns import drift_stats_from_json, drift_stats_json

    df = spark.createDataFrame(
        [(["hour"], {"hour": (0.18, 0.0027), "amount": (0.05, 0.7)}), ([], {})],
        "drifted_columns ARRAY<STRING>, column_stats MAP<STRING, STRUCT<ks_statistic: DOUBLE, p_value: DOUBLE>>",
    )
    back = df.select(drift_stats_from_json(drift_stats_json()).alias("x")).select("x.*")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
