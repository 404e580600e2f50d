"""Streams over several files equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardwatch.operators import monitoring as mon
from cardwatch.operators import validation as val
from cardwatch.plans.features import merchant_stats_of_distinct
from cardwatch.sources.tables import read_table, stream_table
from cardwatch.streaming import jobs


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def split_into_files(spark, df, folder: str, parts: int) -> list[str]:
    """Write ``df`` in arrival order as ``parts`` separate files (one stream input each)."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        ordered.filter(F.col("_pos") % parts == i).drop("_pos").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_in_two_steps(spark, table, rows, start, parts=4):
    """Feed the first half of the files, stop, feed the rest and restart from the same checkpoint."""
    inbox, state = scratch(), scratch()
    staged = split_into_files(spark, rows, scratch(), parts)
    for step in (staged[: parts // 2], staged[parts // 2:]):
        for p in step:
            spark.read.parquet(p).coalesce(1).write.mode("append").parquet(inbox)
        source = stream_table(spark, inbox, table, max_files_per_trigger=1)
        start(source, f"{state}/out", f"{state}/checkpoint").awaitTermination()
    return f"{state}/out"


def test_prediction_log_stream_equals_batch_across_restart(spark, odd):
    log = read_table(spark, odd, "prediction_log")
    out = run_in_two_steps(spark, "prediction_log", log, jobs.start_prediction_log)
    streamed = jobs.read_stream_log(spark, out)
    batch = mon.first_predictions(log)
    assert streamed.count() == batch.count()
    assert streamed.join(batch, ["request_id", "predicted_at"], "left_anti").count() == 0


def test_prediction_stats_stream_equals_batch(spark, odd):
    log = read_table(spark, odd, "prediction_log")
    out = run_in_two_steps(spark, "prediction_log", log, jobs.start_prediction_stats)
    streamed = {r.merchant_category: (r["count"], r.flagged, r.fallbacks) for r in jobs.read_stream_stats(spark, out).collect()}
    first = mon.first_predictions(log)
    batch = first.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f"),
        F.count_if(F.col("feature_status") == "fallback").alias("b"))
    assert streamed == {r.merchant_category: (r.n, r.f, r.b) for r in batch.collect()}


def test_merchant_feature_stream_counts_copies_once(spark, odd):
    txns = read_table(spark, odd, "transactions")
    out = run_in_two_steps(spark, "transactions", txns, jobs.start_merchant_features)
    streamed = sorted(map(tuple, jobs.read_merchant_features(spark, out).collect()))
    batch = sorted(map(tuple, merchant_stats_of_distinct(txns).collect()))
    assert streamed == batch


def test_request_validation_stream_loses_and_repeats_nothing(spark, odd):
    reqs = read_table(spark, odd, "scoring_requests")
    out = run_in_two_steps(spark, "scoring_requests", reqs, jobs.start_request_validation)
    streamed = jobs.read_validated(spark, out)
    batch = val.parse_and_validate(reqs).select("request_id", "received_at", "valid", "errors")
    assert streamed.count() == reqs.count()
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_feature_snapshot_stream_equals_newest_rows(spark, odd):
    af = read_table(spark, odd, "account_features")
    out = run_in_two_steps(spark, "account_features", af, jobs.start_feature_snapshot)
    streamed = {r.account_id: (r.event_timestamp, r.created_at) for r in jobs.read_feature_snapshot(spark, out).collect()}
    newest = af.groupBy("account_id").agg(F.max(F.struct("event_timestamp", "created_at")).alias("m"))
    assert streamed == {r.account_id: (r.m.event_timestamp, r.m.created_at) for r in newest.collect()}


def test_stream_scoring_equals_batch_scoring(spark):
    from tests.conftest import data_root

    from cardwatch.plans import models, scoring
    from cardwatch.plans.features import merchant_features

    folder = f"{data_root()}/sf0.001"
    stored, info = models.load_version(spark, folder, models.CHAMPION)
    snapshot = scoring.serving_snapshot(merchant_features(spark, folder))
    reqs = read_table(spark, folder, "scoring_requests")

    def start(source, out, checkpoint):
        return jobs.start_scoring(source, out, checkpoint, stored, info, snapshot)

    out = run_in_two_steps(spark, "scoring_requests", reqs, start)
    streamed = jobs.read_scored(spark, out)
    batch = scoring.batch_scoring(spark, folder)
    assert streamed.count() == batch.count()
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))


def test_totals_take_back_rows_that_earlier_copies_replace(spark, sf001):
    """Every request comes three times, in the middle the earliest copy, in another category."""
    rows = read_table(spark, sf001, "prediction_log").limit(60).dropDuplicates(["request_id"])
    earliest = rows.withColumn("predicted_at", F.expr("predicted_at - interval 3 days")).withColumn("merchant_category", F.lit("moved"))
    middle = rows.withColumn("predicted_at", F.expr("predicted_at - interval 1 day"))
    inbox, state = scratch(), scratch()
    for copies in (rows, earliest, middle):
        copies.coalesce(1).write.mode("append").parquet(inbox)
        source = stream_table(spark, inbox, "prediction_log", max_files_per_trigger=1)
        jobs.start_prediction_stats(source, f"{state}/out", f"{state}/checkpoint").awaitTermination()
    totals = jobs.read_stream_stats(spark, f"{state}/out").collect()
    assert [(r.merchant_category, r["count"]) for r in totals] == [("moved", rows.count())]
    assert jobs.prediction_log_ledger(spark, f"{state}/out/log").read().count() == 2 * rows.count()


def test_a_bounded_state_forgets_requests_and_loses_late_rows(spark, sf001):
    one = read_table(spark, sf001, "prediction_log").limit(1)

    def row(request: str, day: int):
        return one.withColumn("request_id", F.lit(request)).withColumn("predicted_at", F.lit(f"2025-03-{day:02} 12:00:00").cast("timestamp"))

    inbox, state = scratch(), scratch()
    batches = [
        [row("a", 10)],
        [row("a", 9), row("b", 10)],  # a repeat within two days is dropped, though it is earlier
        [row("c", 20)],  # from here on, state reaches back to the 18th
        [row("d", 11), row("c", 19)],  # a first row that comes too late is lost
        [row("a", 21)],  # state has forgotten this request: it is logged again
    ]
    for batch in batches:
        for rows in batch:
            rows.coalesce(1).write.mode("append").parquet(inbox)
        source = stream_table(spark, inbox, "prediction_log")
        jobs.start_prediction_log(source, f"{state}/out", f"{state}/checkpoint", repeats_within="2 days").awaitTermination()
    stored = jobs.prediction_log_ledger(spark, f"{state}/out").read()
    assert sorted((r.request_id, r.predicted_at.day) for r in stored.collect()) == [("a", 10), ("a", 21), ("b", 10), ("c", 20)]
    assert {r.request_id: r.predicted_at.day for r in jobs.read_stream_log(spark, f"{state}/out").collect()} == {"a": 10, "b": 10, "c": 20}
