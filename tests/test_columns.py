"""Small column expressions and the search for the newest predictions."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import columns as col
from cardwatch.operators import features as feat
from cardwatch.operators import monitoring as mon
from tests.conftest import rows_of


def test_times_and_labels(spark):
    row = spark.createDataFrame([("2025-03-03 10:00:00", 0), ("2025-03-09T00:00:00Z", 6), (None, None), ("2025-03-03 10:00:00", 7)], "text string, day int")
    found = row.select(col.parse_utc("text").alias("t"), col.weekday_label("day").alias("d")).withColumn("moved", col.time_offset("t", 2, F.lit(30))).collect()
    assert [r.d for r in found] == ["Mon", "Sun", None, None]
    assert all(r.moved == r.t - timedelta(days=2) + timedelta(seconds=30) for r in found if r.t) and found[0].t == datetime(2025, 3, 3, 10)


def test_request_ids_follow_their_source_key(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a1", None), ("a", None)], "x string, y int")
    ids = [r[0] for r in rows.select(col.stable_request_id("x", "y")).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3


def test_first_rows_in_time_order(spark):
    rows = spark.range(100).select((F.lit(100) - F.col("id")).alias("t"), "id")
    assert [r.id for r in mon.head_rows(rows, 3, "t", "id").collect()] == [99, 98, 97]


def test_newest_predictions_among_many_of_one_time(spark, sf001, monkeypatch):
    """100,000 rows of one time, some of which repeat an earlier request, take a few hundred rows to search."""
    log = spark.read.parquet(f"{sf001}/prediction_log.parquet").limit(1)
    at = F.lit(datetime(2025, 7, 1))
    many = spark.range(100_000).select(F.format_string("r%06d", "id").alias("request_id"), at.alias("predicted_at")).crossJoin(log.drop("request_id", "predicted_at"))
    # Every third request had been logged before, so its newest row is not its first.
    early = many.filter("cast(substr(request_id, 2) as int) % 3 = 0").withColumn("predicted_at", at - F.expr("interval 1 day"))
    stored = many.unionByName(early).select(*spark.read.parquet(f"{sf001}/prediction_log.parquet").columns)
    asked, newest = [], mon.newest
    monkeypatch.setattr(mon, "newest", lambda df, n, *a: asked.append(n) or newest(df, n, *a))
    found = [r.request_id for r in mon.newest_first_predictions(stored, 100).collect()]
    assert found == [f"r{i:06d}" for i in range(99_999, 0, -1) if i % 3][:100]
    assert sum(asked) < 1000


def test_all_predictions_when_fewer_are_asked_for(spark, odd):
    log = spark.read.parquet(f"{odd}/prediction_log.parquet").limit(40)
    assert mon.newest_first_predictions(log, 1000).count() == log.select("request_id").distinct().count()
    assert mon.newest_first_predictions(log.limit(0), 10).count() == 0


def test_a_row_written_late_counts_from_its_write_time_on(spark):
    day = lambda n: datetime(2025, 3, n)
    features = spark.createDataFrame(
        [("a", day(1), day(1), 1.0), ("a", day(3), day(6), 3.0), ("a", day(2), day(8), 2.0), ("a", day(3), day(9), None), (None, day(1), day(1), 9.0)],
        "k string, event_timestamp timestamp, created_at timestamp, v double")
    asked = spark.createDataFrame([("a", day(n)) for n in range(1, 11)] + [("b", day(5)), (None, day(5))], "k string, at timestamp")
    found = {(r.k, r.at.day): (r.feature_timestamp and r.feature_timestamp.day, r.v)
             for r in feat.asof_known_join(asked, features, ["k"], "at", values=["v"]).collect()}
    # The row of the 2nd came too late to count; the one of the 3rd was rewritten without a value on the 9th.
    assert [found["a", n] for n in range(1, 11)] == [(1, 1.0)] * 5 + [(3, 3.0)] * 3 + [(3, None)] * 2
    assert found["b", 5] == found[None, 5] == (None, None)


def test_unknown_features_fail(spark, sf001):
    from cardwatch.plans.features import feature_retrieval

    for name in ("merchant_stats:nothing", "nobody:avg_amount", "avg_amount"):
        with pytest.raises(ValueError):
            feature_retrieval(spark, sf001, [name])
    one = feature_retrieval(spark, sf001, ["account_stats:avg_amount"])
    both = feature_retrieval(spark, sf001, ["merchant_stats:avg_amount", "account_stats:fraud_rate", "account_stats:avg_amount"])
    assert both.columns[-3:] == ["merchant_stats__avg_amount", "account_stats__fraud_rate", "account_stats__avg_amount"]
    assert rows_of(one.collect()) == rows_of(both.select(*one.columns).collect())
