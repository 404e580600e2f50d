"""Forest training, the model store and champion resolution on small inputs."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from cardwatch.operators.labelled import category_vocabulary, class_weights, label_encode
from cardwatch.operators.splits import split_by_time
from cardwatch.plans.models import  model_data, resolve_alias
from cardwatch.sources.tables import SCHEMAS


def small_rows(spark, n=3000):
    """Synthetic model inputs with a learnable label (a deterministic rule of amount and hour)."""
    df = spark.range(n).select(
        F.col("id").alias("txn_id"),
        (F.pmod(F.col("id") * 7919, 1000) / 3.0).alias("amount"),
        F.pmod(F.col("id") * 31, 24).cast("double").alias("hour"),
        F.pmod(F.col("id"), 7).cast("double").alias("day_of_week"),
        F.pmod(F.col("id"), 5).cast("double").alias("merchant_encoded"),
        F.lit(50.0).alias("avg_amount"),
        F.lit(100.0).alias("transaction_count"),
        F.lit(0.02).alias("fraud_rate"),
    )
    return df.withColumn("is_fraud", ((F.col("amount") > 250) & (F.col("hour") < 6)).cast("int"))


def runs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["model_runs"])


def test_alias_resolution(spark):
    base = ("run", "rf_est100_depth10_000000", None, "1", [("optimal_threshold", "0.25")], [], ["champion"])
    r = resolve_alias(runs(spark, [base])).first()
    assert (r.model_version, r.threshold) == ("1", 0.25)
    no_threshold = ("run2", "x", None, "2", [("n_estimators", "100")], [], ["champion"])
    assert resolve_alias(runs(spark, [no_threshold])).first().threshold == 0.30
    with pytest.raises(LookupError):
        resolve_alias(runs(spark, [base[:6] + (["Champion"],)]))
    with pytest.raises(LookupError):
        resolve_alias(runs(spark, [base, no_threshold]))


def test_a_split_of_rows_without_copies_is_the_same_and_removes_none_again(spark):
    rows = spark.range(50).selectExpr("id AS txn_id", "timestamp_seconds(id * 7 % 50) AS event_timestamp")
    split = split_by_time(rows.union(rows.filter("txn_id < 20")))
    held = replace(split, source=split.distinct, copies=False)
    for part in ("train", "test", "distinct"):
        assert sorted(getattr(held, part).collect()) == sorted(getattr(split, part).collect())
    assert held.train.count() == 40 and replace(held, source=rows.union(rows)).distinct.count() == 100


def test_categories_are_encoded_without_sending_each_to_one_task(spark):
    rows = spark.range(100).selectExpr("id AS txn_id", "element_at(array('a', 'b', 'c'), int(id % 3) + 1) AS merchant_category")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = label_encode(rows, category_vocabulary(rows), on_unseen="keep")
        plan = encoded._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(merchant_category" not in plan and "BroadcastHashJoin" in plan
        assert sorted((r.txn_id, r.merchant_encoded) for r in encoded.collect()) == [(i, i % 3) for i in range(100)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
