"""Batch scoring of raw requests: parse, validate, quarantine, look up features, encode, predict, threshold, log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.operators import modeling as mdl
from cardwatch.operators import validation as val
from cardwatch.operators.dedup import earliest_per_key
from cardwatch.plans.features import merchant_features
from cardwatch.plans.models import CHAMPION, load_version
from cardwatch.plans.monitoring import append_predictions
from cardwatch.session import new_run_dir
from cardwatch.sources.models import StoredModel
from cardwatch.sources.sinks import write_parquet
from cardwatch.sources.tables import read_table

SCORED_COLUMNS = [
    "request_id", "fraud_probability", "is_fraud", "feature_avg_amount", "feature_tx_count", "feature_fraud_rate",
    "feature_status", "model_version",
]


def serving_snapshot(features: DataFrame) -> DataFrame:
    """The newest merchant feature row per category (latest event time, then latest write), keyed as ``_key``."""
    snapshot = feat.newest_per_entity(features, ["merchant_category"])
    return snapshot.select(F.col("merchant_category").alias("_key"), *feat.FEATURE_COLUMNS)


def score_valid_requests(validated: DataFrame, snapshot: DataFrame, stored: StoredModel, info: dict,
                         broadcast_snapshot: bool = True) -> DataFrame:
    """Score validated requests: features with fallback, the version's encoding, probability and verdict.

    Returns the scored columns plus the request fields the log keeps.
    """
    valid = validated.filter(F.col("valid")).select("request_id", "received_at", "amount", "hour", "day_of_week", "merchant_category")
    right = F.broadcast(snapshot) if broadcast_snapshot else snapshot
    joined = valid.join(right, F.col("merchant_category") == F.col("_key"), "left").drop("_key")
    # A valid request's category missing from the model's vocabulary is a setup error: fail loudly.
    rows = mdl.model_rows(joined, stored.vocabulary, on_unseen="error")
    return score_encoded(stored, info, rows)


def score_encoded(stored: StoredModel, info: dict, rows: DataFrame) -> DataFrame:
    """Model input rows of requests with one version's probability and verdict, and what the log keeps of them."""
    predicted = mdl.predict_probability(stored.model, rows, [
        "request_id", "received_at", "merchant_category", "feature_status", "amount", "hour", "day_of_week",
        "avg_amount", "transaction_count", "fraud_rate",
    ])
    t = float(info["threshold"])
    return predicted.select(
        "request_id",
        "received_at",
        F.round("probability", 4).alias("fraud_probability"),
        (F.col("probability") >= F.lit(t)).alias("is_fraud"),
        F.col("avg_amount").alias("feature_avg_amount"),
        F.col("transaction_count").cast("int").alias("feature_tx_count"),
        F.col("fraud_rate").alias("feature_fraud_rate"),
        "feature_status",
        F.lit(info["model_version"]).alias("model_version"),
        F.lit(f"run:{info['run_id']}").alias("model_source"),
        "amount",
        "hour",
        "day_of_week",
        "merchant_category",
    )


def log_rows(scored: DataFrame, predicted_at: Column | None = None) -> DataFrame:
    """Scored rows in the prediction log's layout, stamped with ``predicted_at`` (by default the present time)."""
    return scored.select(
        "request_id",
        (F.current_timestamp() if predicted_at is None else predicted_at).alias("predicted_at"),
        F.col("amount").cast("decimal(12,4)").alias("amount"),
        F.col("hour").cast("smallint").alias("hour"),
        F.col("day_of_week").cast("smallint").alias("day_of_week"),
        "merchant_category",
        F.col("feature_avg_amount").cast("decimal(12,4)").alias("feature_avg_amount"),
        "feature_tx_count",
        F.col("feature_fraud_rate").cast("decimal(8,6)").alias("feature_fraud_rate"),
        "feature_status",
        "is_fraud",
        F.col("fraud_probability").cast("decimal(8,6)").alias("fraud_probability"),
        "model_version",
        "model_source",
    )


def batch_scoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score a table of raw requests end to end with the champion version.

    Only the earliest receipt of each request id is scored. Invalid requests
    go to a quarantine table with their errors and never reach the model or
    the log; scored rows are appended to the prediction log once per request.
    A missing champion alias fails the job.
    """
    stored, info = load_version(spark, folder, CHAMPION)
    out_dir = out_dir or new_run_dir(spark, "batch_scoring")
    requests = read_table(spark, folder, "scoring_requests")
    first = earliest_per_key(requests, ["request_id"], ["received_at"])
    validated = val.parse_and_validate(first).persist()
    try:
        _, invalid = val.quarantine(validated)
        write_parquet(invalid.select("request_id", "received_at", "account_id", "body", "errors"), f"{out_dir}/quarantine")
        snapshot = serving_snapshot(merchant_features(spark, folder))
        scored = score_valid_requests(validated, snapshot, stored, info, feat.BROADCAST_ROW_LIMIT >= snapshot.count())
        write_parquet(scored, f"{out_dir}/scored")
    finally:
        validated.unpersist()
    result = spark.read.parquet(f"{out_dir}/scored")
    append_predictions(spark, log_rows(result), f"{out_dir}/prediction_log")
    return result.select(*SCORED_COLUMNS)
