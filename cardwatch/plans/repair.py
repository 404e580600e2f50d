"""Repair of the prediction log: requests that were answered but never logged are scored again as they were served."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.operators import modeling as mdl
from cardwatch.plans import models
from cardwatch.plans.features import merchant_features
from cardwatch.plans.monitoring import LOG_COLUMNS, append_predictions, prediction_log, read_prediction_log
from cardwatch.plans.quality import missing_from_log
from cardwatch.plans.scoring import log_rows, score_encoded
from cardwatch.plans.serving import expired
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import write_parquet
from cardwatch.sources.tables import read_table


def version_changes(log: DataFrame) -> DataFrame:
    """The moments at which the log passes to another ``model_version``, and the first of each minute.

    They tell which version served at any time, in far fewer rows than the log has. Of
    versions logged at the same instant the largest name counts.
    """
    served = log.filter(F.col("model_version").isNotNull()).groupBy("predicted_at").agg(F.max("model_version").alias("model_version"))
    before = F.lag("model_version").over(Window.partitionBy(F.date_trunc("minute", "predicted_at")).orderBy("predicted_at"))
    return served.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col("_before") != F.col("model_version"))).drop("_before")


def with_serving_version(rows: DataFrame, log: DataFrame, at: str) -> DataFrame:
    """Add the ``model_version`` of the newest log row at or before the time ``at``; null before the first."""
    changes = version_changes(log).withColumn("_log", F.lit(1)).withColumn("_order", F.lit(0))
    found = feat.asof_join(rows.withColumn("_log", F.lit(1)), changes, ["_log"], at, "predicted_at", ["model_version"], None, ("_order",), found_ts="_since")
    return found.drop("_log", "_since")


def prediction_log_repair(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Score valid requests that the prediction log lacks as they were served, and append them to the log.

    The log is the stored table together with the rows that jobs appended to the log table at
    ``log_path`` (a new one by default), where the repaired rows go too. So a second run
    with the same path finds nothing to repair, and no logged row changes.

    Each request is scored by the version that served when it was received (the champion, if the log
    shows none), with the features that could be seen at that time. Requests of a category
    that the version does not know are left out. Returns the rows that this run repaired.
    """
    run_dir = new_run_dir(spark, "prediction_log_repair")
    log_path = log_path or f"{run_dir}/log"
    log = prediction_log(spark, folder).select(*LOG_COLUMNS).unionByName(read_prediction_log(spark, log_path))
    missing = missing_from_log(read_table(spark, folder, "scoring_requests"), log)
    missing = missing.select("request_id", "received_at", "amount", "hour", "day_of_week", "merchant_category").persist(StorageLevel.MEMORY_AND_DISK)
    # One row per saved version, without its forest.
    saved = read_table(spark, folder, "model_artifacts").select("model_version").distinct()
    served = with_serving_version(missing, log.join(saved, "model_version", "left_semi"), "received_at").persist(StorageLevel.MEMORY_AND_DISK)
    seen = feat.asof_known_join(served, merchant_features(spark, folder), ["merchant_category"], "received_at")
    # With one feature missing, all three take their defaults.
    usable = [F.when(~expired("received_at"), F.col(c)).alias(c) for c in feat.FEATURE_COLUMNS]
    rows = seen.select(*served.columns, *usable).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repaired = None
        # At most one entry per saved version.
        for version in sorted((r.model_version for r in rows.select("model_version").distinct().collect()), key=lambda v: v or ""):
            stored, info = models.load_saved(spark, folder, version) if version else models.load_version(spark, folder)
            own = rows.filter(F.col("model_version").eqNullSafe(F.lit(version))).drop("model_version")
            scored = score_encoded(stored, info, mdl.model_rows(own, stored.vocabulary, on_unseen="skip"))
            part = log_rows(scored, F.col("received_at"))
            repaired = part if repaired is None else repaired.unionByName(part)
        if repaired is None:
            repaired = log.limit(0)
        write_parquet(repaired, f"{run_dir}/repaired")
    finally:
        for held in (rows, served, missing):
            held.unpersist()
    written = spark.read.parquet(f"{run_dir}/repaired")
    append_predictions(spark, written, log_path)
    return written.select("request_id", "predicted_at", "feature_status", "model_version", "fraud_probability", "is_fraud")
