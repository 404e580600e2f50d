"""Checks around a promotion: what a new version would change, and whether a registered one still scores as logged."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import evaluation as ev
from cardwatch.operators import labelled as lab
from cardwatch.operators import modeling as mdl
from cardwatch.operators import monitoring as mon
from cardwatch.operators.features import with_fallback
from cardwatch.plans import models
from cardwatch.plans.evaluation import FALSE_NEGATIVE_COST, FALSE_POSITIVE_COST
from cardwatch.plans.monitoring import prediction_log

# A recomputed metric this close to the logged one counts as equal.
METRIC_TOLERANCE = 1e-6


def promotion_impact(spark: SparkSession, folder: str, alias: str = models.CHALLENGER) -> DataFrame:
    """Replay logged traffic through a version and count, per category, the verdicts that would change.

    Requests are scored with the features that were logged. Those of a category that the version
    does not know are counted as unscored only.
    """
    stored, info = models.load_version(spark, folder, alias)
    first = mon.first_predictions(prediction_log(spark, folder)).select(
        "merchant_category", F.col("is_fraud").alias("logged"), "amount", "hour", "day_of_week", F.col("feature_avg_amount").alias("avg_amount"),
        F.col("feature_tx_count").alias("transaction_count"), F.col("feature_fraud_rate").alias("fraud_rate"))
    rows = lab.label_encode(with_fallback(first), stored.vocabulary, on_unseen="keep").withColumn("known", F.col("merchant_encoded").isNotNull())
    # Unknown categories pass through the forest with any code; their score is not used.
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in mdl.MODEL_INPUTS]
    rows = rows.select(F.col("merchant_category").alias("category"), "logged", "known", *inputs)
    scored = mdl.predict_probability(stored.model, rows, ["category", "logged", "known"])
    known, logged, flags = F.col("known"), F.col("logged"), F.col("probability") >= F.lit(float(info["threshold"]))
    return scored.groupBy(F.col("category").alias("merchant_category")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~known).alias("unscored"), F.count_if(known & logged).alias("flagged_logged"),
        F.count_if(known & flags).alias("flagged_challenger"), F.count_if(known & flags & ~logged).alias("newly_flagged"),
        F.count_if(known & ~flags & logged).alias("cleared"))


def champion_rebuild_check(spark: SparkSession, folder: str, alias: str = models.CHAMPION) -> DataFrame:
    """A registered version's test metrics, scored again with its saved forest, next to those its run logged.

    A difference means that the data or the code between training and serving has changed.
    """
    stored, info = models.load_version(spark, folder, alias)
    data = models.model_data(spark, folder)
    rows = mdl.model_rows(data.test, stored.vocabulary, on_unseen="skip")
    scored = mdl.predict_probability(stored.model, rows, ["is_fraud"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {}
        rates = ev.classification_metrics(scored, "probability", "is_fraud").first()
        for name in ("accuracy", "precision", "recall", "f1"):
            found[f"test_{name}"] = rates[name] if rates else None
        for name, table, column in (("test_roc_auc", ev.roc_auc, "roc_auc"), ("test_pr_auc", ev.average_precision, "average_precision")):
            row = table(scored, "probability", "is_fraud").first()
            found[name] = row[column] if row else None
        flags, fraud = F.col("probability") >= F.lit(float(info["threshold"])), F.col("is_fraud") == 1
        n = scored.agg(F.count_if(flags & fraud).alias("tp"), F.count_if(flags & ~fraud).alias("fp"), F.count_if(~flags & fraud).alias("fn")).first()
    finally:
        scored.unpersist()
    found["optimal_threshold_cost"] = float(n.fp * FALSE_POSITIVE_COST + n.fn * FALSE_NEGATIVE_COST)
    found["optimal_threshold_f1"] = 2 * n.tp / (2 * n.tp + n.fp + n.fn) if n.tp else 0.0
    run = models.model_runs(spark, folder).where(F.col("run_id") == F.lit(info["run_id"])).first()
    logged = {m["key"]: m["value"] for m in run.metrics or []}
    out = []
    for name, value in found.items():
        difference = None if value is None or logged.get(name) is None else float(value) - logged[name]
        out.append((name, logged.get(name), None if value is None else float(value), difference, difference is not None and abs(difference) <= METRIC_TOLERANCE))
    return spark.createDataFrame(out, "metric STRING, logged DOUBLE, recomputed DOUBLE, difference DOUBLE, matches BOOLEAN")
