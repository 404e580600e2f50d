"""Audits of what the scoring service was served: why it fell back to defaults, and whether live features were right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import nan_to_null, utc_date
from cardwatch.operators import features as feat
from cardwatch.operators import monitoring as mon
from cardwatch.plans.features import merchant_features
from cardwatch.plans.monitoring import FIRST_PREDICTIONS_CTE, prediction_log

# Served and stored values that differ by more than this share of the stored one are skewed.
SKEW_TOLERANCE = 0.001
SERVED = {"avg_amount": "feature_avg_amount", "transaction_count": "feature_tx_count", "fraud_rate": "feature_fraud_rate"}


def expired(at: str) -> Column:
    """Whether the feature row that was current at the time ``at`` was past its TTL."""
    return F.col("feature_timestamp") < F.col(at) - F.make_dt_interval(F.lit(feat.FEATURE_TTL.days))


def fallback_cause_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Why logged predictions used default features, per day and category.

    The feature row that a lookup could have seen at scoring time decides: there was none (missing), it
    was past its TTL (expired), one of its features was null (incomplete), or it was
    complete and the lookup itself failed (lookup_failed).
    """
    first = mon.first_predictions(prediction_log(spark, folder).select("request_id", "predicted_at", "merchant_category", "feature_status"))
    fallen = first.filter(F.col("feature_status") == F.lit(feat.FALLBACK)).select("predicted_at", "merchant_category")
    seen = feat.asof_known_join(fallen, merchant_features(spark, folder), ["merchant_category"], "predicted_at")
    incomplete = F.lit(False)
    for c in feat.FEATURE_COLUMNS:
        incomplete = incomplete | F.col(c).isNull()
    cause = (F.when(F.col("feature_timestamp").isNull(), "missing").when(expired("predicted_at"), "expired")
             .when(incomplete, "incomplete").otherwise("lookup_failed"))
    return seen.groupBy(utc_date("predicted_at").alias("day"), "merchant_category", cause.alias("cause")).agg(F.count(F.lit(1)).alias("requests"))


# The stored row that was current at each request's time, by comparing it with every row of its category.
_SEEN_CTE = f"""
{FIRST_PREDICTIONS_CTE},
seen AS (
  SELECT l.*, m.event_timestamp AS feature_timestamp, m.avg_amount, m.transaction_count, m.fraud_rate
  FROM first_log l LEFT JOIN merchant_features m
    ON m.merchant_category = l.merchant_category AND m.event_timestamp <= l.predicted_at AND m.created_at <= l.predicted_at
  QUALIFY row_number() OVER (PARTITION BY l.request_id ORDER BY m.event_timestamp DESC NULLS LAST, m.created_at DESC NULLS LAST,
    m.avg_amount IS NULL OR m.transaction_count IS NULL OR m.fraud_rate IS NULL) = 1
)
"""

FALLBACK_CAUSE_AUDIT_SQL = f"""
WITH {_SEEN_CTE}
SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, merchant_category,
  CASE WHEN feature_timestamp IS NULL THEN 'missing' WHEN feature_timestamp < predicted_at - INTERVAL 7 DAY THEN 'expired'
       WHEN avg_amount IS NULL OR transaction_count IS NULL OR fraud_rate IS NULL THEN 'incomplete' ELSE 'lookup_failed' END AS cause,
  count(*)::BIGINT AS requests
FROM seen WHERE feature_status = 'fallback' GROUP BY ALL
"""


def feature_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Live features as served against those that the feature table held at that moment, per category and feature."""
    first = mon.first_predictions(prediction_log(spark, folder).select("request_id", "predicted_at", "merchant_category", "feature_status", *SERVED.values()))
    live = first.filter(F.col("feature_status") == F.lit(feat.LIVE)).drop("feature_status", "request_id")
    seen = feat.asof_known_join(live, merchant_features(spark, folder), ["merchant_category"], "predicted_at")
    number = lambda c: nan_to_null(F.col(c).cast("double"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), number(served).alias("served"), F.when(~expired("predicted_at"), number(c)).alias("stored"))
                      for c, served in SERVED.items()])
    long = seen.select("merchant_category", F.explode(pairs).alias("x")).select("merchant_category", "x.*")
    both = F.col("served").isNotNull() & F.col("stored").isNotNull()
    return long.groupBy("merchant_category", "feature").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~both).alias("unmatched"),
        F.count_if(both & (F.abs(F.col("served") - F.col("stored")) > SKEW_TOLERANCE * F.abs("stored"))).alias("differing"),
        F.avg(F.when(both, F.col("served"))).alias("mean_served"), F.avg(F.when(both, F.col("stored"))).alias("mean_stored"))


FEATURE_SERVING_SKEW_SQL = f"""
WITH {_SEEN_CTE},
fresh AS (SELECT *, feature_timestamp >= predicted_at - INTERVAL 7 DAY AS ok FROM seen WHERE feature_status = 'live'),
long AS (
  SELECT merchant_category, 'avg_amount' AS feature, feature_avg_amount::DOUBLE AS a, CASE WHEN ok THEN avg_amount::DOUBLE END AS b FROM fresh
  UNION ALL SELECT merchant_category, 'transaction_count', feature_tx_count::DOUBLE, CASE WHEN ok THEN transaction_count::DOUBLE END FROM fresh
  UNION ALL SELECT merchant_category, 'fraud_rate', feature_fraud_rate::DOUBLE, CASE WHEN ok THEN fraud_rate::DOUBLE END FROM fresh
),
clean AS (SELECT merchant_category, feature, a, CASE WHEN NOT isnan(b) THEN b END AS b FROM long)
SELECT merchant_category, feature, count(*)::BIGINT AS requests, count(*) FILTER (WHERE a IS NULL OR b IS NULL)::BIGINT AS unmatched,
  count(*) FILTER (WHERE abs(a - b) > 0.001 * abs(b))::BIGINT AS differing, avg(a) FILTER (WHERE b IS NOT NULL) AS mean_served,
  avg(b) FILTER (WHERE a IS NOT NULL) AS mean_stored
FROM clean GROUP BY merchant_category, feature
"""
