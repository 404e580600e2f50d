"""Monitoring jobs over the prediction log and the drift log, and their idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import utc_date
from cardwatch.operators import monitoring as mon
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import append_new_keys, read_or_empty
from cardwatch.sources.tables import SCHEMAS, read_table

LOG_COLUMNS = [f.split()[0] for f in SCHEMAS["prediction_log"].split(", ") if f.split()[0][0].isalpha()]
PREDICTION_LOG_TABLE_SCHEMA = SCHEMAS["prediction_log"] + ", predicted_date DATE"
DRIFT_LOG_TABLE_SCHEMA = (
    "check_id STRING, created_at TIMESTAMP, window_size INT, current_samples INT, drift_share DECIMAL(8,6), "
    "n_features INT, n_drifted INT, alert BOOLEAN, threshold DECIMAL(8,6), drifted_columns ARRAY<STRING>, "
    "column_stats MAP<STRING, STRUCT<ks_statistic: DOUBLE, p_value: DOUBLE>>"
)

# DuckDB: the log reduced to its earliest row per request_id.
FIRST_PREDICTIONS_CTE = """
first_log AS (
  SELECT * FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY predicted_at) = 1
)
"""


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def drift_checks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "drift_checks")


def _first(spark: SparkSession, folder: str) -> DataFrame:
    return mon.first_predictions(prediction_log(spark, folder))


def prediction_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs: totals, flagged share, mean probability and amount, fallback count."""
    return mon.prediction_stats(_first(spark, folder))


# 100 * k / n rounded half-up to 2 decimals, and the same for a decimal mean, in exact integers.
PREDICTION_STATS_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE},
a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud) AS k,
    sum((fraud_probability * 1000000)::BIGINT) AS p, sum((amount * 10000)::BIGINT) AS m,
    count(*) FILTER (WHERE feature_status = 'fallback') AS fb
  FROM first_log
)
SELECT n::BIGINT AS total, k::BIGINT AS total_fraud,
  coalesce(((20000 * k + n) // (2 * n))::DOUBLE / 100, 0.0) AS fraud_rate_pct,
  coalesce(((2 * p + 100 * n) // (200 * n))::DOUBLE / 100, 0.0) AS avg_fraud_prob_pct,
  coalesce(((2 * m + 100 * n) // (200 * n))::DOUBLE / 100, 0.0) AS avg_amount,
  fb::BIGINT AS fallback_count
FROM a
"""


def prediction_stats_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Request count and flagged percentage per category, largest first."""
    return mon.stats_by_category(_first(spark, folder))


PREDICTION_STATS_BY_CATEGORY_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE}
SELECT merchant_category, count(*)::BIGINT AS count,
  ((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS fraud_rate_pct
FROM first_log GROUP BY merchant_category ORDER BY count DESC, merchant_category
"""


def prediction_stats_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, flag rate and mean probability per model version, to watch a promotion's effect."""
    return mon.stats_by_version(_first(spark, folder))


PREDICTION_STATS_BY_VERSION_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE}
SELECT model_version, count(*)::BIGINT AS count,
  ((20000 * count(*) FILTER (WHERE is_fraud) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS fraud_rate_pct,
  ((2 * sum((fraud_probability * 1000000)::BIGINT) + 100 * count(*)) // (200 * count(*)))::DOUBLE / 100
    AS avg_fraud_prob_pct,
  min(predicted_at) AS first_seen, max(predicted_at) AS last_seen
FROM first_log GROUP BY model_version
"""


def daily_prediction_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The headline KPIs per UTC day."""
    return mon.daily_kpis(_first(spark, folder)).select(
        "day", "total", "total_fraud", "fraud_rate_pct", "avg_fraud_prob_pct", "avg_amount", "fallback_count"
    )


DAILY_PREDICTION_KPIS_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE},
a AS (
  SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE is_fraud) AS k,
    sum((fraud_probability * 1000000)::BIGINT) AS p, sum((amount * 10000)::BIGINT) AS m,
    count(*) FILTER (WHERE feature_status = 'fallback') AS fb
  FROM first_log GROUP BY 1
)
SELECT day, n::BIGINT AS total, k::BIGINT AS total_fraud,
  ((20000 * k + n) // (2 * n))::DOUBLE / 100 AS fraud_rate_pct,
  ((2 * p + 100 * n) // (200 * n))::DOUBLE / 100 AS avg_fraud_prob_pct,
  ((2 * m + 100 * n) // (200 * n))::DOUBLE / 100 AS avg_amount,
  fb::BIGINT AS fallback_count
FROM a
"""


def fallback_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of predictions that used default features, per category."""
    return mon.fallback_rate_daily(_first(spark, folder))


FALLBACK_RATE_DAILY_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE}
SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, merchant_category, count(*)::BIGINT AS requests,
  (count(*) FILTER (WHERE feature_status = 'fallback'))::BIGINT AS fallbacks,
  (count(*) FILTER (WHERE feature_status = 'fallback'))::DOUBLE / count(*) AS fallback_share
FROM first_log GROUP BY 1, 2
"""


def recent_predictions(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The newest logged predictions with all columns, newest first."""
    found = mon.newest_first_predictions(prediction_log(spark, folder), limit)
    return mon.newest(found, limit, "predicted_at", "request_id")


RECENT_PREDICTIONS_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE}
SELECT * FROM first_log ORDER BY predicted_at DESC, request_id DESC LIMIT 100
"""


def recent_by_verdict(spark: SparkSession, folder: str, n: int = 50, verdict: str = "all") -> DataFrame:
    """Dashboard table: the newest ``n`` predictions, then all, fraud-only or legitimate-only."""
    return mon.recent_by_verdict(mon.newest_first_predictions(prediction_log(spark, folder), n), n, verdict)


RECENT_BY_VERDICT_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE},
top AS (SELECT * FROM first_log ORDER BY predicted_at DESC, request_id DESC LIMIT 50)
SELECT request_id, predicted_at, merchant_category, amount, hour, day_of_week, is_fraud, fraud_probability,
  feature_status, model_version
FROM top ORDER BY predicted_at DESC, request_id DESC
"""


def risk_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged probability as a percentage with a low, medium or high band."""
    return mon.risk_band(_first(spark, folder))


RISK_BAND_SQL = f"""
WITH {FIRST_PREDICTIONS_CTE}
SELECT request_id, round(fraud_probability * 100, 1)::DOUBLE AS probability_pct,
  CASE WHEN fraud_probability * 100 < 30 THEN 'low' WHEN fraud_probability * 100 < 60 THEN 'medium' ELSE 'high' END
    AS band
FROM first_log
"""


def append_predictions(spark: SparkSession, batch: DataFrame, log_path: str) -> int:
    """Append scored rows to the log at ``log_path``: one row per request_id, the first write wins.

    Within the batch the earliest ``predicted_at`` per request counts; ids
    already in the log are skipped. The table is partitioned by the UTC date of
    ``predicted_at``.
    """
    first = mon.first_predictions(batch.select(*LOG_COLUMNS)).withColumn("predicted_date", utc_date("predicted_at"))
    return append_new_keys(spark, first, log_path, "request_id", PREDICTION_LOG_TABLE_SCHEMA, ["predicted_date"])


def read_prediction_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log table's fourteen columns; a missing log is empty."""
    return read_or_empty(spark, log_path, PREDICTION_LOG_TABLE_SCHEMA).select(*LOG_COLUMNS)


def prediction_log_append(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Append the stored predictions to a (new, empty) log table and return the log after the append."""
    log_path = log_path or new_run_dir(spark, "prediction_log") + "/log"
    append_predictions(spark, prediction_log(spark, folder), log_path)
    return read_prediction_log(spark, log_path)


PREDICTION_LOG_APPEND_SQL = f"WITH {FIRST_PREDICTIONS_CTE} SELECT * FROM first_log"


def append_drift_checks(spark: SparkSession, batch: DataFrame, log_path: str) -> int:
    """Append drift checks keyed by ``check_id``; a check already stored is not written again."""
    rows = batch.dropDuplicates(["check_id"]).select(
        "check_id", "created_at", "window_size", "current_samples", "drift_share", "n_features", "n_drifted",
        "alert", "threshold", "drifted_columns",
        (mon.column_stats_map() if dict(batch.dtypes)["column_stats"].startswith("array") else F.col("column_stats"))
        .alias("column_stats"),
    )
    return append_new_keys(spark, rows, log_path, "check_id", DRIFT_LOG_TABLE_SCHEMA)


def drift_log_append(spark: SparkSession, folder: str, log_path: str | None = None) -> DataFrame:
    """Append the stored drift checks to a (new, empty) drift log and return the log after the append."""
    log_path = log_path or new_run_dir(spark, "drift_log") + "/log"
    append_drift_checks(spark, drift_checks(spark, folder), log_path)
    return read_or_empty(spark, log_path, DRIFT_LOG_TABLE_SCHEMA)


def drift_history(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """The newest stored drift checks for display."""
    return mon.drift_history(drift_checks(spark, folder), limit)


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the newest 500 stored checks."""
    return mon.drift_summary(drift_checks(spark, folder))


DRIFT_SUMMARY_SQL = """
WITH top AS (SELECT * FROM drift_checks ORDER BY created_at DESC, check_id DESC LIMIT 500)
SELECT count(*)::BIGINT AS total_checks, (count(*) FILTER (WHERE alert))::BIGINT AS total_alerts,
  avg(drift_share::DOUBLE) AS avg_drift_share, max(drift_share::DOUBLE) AS max_drift_share,
  min(created_at) AS first_check, max(created_at) AS last_check
FROM top
"""


def drift_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts from the newest 200 checks whose share exceeds 0.1, with severity and message."""
    return mon.drift_alerts(drift_checks(spark, folder))


DRIFT_ALERTS_SQL = """
WITH top AS (SELECT * FROM drift_checks ORDER BY created_at DESC, check_id DESC LIMIT 200)
SELECT check_id, created_at, CASE WHEN drift_share > 0.3 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
  drift_share::DOUBLE AS drift_share,
  'Drift detected: ' || CAST(round(drift_share * 100, 1)::DECIMAL(10,1) AS VARCHAR) || '% of features drifted' AS message,
  drifted_columns
FROM top WHERE drift_share > 0.1 ORDER BY created_at DESC, check_id DESC
"""


def alert_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The dashboard's alert list: the last five of the newest-first alerts."""
    return mon.alert_tail(mon.drift_alerts(drift_checks(spark, folder)), n)


ALERT_TAIL_SQL = f"""
WITH alerts AS ({DRIFT_ALERTS_SQL}),
tail AS (SELECT * FROM alerts ORDER BY created_at, check_id LIMIT 5)
SELECT * FROM tail ORDER BY created_at DESC, check_id DESC
"""


def drift_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Drift percentage over time for the newest 50 checks."""
    return mon.drift_trend(drift_checks(spark, folder))


DRIFT_TREND_SQL = """
WITH top AS (SELECT * FROM drift_checks ORDER BY created_at DESC, check_id DESC LIMIT 50)
SELECT check_id, created_at, (drift_share * 100)::DOUBLE AS drift_pct, drift_share * 100 > 10 AS above_10,
  drift_share * 100 > 30 AS above_30
FROM top ORDER BY created_at, check_id
"""


# DuckDB: the stored column statistics as a map from column name to its two numbers.
_STATS_MAP_SQL = (
    "map_from_entries(list_transform(column_stats, lambda x: {'key': x.column, "
    "'value': {'ks_statistic': x.ks_statistic, 'p_value': x.p_value}}))"
)

DRIFT_HISTORY_SQL = f"""
SELECT check_id, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS timestamp,
  window_size, current_samples, drift_share::DOUBLE AS drift_share, n_features, n_drifted, alert,
  threshold::DOUBLE AS threshold, drifted_columns, {_STATS_MAP_SQL} AS column_stats
FROM drift_checks ORDER BY created_at DESC, check_id DESC LIMIT 50
"""

DRIFT_LOG_APPEND_SQL = f"""
SELECT check_id, created_at, window_size, current_samples, drift_share, n_features, n_drifted, alert, threshold,
  drifted_columns, {_STATS_MAP_SQL} AS column_stats
FROM drift_checks
QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY created_at) = 1
"""
