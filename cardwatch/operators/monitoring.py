"""Monitoring views over the prediction log and the drift log.

The log is append-only and a retried request can be logged again later, so
every view first keeps the earliest row per ``request_id`` (an aggregation
that combines map-side). Top-N views use ``orderBy().limit()``, which Spark
runs as a per-partition top-N followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import exact_percent, iso_utc_text, utc_date
from cardwatch.operators.dedup import earliest_per_key

# Alert threshold on the share of drifted features, and the share above which an alert is HIGH.
DRIFT_ALERT_THRESHOLD = 0.1
DRIFT_HIGH_SHARE = 0.3

FALLBACK = "fallback"
# Most stored rows that one step of the search for the newest predictions takes, unless more are asked for.
SEARCH_ROWS = 20_000


def first_predictions(log: DataFrame) -> DataFrame:
    """One row per request: the earliest ``predicted_at`` (ties: any one)."""
    return earliest_per_key(log, ["request_id"], ["predicted_at"])


def _decimal_mean_pct(col: str, n: Column, scale: int = 2) -> Column:
    """``100 * mean(col)`` rounded half-up, from an exact decimal sum."""
    return F.round(F.sum(col) * F.lit(100) / n.cast("decimal(20,0)"), scale).cast("double")


def _decimal_mean(col: str, n: Column, scale: int = 2) -> Column:
    return F.round(F.sum(col) / n.cast("decimal(20,0)"), scale).cast("double")


def kpi_columns(n: Column | None = None) -> list[Column]:
    """Aggregates of the headline KPIs: totals, flagged share, mean probability and amount, fallbacks."""
    n = n if n is not None else F.count(F.lit(1))
    flagged = F.count_if(F.col("is_fraud"))
    return [
        n.alias("total"),
        flagged.alias("total_fraud"),
        exact_percent(flagged, n).alias("fraud_rate_pct"),
        _decimal_mean_pct("fraud_probability", n).alias("avg_fraud_prob_pct"),
        _decimal_mean("amount", n).alias("avg_amount"),
        F.count_if(F.col("feature_status") == F.lit(FALLBACK)).alias("fallback_count"),
    ]


def prediction_stats(first: DataFrame) -> DataFrame:
    """Headline KPIs of the log; an empty log gives one row of zeros."""
    agg = first.agg(*kpi_columns())
    rates = ["fraud_rate_pct", "avg_fraud_prob_pct", "avg_amount"]
    zeroed = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in rates]
    return agg.select("total", "total_fraud", *zeroed, "fallback_count")


def daily_kpis(first: DataFrame) -> DataFrame:
    """The headline KPIs per UTC day of ``predicted_at``."""
    return first.groupBy(utc_date("predicted_at").alias("day")).agg(*kpi_columns())


def stats_by_category(first: DataFrame) -> DataFrame:
    """Count and flagged percentage per category, largest count first."""
    n = F.count(F.lit(1))
    agg = first.groupBy("merchant_category").agg(
        n.alias("count"), exact_percent(F.count_if(F.col("is_fraud")), n).alias("fraud_rate_pct")
    )
    return agg.orderBy(F.col("count").desc(), F.col("merchant_category").asc())


def stats_by_version(first: DataFrame) -> DataFrame:
    """Volume, flag rate, mean probability and first/last time per model version (null is one group)."""
    n = F.count(F.lit(1))
    return first.groupBy("model_version").agg(
        n.alias("count"),
        exact_percent(F.count_if(F.col("is_fraud")), n).alias("fraud_rate_pct"),
        _decimal_mean_pct("fraud_probability", n).alias("avg_fraud_prob_pct"),
        F.min("predicted_at").alias("first_seen"),
        F.max("predicted_at").alias("last_seen"),
    )


def fallback_rate_daily(first: DataFrame) -> DataFrame:
    """Share of requests that used default features, per UTC day and category."""
    agg = first.groupBy(utc_date("predicted_at").alias("day"), "merchant_category").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("feature_status") == F.lit(FALLBACK)).alias("fallbacks"),
    )
    return agg.withColumn("fallback_share", F.col("fallbacks") / F.col("requests"))


def newest(df: DataFrame, n: int, ts: str, key: str) -> DataFrame:
    """The ``n`` newest rows by (ts, key) descending, newest first."""
    return df.orderBy(F.col(ts).desc(), F.col(key).desc()).limit(n)


def newest_first_predictions(log: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest rows of ``first_predictions(log)``, newest first, as a local table.

    The newest stored rows name the candidates, and only copies of their requests are
    looked up and compared, so the log is never shuffled. A stored row that is not its request's
    first takes a place without being a result; the search then goes on from the last row seen, in the
    order of time and request, in larger steps up to ``SEARCH_ROWS``, so that many repeats cost few
    passes and rows of one time cost no more than others.
    """
    spark, found, last, stored = log.sparkSession, [], None, 2 * n
    place = F.struct("predicted_at", "request_id")
    while len(found) < n:
        older = log if last is None else log.filter(place < F.struct(F.lit(last[0]), F.lit(last[1])))
        top = newest(older, stored, "predicted_at", "request_id").select("predicted_at", "request_id").collect()
        if top:
            ids = spark.createDataFrame([(i,) for i in {r.request_id for r in top}], "id STRING")
            first = first_predictions(log.join(F.broadcast(ids), F.col("request_id") == F.col("id"), "left_semi"))
            # A request whose first row is older still comes up again at its place.
            seen = first.filter(place >= F.struct(F.lit(top[-1].predicted_at), F.lit(top[-1].request_id)))
            if last is not None:
                seen = seen.filter(place < F.struct(F.lit(last[0]), F.lit(last[1])))
            found += newest(seen, n - len(found), "predicted_at", "request_id").collect()
            last = top[-1].predicted_at, top[-1].request_id
        if len(top) < stored:
            break
        stored = max(2 * n, min(8 * stored, SEARCH_ROWS))
    return spark.createDataFrame(found, log.schema)


def head_rows(df: DataFrame, n: int, ts: str, key: str) -> DataFrame:
    """The first ``n`` rows in (ts, key) order: a preview or a model input example."""
    return df.orderBy(F.col(ts).asc(), F.col(key).asc()).limit(n)


def recent_by_verdict(first: DataFrame, n: int = 50, verdict: str = "all") -> DataFrame:
    """Take the newest ``n`` rows, then keep all, fraud-only or legitimate-only ones."""
    top = newest(first, n, "predicted_at", "request_id")
    if verdict == "fraud":
        top = top.filter(F.col("is_fraud"))
    elif verdict == "legit":
        top = top.filter(~F.col("is_fraud"))
    elif verdict != "all":
        raise ValueError(f"unknown verdict filter {verdict!r}")
    return top.select(
        "request_id", "predicted_at", "merchant_category", "amount", "hour", "day_of_week", "is_fraud",
        "fraud_probability", "feature_status", "model_version",
    ).orderBy(F.col("predicted_at").desc(), F.col("request_id").desc())


def risk_band(first: DataFrame, prob: str = "fraud_probability") -> DataFrame:
    """Probability as a percentage to 1 decimal, in bands low (< 30), medium (< 60) and high."""
    pct = F.col(prob) * F.lit(100)
    band = F.when(pct < 30, F.lit("low")).when(pct < 60, F.lit("medium")).otherwise(F.lit("high"))
    return first.select("request_id", F.round(pct, 1).cast("double").alias("probability_pct"), band.alias("band"))


def column_stats_map(col: str = "column_stats") -> Column:
    """The stored per-column statistics as a map from column name to its two numbers."""
    entries = F.transform(
        F.col(col),
        lambda x: F.struct(
            x["column"].alias("key"),
            F.struct(x["ks_statistic"].alias("ks_statistic"), x["p_value"].alias("p_value")).alias("value"),
        ),
    )
    return F.map_from_entries(entries)


def drift_history(checks: DataFrame, limit: int = 50) -> DataFrame:
    """The newest stored checks, newest first, with ISO time text and decimals as doubles."""
    top = newest(checks, limit, "created_at", "check_id")
    return top.select(
        "check_id",
        iso_utc_text("created_at").alias("timestamp"),
        "window_size",
        "current_samples",
        F.col("drift_share").cast("double").alias("drift_share"),
        "n_features",
        "n_drifted",
        "alert",
        F.col("threshold").cast("double").alias("threshold"),
        "drifted_columns",
        column_stats_map().alias("column_stats"),
        F.col("created_at").alias("_created_at"),
    ).orderBy(F.col("_created_at").desc(), F.col("check_id").desc()).drop("_created_at")


def drift_summary(checks: DataFrame, window: int = 500) -> DataFrame:
    """Counts, stored alerts, mean and max share, first and last time over the newest ``window`` rows."""
    top = newest(checks, window, "created_at", "check_id")
    agg = top.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("alert")).alias("total_alerts"),
        F.avg(F.col("drift_share").cast("double")).alias("avg_drift_share"),
        F.max(F.col("drift_share").cast("double")).alias("max_drift_share"),
        F.min("created_at").alias("first_check"),
        F.max("created_at").alias("last_check"),
    )
    return agg


def drift_alerts(checks: DataFrame, threshold: float = DRIFT_ALERT_THRESHOLD, window: int = 200) -> DataFrame:
    """Checks among the newest ``window`` whose share exceeds ``threshold``, newest first.

    The stored alert flag is ignored: the share is compared again, so a change
    of threshold applies to history too.
    """
    top = newest(checks, window, "created_at", "check_id")
    share = F.col("drift_share")
    pct_text = F.round(share * F.lit(100), 1).cast("decimal(10,1)").cast("string")
    alerts = top.filter(share > F.lit(threshold)).select(
        "check_id",
        "created_at",
        F.when(share > F.lit(DRIFT_HIGH_SHARE), F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("severity"),
        share.cast("double").alias("drift_share"),
        F.format_string("Drift detected: %s%% of features drifted", pct_text).alias("message"),
        "drifted_columns",
    )
    return alerts.orderBy(F.col("created_at").desc(), F.col("check_id").desc())


def alert_tail(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` entries of the newest-first alert list, that is the ``n`` oldest alerts."""
    oldest = alerts.orderBy(F.col("created_at").asc(), F.col("check_id").asc()).limit(n)
    return oldest.orderBy(F.col("created_at").desc(), F.col("check_id").desc())


def drift_trend(checks: DataFrame, limit: int = 50, lines: Sequence[int] = (10, 30)) -> DataFrame:
    """Drift percentage of the newest checks, oldest first, against the 10% and 30% lines."""
    top = newest(checks, limit, "created_at", "check_id")
    pct = (F.col("drift_share") * F.lit(100)).cast("double")
    return top.select(
        "check_id", "created_at", pct.alias("drift_pct"), *[(pct > F.lit(x)).alias(f"above_{x}") for x in lines]
    ).orderBy(F.col("created_at").asc(), F.col("check_id").asc())
