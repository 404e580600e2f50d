"""Feature jobs: merchant features from training data, serving snapshots, lookups and point-in-time joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import features as feat
from cardwatch.operators import validation as val
from cardwatch.operators.dedup import distinct_by
from cardwatch.plans.common import SPLIT_CTE, time_split, transactions
from cardwatch.plans.quality import request_checks_cte
from cardwatch.session import new_run_dir
from cardwatch.sources.feature_views import VIEWS, FeatureView, feature_scan, features_by_view
from cardwatch.sources.sinks import (
    SNAPSHOT_MANIFEST_SCHEMA,
    ensure_table,
    latest_snapshot_version,
    publish_snapshot,
    write_parquet,
)
from cardwatch.sources.tables import read_table

# Time range of the serving snapshot, and the cutoff of the previous incremental run.
MATERIALIZE_START = datetime(2025, 3, 3, tzinfo=timezone.utc)
MATERIALIZE_PREVIOUS_END = datetime(2025, 5, 1, tzinfo=timezone.utc)
MATERIALIZE_END = datetime(2025, 7, 1, tzinfo=timezone.utc)

SNAPSHOT_COLUMNS = ["merchant_category", "event_timestamp", "avg_amount", "transaction_count", "fraud_rate", "created_at"]

# DuckDB: the newest merchant feature row per category (latest event time, then latest write).
NEWEST_MERCHANT_CTE = """
newest_merchant AS (
  SELECT * FROM merchant_features
  QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY event_timestamp DESC, created_at DESC) = 1
)
"""


def merchant_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merchant_features")


def merchant_feature_build(spark: SparkSession, folder: str, split: str = "train", out_path: str | None = None) -> DataFrame:
    """Per-category features from the training split, written as the feature table (Parquet, overwrite).

    Features come from training data only: any other split fails, so test
    labels never leak into the features that training and serving look up.
    """
    if split != "train":
        raise ValueError(f"merchant features are built from the train split only, not {split!r}")
    table = feat.merchant_stats(time_split(spark, folder).train)
    out_path = out_path or new_run_dir(spark, "merchant_features") + "/features"
    write_parquet(table, out_path)
    return spark.read.parquet(out_path)


MERCHANT_FEATURE_BUILD_SQL = f"""
WITH {SPLIT_CTE}
SELECT merchant_category, avg(amount) FILTER (WHERE NOT isnan(amount))::FLOAT AS avg_amount,
  count(amount) FILTER (WHERE NOT isnan(amount))::BIGINT AS transaction_count,
  avg(is_fraud)::FLOAT AS fraud_rate, max(event_timestamp) AS event_timestamp
FROM train WHERE merchant_category IS NOT NULL GROUP BY merchant_category
"""


def merchant_stats_of_distinct(transactions: DataFrame) -> DataFrame:
    """Merchant features over all distinct transactions (copies count once)."""
    return feat.merchant_stats(distinct_by(transactions, ["txn_id"]))


def online_feature_materialize(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The serving snapshot: newest merchant feature row per category in [start, end], published as a new version."""
    snapshot = feat.newest_per_entity(
        merchant_features(spark, folder), ["merchant_category"], start=MATERIALIZE_START, end=MATERIALIZE_END
    ).select(*SNAPSHOT_COLUMNS)
    root = root or new_run_dir(spark, "merchant_snapshot")
    _, path = publish_snapshot(spark, snapshot, root)
    return spark.read.parquet(path)


ONLINE_FEATURE_MATERIALIZE_SQL = """
SELECT merchant_category, event_timestamp, avg_amount, transaction_count, fraud_rate, created_at
FROM merchant_features
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2025-03-03 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY event_timestamp DESC, created_at DESC) = 1
"""


def materialize_incremental(
    spark: SparkSession, features: DataFrame, root: str, end: datetime, previous_end: datetime | None = None
) -> DataFrame:
    """Upsert the newest snapshot under ``root`` with feature rows in (previous_end, end]; publish a new version.

    A first run (no snapshot yet) starts one TTL before ``end``. Categories
    without new rows keep their previous row.
    """
    ensure_table(spark, f"{root}/_versions", SNAPSHOT_MANIFEST_SCHEMA)
    latest = latest_snapshot_version(spark, root)
    if latest is None:
        start, inclusive = end - feat.FEATURE_TTL, True
        previous = None
    else:
        if previous_end is None:
            raise ValueError("an incremental run after the first needs the previous cutoff")
        start, inclusive = previous_end, False
        previous = spark.read.parquet(latest[1]).select(*SNAPSHOT_COLUMNS)
    delta = feat.newest_per_entity(features, ["merchant_category"], start=start, end=end, start_inclusive=inclusive)
    delta = delta.select(*SNAPSHOT_COLUMNS)
    result = delta if previous is None else feat.upsert_snapshot(previous, delta, ["merchant_category"])
    _, path = publish_snapshot(spark, result, root)
    return spark.read.parquet(path)


def online_feature_materialize_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize [start, previous_end] as the previous version, then upsert (previous_end, end] into a new one."""
    features = merchant_features(spark, folder)
    root = root or new_run_dir(spark, "merchant_snapshot")
    first = feat.newest_per_entity(
        features, ["merchant_category"], start=MATERIALIZE_START, end=MATERIALIZE_PREVIOUS_END
    ).select(*SNAPSHOT_COLUMNS)
    publish_snapshot(spark, first, root)
    return materialize_incremental(spark, features, root, MATERIALIZE_END, MATERIALIZE_PREVIOUS_END)


ONLINE_FEATURE_MATERIALIZE_INCREMENTAL_SQL = ONLINE_FEATURE_MATERIALIZE_SQL


def lookup_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Current merchant features for the category of every stored transaction row; misses stay null."""
    snapshot = feat.newest_per_entity(merchant_features(spark, folder), ["merchant_category"])
    snapshot = snapshot.select(F.col("merchant_category").alias("_key"), *feat.FEATURE_COLUMNS)
    keys = transactions(spark, folder).select("txn_id", "merchant_category")
    joined = feat.join_small(keys, snapshot, F.col("merchant_category") == F.col("_key"))
    return joined.select("txn_id", "merchant_category", *feat.FEATURE_COLUMNS)


LOOKUP_BATCH_SQL = f"""
WITH {NEWEST_MERCHANT_CTE}
SELECT t.txn_id, t.merchant_category, n.avg_amount, n.transaction_count, n.fraud_rate
FROM transactions t LEFT JOIN newest_merchant n ON t.merchant_category = n.merchant_category
"""


def lookup_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Serving features for valid requests; when any is missing all three take their defaults."""
    validated = val.parse_and_validate(read_table(spark, folder, "scoring_requests")).filter(F.col("valid"))
    snapshot = feat.newest_per_entity(merchant_features(spark, folder), ["merchant_category"])
    snapshot = snapshot.select(F.col("merchant_category").alias("_key"), *feat.FEATURE_COLUMNS)
    joined = feat.join_small(validated.select("request_id", "received_at", "merchant_category"), snapshot,
                             F.col("merchant_category") == F.col("_key")).drop("_key")
    return feat.with_fallback(joined)


LOOKUP_WITH_FALLBACK_SQL = f"""
WITH {NEWEST_MERCHANT_CTE},
__REQUEST_CHECKS__
SELECT e.request_id, e.received_at, e.merchant_category,
  CASE WHEN n.avg_amount IS NULL OR n.transaction_count IS NULL OR n.fraud_rate IS NULL THEN 100.0
       ELSE n.avg_amount::DOUBLE END AS avg_amount,
  CASE WHEN n.avg_amount IS NULL OR n.transaction_count IS NULL OR n.fraud_rate IS NULL THEN 0
       ELSE n.transaction_count END AS transaction_count,
  CASE WHEN n.avg_amount IS NULL OR n.transaction_count IS NULL OR n.fraud_rate IS NULL THEN 0.05
       ELSE n.fraud_rate::DOUBLE END AS fraud_rate,
  CASE WHEN n.avg_amount IS NULL OR n.transaction_count IS NULL OR n.fraud_rate IS NULL THEN 'fallback'
       ELSE 'live' END AS feature_status
FROM e LEFT JOIN newest_merchant n ON e.merchant_category = n.merchant_category
WHERE len(e.errors) = 0
""".replace("__REQUEST_CHECKS__", request_checks_cte("scoring_requests"))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every training transaction with the merchant features valid at the last training event (7-day TTL)."""
    split = time_split(spark, folder)
    return _training_features(spark, split.train, merchant_features(spark, folder))


def merchant_snapshot_as_of(features: DataFrame, as_of) -> DataFrame:
    """Newest merchant feature row per category within one TTL before ``as_of``, keyed as ``_key``."""
    snapshot = feat.newest_per_entity(features, ["merchant_category"], start=as_of - feat.FEATURE_TTL, end=as_of)
    return snapshot.select(
        F.col("merchant_category").alias("_key"), *feat.FEATURE_COLUMNS, F.col("event_timestamp").alias("feature_timestamp")
    )


def attach_snapshot(rows: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left-join a per-category snapshot (from ``merchant_snapshot_as_of``) onto rows; the row count is kept."""
    joined = feat.join_small(rows, snapshot, F.col("merchant_category") == F.col("_key")).drop("_key")
    return joined.select(*rows.columns, *feat.FEATURE_COLUMNS, "feature_timestamp")


def _training_features(spark: SparkSession, train: DataFrame, features: DataFrame) -> DataFrame:
    as_of = train.agg(F.max("event_timestamp")).first()[0]
    return attach_snapshot(train, merchant_snapshot_as_of(features, as_of))


TRAINING_FEATURES_SQL = f"""
WITH {SPLIT_CTE},
as_of AS (SELECT max(event_timestamp) AS t FROM train),
snap AS (
  SELECT m.* FROM merchant_features m, as_of
  WHERE m.event_timestamp BETWEEN as_of.t - INTERVAL 7 DAY AND as_of.t
  QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY event_timestamp DESC, created_at DESC) = 1
)
SELECT t.*, s.avg_amount, s.transaction_count, s.fraud_rate, s.event_timestamp AS feature_timestamp
FROM train t LEFT JOIN snap s ON t.merchant_category = s.merchant_category
"""


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transaction with its account's newest feature snapshot valid at the transaction's own time."""
    stored_rows = transactions(spark, folder)
    txns = distinct_by(stored_rows, ["txn_id"]).select("txn_id", "account_id", "event_timestamp")
    af = read_table(spark, folder, "account_features")
    return feat.asof_join(txns, af, ["account_id"], "event_timestamp", drawn_from=stored_rows)


POINT_IN_TIME_JOIN_SQL = """
WITH t AS (SELECT DISTINCT txn_id, account_id, event_timestamp FROM transactions),
f AS (
  SELECT * FROM account_features
  QUALIFY row_number() OVER (PARTITION BY account_id, event_timestamp ORDER BY created_at DESC) = 1
),
j AS (
  SELECT t.txn_id, t.account_id, t.event_timestamp, f.event_timestamp AS ft, f.avg_amount, f.transaction_count,
         f.fraud_rate
  FROM t ASOF LEFT JOIN f ON t.account_id = f.account_id AND t.event_timestamp >= f.event_timestamp
)
SELECT txn_id, account_id, event_timestamp,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN ft END AS feature_timestamp,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN avg_amount END AS avg_amount,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN transaction_count END AS transaction_count,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN fraud_rate END AS fraud_rate
FROM j
"""


def merchant_point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct transaction with the merchant features valid at its own time, so no row sees later data."""
    txns = distinct_by(transactions(spark, folder), ["txn_id"]).select("txn_id", "merchant_category", "event_timestamp")
    return feat.asof_join(txns, merchant_features(spark, folder), ["merchant_category"], "event_timestamp").select(
        "txn_id", "merchant_category", "event_timestamp", "feature_timestamp", *feat.FEATURE_COLUMNS
    )


MERCHANT_POINT_IN_TIME_JOIN_SQL = """
WITH t AS (SELECT DISTINCT txn_id, merchant_category, event_timestamp FROM transactions),
f AS (
  SELECT * FROM merchant_features
  QUALIFY row_number() OVER (PARTITION BY merchant_category, event_timestamp ORDER BY created_at DESC) = 1
),
j AS (
  SELECT t.txn_id, t.merchant_category, t.event_timestamp, f.event_timestamp AS ft, f.avg_amount,
         f.transaction_count, f.fraud_rate
  FROM t ASOF LEFT JOIN f ON t.merchant_category = f.merchant_category AND t.event_timestamp >= f.event_timestamp
)
SELECT txn_id, merchant_category, event_timestamp,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN ft END AS feature_timestamp,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN avg_amount END AS avg_amount,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN transaction_count END AS transaction_count,
  CASE WHEN ft >= event_timestamp - INTERVAL 7 DAY THEN fraud_rate END AS fraud_rate
FROM j
"""


def account_feature_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Age of the calling account's newest feature snapshot at each request, and whether it is past the TTL."""
    reqs = read_table(spark, folder, "scoring_requests").select("request_id", "received_at", "account_id")
    af = read_table(spark, folder, "account_features").select("account_id", "event_timestamp", "created_at")
    joined = feat.asof_join(reqs, af, ["account_id"], "received_at", values=[], ttl=None)
    age_micros = F.unix_micros("received_at") - F.unix_micros("feature_timestamp")
    ttl_micros = int(feat.FEATURE_TTL.total_seconds()) * 1_000_000
    return joined.select(
        "request_id",
        "received_at",
        "account_id",
        "feature_timestamp",
        F.floor(age_micros / F.lit(1_000_000)).cast("long").alias("age_seconds"),
        F.when(F.col("feature_timestamp").isNull(), F.lit("missing"))
        .when(age_micros > F.lit(ttl_micros), F.lit("expired"))
        .otherwise(F.lit("fresh"))
        .alias("status"),
    )


ACCOUNT_FEATURE_FRESHNESS_SQL = """
WITH f AS (SELECT DISTINCT account_id, event_timestamp FROM account_features),
j AS (
  SELECT r.request_id, r.received_at, r.account_id, f.event_timestamp AS feature_timestamp
  FROM scoring_requests r ASOF LEFT JOIN f ON r.account_id = f.account_id AND r.received_at >= f.event_timestamp
)
SELECT request_id, received_at, account_id, feature_timestamp,
  floor((epoch_us(received_at) - epoch_us(feature_timestamp)) / 1000000)::BIGINT AS age_seconds,
  CASE WHEN feature_timestamp IS NULL THEN 'missing'
       WHEN epoch_us(received_at) - epoch_us(feature_timestamp) > 604800000000 THEN 'expired' ELSE 'fresh' END AS status
FROM j
"""


def merchant_feature_backfill(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The history of merchant features from past transactions, one snapshot per category and day with news.

    Written as a feature table: its snapshots hold nothing that was unknown at their time, so the
    point-in-time joins can train on them.
    """
    history = feat.merchant_history(distinct_by(transactions(spark, folder), ["txn_id"]))
    out_path = out_path or new_run_dir(spark, "merchant_history") + "/features"
    write_parquet(history.withColumn("created_at", F.col("event_timestamp")), out_path)
    return spark.read.parquet(out_path).drop("created_at")


MERCHANT_FEATURE_BACKFILL_SQL = """
WITH t AS (
  SELECT DISTINCT ON (txn_id) merchant_category, CAST(greatest(event_timestamp, ingested_at) AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN NOT isnan(amount) THEN amount END AS amount, is_fraud
  FROM transactions WHERE merchant_category IS NOT NULL
),
d AS (SELECT DISTINCT merchant_category, day FROM t)
SELECT d.merchant_category, d.day, (d.day + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS event_timestamp, avg(t.amount)::FLOAT AS avg_amount,
  count(t.amount)::BIGINT AS transaction_count, avg(t.is_fraud)::FLOAT AS fraud_rate
FROM d JOIN t ON t.merchant_category = d.merchant_category AND t.day <= d.day GROUP BY d.merchant_category, d.day
"""

TRAINING_SET_FEATURES = ["merchant_stats:avg_amount", "merchant_stats:fraud_rate", "account_stats:avg_amount", "account_stats:transaction_count"]


def feature_retrieval(spark: SparkSession, folder: str, features: Sequence[str] = TRAINING_SET_FEATURES,
                      views: Sequence[FeatureView] = VIEWS) -> DataFrame:
    """A training set of requested ``view:feature`` names, each valid at the transaction's own time.

    One point-in-time join per view. Its row is chosen by time alone, ties by all features of the
    view, so a feature's values do not depend on which others are asked for.
    """
    wanted = features_by_view(features, views)
    keys = dict.fromkeys(k for view in wanted for k in view.keys)
    stored_rows = transactions(spark, folder)
    rows = distinct_by(stored_rows, ["txn_id"]).select("txn_id", "event_timestamp", "is_fraud", *keys)
    for view, names in wanted.items():
        stored = feature_scan(spark, folder, view).withColumn("_order", F.struct(view.written, *view.features))
        joined = feat.asof_join(rows, stored, view.keys, "event_timestamp", view.ts, names, view.ttl, ("_order",), found_ts="_found",
                                drawn_from=stored_rows)
        rows = joined.select(*rows.columns, *[F.col(name).alias(f"{view.name}__{name}") for name in names])
    return rows.select("txn_id", "event_timestamp", "is_fraud", *dict.fromkeys(name.replace(":", "__") for name in features))


FEATURE_RETRIEVAL_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
m AS (SELECT * FROM merchant_features QUALIFY row_number() OVER (PARTITION BY merchant_category, event_timestamp ORDER BY created_at DESC) = 1),
a AS (SELECT * FROM account_features QUALIFY row_number() OVER (PARTITION BY account_id, event_timestamp ORDER BY created_at DESC) = 1),
jm AS (
  SELECT t.*, CASE WHEN m.event_timestamp >= t.event_timestamp - INTERVAL 7 DAY THEN {'a': m.avg_amount, 'f': m.fraud_rate} END AS ms
  FROM t ASOF LEFT JOIN m ON t.merchant_category = m.merchant_category AND t.event_timestamp >= m.event_timestamp
)
SELECT t.txn_id, t.event_timestamp, t.is_fraud, ms.a, ms.f,
  CASE WHEN a.event_timestamp >= t.event_timestamp - INTERVAL 7 DAY THEN a.avg_amount END,
  CASE WHEN a.event_timestamp >= t.event_timestamp - INTERVAL 7 DAY THEN a.transaction_count END
FROM jm t ASOF LEFT JOIN a ON t.account_id = a.account_id AND t.event_timestamp >= a.event_timestamp
"""


def account_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how much each transaction's account spent just before it, as known at that moment."""
    rows = distinct_by(transactions(spark, folder), ["txn_id"]).select("txn_id", "account_id", "event_timestamp", "ingested_at", "amount")
    return feat.recent_activity(rows, "account_id", "txn_id").select(
        "txn_id", "account_id", "event_timestamp", "tx_1h", "tx_24h", "tx_7d", "amount_24h", "amount_7d")


ACCOUNT_VELOCITY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, account_id, event_timestamp AS at, ingested_at, CASE WHEN NOT isnan(amount) THEN amount END AS amount FROM transactions),
w AS (
  SELECT a.txn_id, b.amount, b.at >= a.at - INTERVAL 1 HOUR AS h, b.at >= a.at - INTERVAL 24 HOUR AS d
  FROM t a JOIN t b ON a.account_id = b.account_id AND a.txn_id <> b.txn_id AND b.at <= a.at AND b.at >= a.at - INTERVAL 7 DAY AND b.ingested_at <= a.at
),
s AS (
  SELECT txn_id, count(*) FILTER (WHERE h) AS h, count(*) FILTER (WHERE d) AS d, count(*) AS w, sum(amount) FILTER (WHERE d) AS ad, sum(amount) AS aw
  FROM w GROUP BY txn_id
)
SELECT t.txn_id, t.account_id, t.at, coalesce(h, 0)::BIGINT, coalesce(d, 0)::BIGINT, coalesce(w, 0)::BIGINT, coalesce(ad, 0.0), coalesce(aw, 0.0)
FROM t LEFT JOIN s USING (txn_id)
"""
