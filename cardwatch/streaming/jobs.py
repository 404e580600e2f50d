"""Streaming jobs.

Each job has a ``start_*`` function that wires a streaming DataFrame to its
sink and returns the running query, and a ``(spark, folder)`` job that runs
the stream over the files in a folder to completion (``availableNow``) and
returns the resulting table. State and progress live in the checkpoint
folder, so a stopped query restarts where it left off; sinks are per-batch
ledgers (see ``ledger``), so a replayed batch is not counted twice.

Repeats of a key may arrive out of order (a retry can carry an earlier time
than a copy already seen), so the log-like sinks keep every first-seen or
earlier-than-seen row and readers take the earliest row per key; the result
is the same for any split into micro-batches. Keyed state tells which rows those
are (see ``state``), so batches do not read the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.columns import nan_to_null, utc_date
from cardwatch.operators import monitoring as mon
from cardwatch.operators.features import BROADCAST_ROW_LIMIT
from cardwatch.operators import validation as val
from cardwatch.operators.dedup import earliest_per_key
from cardwatch.plans.common import time_split
from cardwatch.plans.drift import (
    DRIFT_CHECK_RECENT_SQL, DRIFT_COLUMNS, DRIFT_WINDOW, REPORT_COLUMNS, store_drift_check, window_check,
)
from cardwatch.plans.features import merchant_features
from cardwatch.plans.models import CHAMPION, load_version
from cardwatch.plans.monitoring import DRIFT_LOG_TABLE_SCHEMA, LOG_COLUMNS
from cardwatch.plans.quality import request_checks_cte
from cardwatch.plans.scoring import SCORED_COLUMNS, log_rows, score_valid_requests, serving_snapshot
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import read_or_empty
from cardwatch.sources.tables import SCHEMAS, read_table, stream_table
from cardwatch.streaming.ledger import BatchLedger, latest_by_batch
from cardwatch.streaming.state import new_earliest_rows, state_on_disk, stored_copies

BatchHandler = Callable[[DataFrame, int], None]


def _run(stream: DataFrame, handler: BatchHandler, checkpoint: str, name: str, output_mode: str = "append",
         trigger: dict | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    with state_on_disk(stream.sparkSession):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def _source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table's files as a stream, stored as one file or, as Spark writes tables, as a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_table(spark, f"{folder}/{table}.parquet", table)
    return stream_table(spark, folder, table, file_glob=f"{table}.parquet")


# -- prediction log ---------------------------------------------------------------------------

def prediction_log_ledger(spark: SparkSession, root: str) -> BatchLedger:
    """The date-partitioned per-batch ledger that holds a streamed prediction log."""
    return BatchLedger(spark, root, SCHEMAS["prediction_log"], partition_by=["predicted_date"])


def _log_batch(ledger: BatchLedger, batch: DataFrame, batch_id: int) -> None:
    ledger.write(batch_id, batch.select(*LOG_COLUMNS, utc_date("predicted_at").alias("predicted_date")))


def start_prediction_log(stream: DataFrame, log_root: str, checkpoint: str, trigger: dict | None = None,
                         repeats_within: str | None = None) -> StreamingQuery:
    """Keep a date-partitioned prediction log from a stream of scored rows, one row per request however late.

    By default state remembers every request. With ``repeats_within`` (such as ``"2 days"``) it forgets a
    request once the newest ``predicted_at`` is that much later, so its size is bounded. The price:
    a row that arrives later than that is lost, and of a request's copies the first to arrive is
    kept, though another may be earlier.
    """
    ledger = prediction_log_ledger(stream.sparkSession, log_root)
    if repeats_within:
        new = stream.withWatermark("predicted_at", repeats_within).dropDuplicatesWithinWatermark(["request_id"])
    else:
        new = new_earliest_rows(stream, "request_id", "predicted_at")
    return _run(new, lambda rows, batch_id: _log_batch(ledger, rows, batch_id), checkpoint, "prediction_log",
                "append" if repeats_within else "update", trigger)


def read_stream_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The log as readers see it: the earliest row per request id."""
    return mon.first_predictions(prediction_log_ledger(spark, log_root).read().select(*LOG_COLUMNS))


def compact_prediction_log(spark: SparkSession, log_root: str, through: int) -> None:
    """Merge the log's batches up to ``through`` into one table without the repeats; its readers see the same rows."""
    prediction_log_ledger(spark, log_root).compact(mon.first_predictions, through)


def prediction_log_compact(spark: SparkSession, folder: str, log_root: str | None = None) -> DataFrame:
    """Store the predictions as a log with one batch a day, then compact it; returns each day's rows before and after."""
    log_root = log_root or new_run_dir(spark, "prediction_log_compact") + "/log"
    ledger = prediction_log_ledger(spark, log_root)
    dated = read_table(spark, folder, "prediction_log").select(*LOG_COLUMNS, utc_date("predicted_at").alias("predicted_date"))
    ledger.write_batches(dated.withColumn("batch_id", F.unix_date("predicted_date").cast("long")))
    days = ledger.read().groupBy(F.col("predicted_date").alias("day"))
    before = days.agg(F.count(F.lit(1)).alias("rows_before"), F.max("batch_id").alias("batch_id")).persist(StorageLevel.MEMORY_AND_DISK)
    last = before.agg(F.max("batch_id")).first()[0]
    if last is not None:
        compact_prediction_log(spark, log_root, last)
    after = ledger.read().groupBy(F.col("predicted_date").alias("day")).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "day", "left").select("day", "rows_before", F.coalesce("rows_after", F.lit(0).cast("long")).alias("rows_after"))


PREDICTION_LOG_COMPACT_SQL = """
WITH kept AS (SELECT request_id, min(predicted_at) AS predicted_at FROM prediction_log GROUP BY request_id),
a AS (SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM kept GROUP BY 1),
b AS (SELECT CAST(predicted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM prediction_log GROUP BY 1)
SELECT b.day, b.n::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after FROM b LEFT JOIN a USING (day)
"""


def stream_prediction_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the prediction log from a stream of the stored predictions; returns the log."""
    out_dir = out_dir or new_run_dir(spark, "stream_prediction_log")
    q = start_prediction_log(_source(spark, folder, "prediction_log"), f"{out_dir}/log", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_stream_log(spark, f"{out_dir}/log")


# -- dashboard statistics -----------------------------------------------------------------------

STATS_SCHEMA = (
    "merchant_category STRING, count BIGINT, flagged BIGINT, fallbacks BIGINT, sum_probability DECIMAL(28,6), "
    "sum_amount DECIMAL(32,4)"
)


def _signed_stats(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(
        "merchant_category",
        F.lit(sign).cast("long").alias("count"),
        (F.col("is_fraud").cast("long") * sign).alias("flagged"),
        (F.when(F.col("feature_status") == F.lit(mon.FALLBACK), 1).otherwise(0) * sign).cast("long").alias("fallbacks"),
        (F.col("fraud_probability") * sign).cast("decimal(28,6)").alias("sum_probability"),
        (F.col("amount") * sign).cast("decimal(32,4)").alias("sum_amount"),
    )


def stats_handler(log: BatchLedger, deltas: BatchLedger) -> BatchHandler:
    """Micro-batch handler that logs new earliest rows and stores the change they make to the totals."""
    def handle(new: DataFrame, batch_id: int) -> None:
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            change = _signed_stats(new, 1)
            copies = stored_copies(log.read(before=batch_id), new, "request_id", "predicted_at", "predicted_date")
            if copies is not None:
                change = change.unionByName(_signed_stats(mon.first_predictions(copies.select(*LOG_COLUMNS)), -1))
            delta = change.groupBy("merchant_category").agg(
                *[F.sum(c).alias(c) for c in ("count", "flagged", "fallbacks", "sum_probability", "sum_amount")]
            )
            deltas.write(batch_id, delta)
            _log_batch(log, new, batch_id)
        finally:
            new.unpersist()

    return handle


def start_prediction_stats(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-category request counts, flags, fallbacks and sums current as predictions arrive.

    Each batch stores the change it makes (new first rows minus the rows they
    replace); the totals are the sum of all changes.
    """
    spark = stream.sparkSession
    log = prediction_log_ledger(spark, f"{root}/log")
    deltas = BatchLedger(spark, f"{root}/deltas", STATS_SCHEMA)
    new = new_earliest_rows(stream, "request_id", "predicted_at")
    return _run(new, stats_handler(log, deltas), checkpoint, "prediction_stats", "update", trigger)


def read_stream_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-category totals: the sum of all stored changes."""
    deltas = BatchLedger(spark, f"{root}/deltas", STATS_SCHEMA).read()
    totals = deltas.groupBy("merchant_category").agg(
        F.sum("count").alias("count"),
        F.sum("flagged").alias("flagged"),
        F.sum("fallbacks").alias("fallbacks"),
        F.sum("sum_probability").cast("decimal(18,6)").alias("sum_probability"),
        F.sum("sum_amount").cast("decimal(22,4)").alias("sum_amount"),
    )
    return totals.filter(F.col("count") > 0)


def compact_stream_stats(spark: SparkSession, root: str, through: int) -> None:
    """Add up the changes of the batches up to ``through``, and compact the log that they were drawn from."""
    sums = [c.split()[0] for c in STATS_SCHEMA.split(", ")][1:]
    total = lambda rows: rows.groupBy("merchant_category").agg(*[F.sum(c).alias(c) for c in sums], F.max("batch_id").alias("batch_id"))
    BatchLedger(spark, f"{root}/deltas", STATS_SCHEMA).compact(total, through)
    compact_prediction_log(spark, f"{root}/log", through)


def stream_prediction_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Dashboard KPIs per category kept current from a stream of predictions; returns the totals."""
    out_dir = out_dir or new_run_dir(spark, "stream_prediction_stats")
    q = start_prediction_stats(_source(spark, folder, "prediction_log"), f"{out_dir}/state", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_stream_stats(spark, f"{out_dir}/state")


STREAM_PREDICTION_STATS_SQL = """
WITH first_log AS (
  SELECT * FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY predicted_at) = 1
)
SELECT merchant_category, count(*)::BIGINT AS count, (count(*) FILTER (WHERE is_fraud))::BIGINT AS flagged,
  (count(*) FILTER (WHERE feature_status = 'fallback'))::BIGINT AS fallbacks,
  sum(fraud_probability)::DECIMAL(18,6) AS sum_probability, sum(amount)::DECIMAL(22,4) AS sum_amount
FROM first_log GROUP BY merchant_category
"""


STREAM_PREDICTION_LOG_SQL = """
SELECT * FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY predicted_at) = 1
"""


# -- drift check after each batch ------------------------------------------------------------------

def drift_handler(spark: SparkSession, train: DataFrame, root: str, name: str) -> BatchHandler:
    """Micro-batch handler that logs new earliest rows, then checks and stores drift keyed by batch.

    The newest rows after a batch are among those before it and the batch's own. Only when
    an earlier copy of one of them arrives may another stored row move up, and the log is searched.
    """
    log = prediction_log_ledger(spark, f"{root}/log")
    newest = BatchLedger(spark, f"{root}/newest", SCHEMAS["prediction_log"])

    def handle(new: DataFrame, batch_id: int) -> None:
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _log_batch(log, new, batch_id)
            before = newest.read(before=batch_id).filter(F.col("batch_id") == batch_id - 1).select(*LOG_COLUMNS)
            if new.join(F.broadcast(before.select("request_id")), "request_id", "left_semi").isEmpty():
                rows = mon.newest(before.unionByName(new.select(*LOG_COLUMNS)), DRIFT_WINDOW, "predicted_at", "request_id")
            else:
                rows = mon.newest_first_predictions(log.read(before=batch_id + 1).select(*LOG_COLUMNS), DRIFT_WINDOW)
            current = spark.createDataFrame(rows.collect(), rows.schema)
            newest.write(batch_id, current)
        finally:
            new.unpersist()
        report = window_check(train, current)
        rows = report.collect()
        if rows:
            computed = spark.createDataFrame(rows, report.schema)
            store_drift_check(spark, computed.withColumn("check_id", F.lit(f"{name}-batch-{batch_id}")), f"{root}/drift_log")

    return handle


def start_drift_check(stream: DataFrame, train: DataFrame, root: str, checkpoint: str, name: str = "drift_check",
                      trigger: dict | None = None) -> StreamingQuery:
    """Log arriving predictions, then check the newest 100 against ``train`` and store one report per batch."""
    new = new_earliest_rows(stream, "request_id", "predicted_at")
    return _run(new, drift_handler(stream.sparkSession, train, root, name), checkpoint, name, "update", trigger)


def stream_drift_check(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Drift check after each micro-batch of logged predictions; returns the check after the last batch."""
    out_dir = out_dir or new_run_dir(spark, "stream_drift_check")
    train = time_split(spark, folder).train.select(*DRIFT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q = start_drift_check(_source(spark, folder, "prediction_log"), train, f"{out_dir}/state", f"{out_dir}/checkpoint")
        q.awaitTermination()
        checks = read_or_empty(spark, f"{out_dir}/state/drift_log", DRIFT_LOG_TABLE_SCHEMA)
        return mon.newest(checks, 1, "created_at", "check_id").select(*[
            F.col(c).cast("double").alias(c) if c in ("drift_share", "threshold") else F.col(c) for c in REPORT_COLUMNS
        ])
    finally:
        train.unpersist()


# After the last batch, the check equals the on-demand check over the whole log.
STREAM_DRIFT_CHECK_SQL = DRIFT_CHECK_RECENT_SQL


# -- merchant features from transactions ----------------------------------------------------------

MERCHANT_STATE_SCHEMA = (
    "merchant_category STRING, amount_sum DOUBLE, amount_count BIGINT, fraud_sum BIGINT, rows BIGINT, "
    "event_timestamp TIMESTAMP"
)


def start_merchant_features(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-category running sums over distinct transactions; repeated txn_ids are dropped across batches.

    The de-duplication state holds the ids seen so far; the aggregation state
    holds one row per category. Each batch upserts the categories it changed.
    """
    spark = stream.sparkSession
    ledger = BatchLedger(spark, root, MERCHANT_STATE_SCHEMA)
    amount = nan_to_null("amount")
    sums = (
        stream.filter(F.col("merchant_category").isNotNull())
        .dropDuplicates(["txn_id"])
        .groupBy("merchant_category")
        .agg(
            F.sum(amount).alias("amount_sum"),
            F.count(amount).alias("amount_count"),
            F.sum(F.col("is_fraud").cast("long")).alias("fraud_sum"),
            F.count(F.lit(1)).alias("rows"),
            F.max("event_timestamp").alias("event_timestamp"),
        )
    )
    return _run(sums, lambda df, bid: ledger.write(bid, df), checkpoint, "merchant_features", "update", trigger)


def read_merchant_features(spark: SparkSession, root: str) -> DataFrame:
    """The merchant feature table from the newest running sums per category."""
    state = latest_by_batch(BatchLedger(spark, root, MERCHANT_STATE_SCHEMA).read(), ["merchant_category"])
    return state.select(
        "merchant_category",
        (F.col("amount_sum") / F.col("amount_count")).cast("float").alias("avg_amount"),
        F.col("amount_count").alias("transaction_count"),
        (F.col("fraud_sum") / F.col("rows")).cast("float").alias("fraud_rate"),
        "event_timestamp",
    )


def stream_merchant_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-category merchant features kept current as transactions arrive; returns the feature table."""
    out_dir = out_dir or new_run_dir(spark, "stream_merchant_features")
    q = start_merchant_features(_source(spark, folder, "transactions"), f"{out_dir}/features", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_merchant_features(spark, f"{out_dir}/features")


STREAM_MERCHANT_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) * FROM transactions)
SELECT merchant_category, avg(amount) FILTER (WHERE NOT isnan(amount))::FLOAT AS avg_amount,
  count(amount) FILTER (WHERE NOT isnan(amount))::BIGINT AS transaction_count, avg(is_fraud)::FLOAT AS fraud_rate,
  max(event_timestamp) AS event_timestamp
FROM d WHERE merchant_category IS NOT NULL GROUP BY merchant_category
"""


# -- account feature snapshot ---------------------------------------------------------------------

SNAPSHOT_STATE_SCHEMA = (
    "account_id BIGINT, newest STRUCT<event_timestamp: TIMESTAMP, created_at: TIMESTAMP, avg_amount: FLOAT, "
    "transaction_count: BIGINT, fraud_rate: FLOAT>"
)


def start_feature_snapshot(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Newest feature row per account (latest event time, then latest write) as rows arrive.

    A late row with an older event time never replaces a newer one: the state
    keeps the maximum of (event time, write time, values) per account.
    """
    spark = stream.sparkSession
    ledger = BatchLedger(spark, root, SNAPSHOT_STATE_SCHEMA)
    newest = F.max(F.struct("event_timestamp", "created_at", "avg_amount", "transaction_count", "fraud_rate")).alias("newest")
    agg = stream.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(newest)
    return _run(agg, lambda df, bid: ledger.write(bid, df), checkpoint, "feature_snapshot", "update", trigger)


def read_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The account snapshot from the newest state row per account."""
    state = latest_by_batch(BatchLedger(spark, root, SNAPSHOT_STATE_SCHEMA).read(), ["account_id"])
    return state.select(
        "account_id", "newest.event_timestamp", "newest.avg_amount", "newest.transaction_count", "newest.fraud_rate",
        "newest.created_at",
    )


def stream_feature_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The online per-account feature snapshot kept current from a stream of feature rows."""
    out_dir = out_dir or new_run_dir(spark, "stream_feature_snapshot")
    q = start_feature_snapshot(_source(spark, folder, "account_features"), f"{out_dir}/snapshot", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_feature_snapshot(spark, f"{out_dir}/snapshot")


# -- request validation -------------------------------------------------------------------------------

VALIDATED_SCHEMA = "request_id STRING, received_at TIMESTAMP, account_id BIGINT, body STRING, valid BOOLEAN, errors ARRAY<STRING>"


def validation_handler(spark: SparkSession, root: str) -> BatchHandler:
    """Micro-batch handler that writes valid rows to the scoring input and the rest to quarantine."""
    scoring_input = BatchLedger(spark, f"{root}/scoring_input", VALIDATED_SCHEMA)
    quarantined = BatchLedger(spark, f"{root}/quarantine", VALIDATED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = val.parse_and_validate(batch).select(*[c.split()[0] for c in VALIDATED_SCHEMA.split(", ")])
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scoring_input.write(batch_id, checked.filter(F.col("valid")))
            quarantined.write(batch_id, checked.filter(~F.col("valid")))
        finally:
            checked.unpersist()

    return handle


def start_request_validation(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Validate arriving requests; valid rows go to the scoring input, invalid ones with errors to quarantine."""
    return _run(stream, validation_handler(stream.sparkSession, root), checkpoint, "request_validation", trigger=trigger)


STREAM_REQUEST_VALIDATION_SQL = f"""
WITH {request_checks_cte("scoring_requests")}
SELECT request_id, received_at, len(errors) = 0 AS valid, errors FROM e
"""


def read_validated(spark: SparkSession, root: str) -> DataFrame:
    """Every validated request row from both ledgers."""
    valid = BatchLedger(spark, f"{root}/scoring_input", VALIDATED_SCHEMA).read()
    invalid = BatchLedger(spark, f"{root}/quarantine", VALIDATED_SCHEMA).read()
    return valid.unionByName(invalid).select("request_id", "received_at", "valid", "errors")


def stream_request_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate scoring requests as they arrive; returns every row with its verdict and errors."""
    out_dir = out_dir or new_run_dir(spark, "stream_request_validation")
    q = start_request_validation(_source(spark, folder, "scoring_requests"), f"{out_dir}/state", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_validated(spark, f"{out_dir}/state")


# -- scoring ---------------------------------------------------------------------------------------------

RECEIPT_SCHEMA = (
    "request_id STRING, received_at TIMESTAMP, valid BOOLEAN, fraud_probability DOUBLE, is_fraud BOOLEAN, feature_avg_amount DOUBLE, feature_tx_count INT, "
    "feature_fraud_rate DOUBLE, feature_status STRING, model_version STRING, model_source STRING, amount DOUBLE, "
    "hour INT, day_of_week INT, merchant_category STRING"
)


def scoring_handler(spark: SparkSession, root: str, stored, info: dict, snapshot: DataFrame,
                    broadcast_snapshot: bool = True) -> BatchHandler:
    """Micro-batch handler that scores earliest receipts, quarantines invalid ones and logs once.

    The receipts keep when each request came and how it was scored; the input and the
    errors of invalid requests are in the quarantine table only.
    """
    receipts = BatchLedger(spark, f"{root}/receipts", RECEIPT_SCHEMA)
    quarantined = BatchLedger(spark, f"{root}/quarantine", VALIDATED_SCHEMA)
    log = prediction_log_ledger(spark, f"{root}/prediction_log")
    names = [c.split()[0] for c in RECEIPT_SCHEMA.split(", ")]

    def handle(new: DataFrame, batch_id: int) -> None:
        checked = val.parse_and_validate(new).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = score_valid_requests(checked, snapshot, stored, info, broadcast_snapshot)
            quarantined.write(batch_id, checked.filter(~F.col("valid")))
            rows = checked.select("request_id", "received_at", "valid").join(
                scored.drop("received_at", "amount", "hour", "day_of_week", "merchant_category"), "request_id", "left"
            ).join(checked.select("request_id", "amount", "hour", "day_of_week", "merchant_category"), "request_id")
            receipts.write(batch_id, rows.select(*names))
            scored = receipts.read().filter((F.col("batch_id") == batch_id) & F.col("valid"))
            copies = stored_copies(receipts.read(before=batch_id), checked, "request_id", "received_at")
            if copies is not None:  # an earlier receipt of a request that is logged already
                scored = scored.join(copies.filter("valid").select("request_id"), "request_id", "left_anti")
            _log_batch(log, log_rows(scored), batch_id)
        finally:
            checked.unpersist()

    return handle


def start_scoring(stream: DataFrame, root: str, checkpoint: str, stored, info: dict, snapshot: DataFrame,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score arriving requests with a model fixed at query start; quarantine invalid ones; log each request once.

    The feature snapshot is fixed too; its size is checked once to decide
    whether batches join it by broadcast.
    """
    small = snapshot.count() <= BROADCAST_ROW_LIMIT
    handler = scoring_handler(stream.sparkSession, root, stored, info, snapshot, small)
    return _run(new_earliest_rows(stream, "request_id", "received_at"), handler, checkpoint, "scoring", "update", trigger)


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    """One row per request whose earliest receipt was valid, scored from that receipt."""
    receipts = BatchLedger(spark, f"{root}/receipts", RECEIPT_SCHEMA).read().drop("batch_id")
    first = earliest_per_key(receipts, ["request_id"], ["received_at"])
    return first.filter(F.col("valid")).select(*SCORED_COLUMNS)


def stream_scoring(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Score scoring requests as they arrive with the champion resolved once at start; returns the scored rows."""
    out_dir = out_dir or new_run_dir(spark, "stream_scoring")
    stored, info = load_version(spark, folder, CHAMPION)
    snapshot = serving_snapshot(merchant_features(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        q = start_scoring(_source(spark, folder, "scoring_requests"), f"{out_dir}/state", f"{out_dir}/checkpoint",
                          stored, info, snapshot)
        q.awaitTermination()
    finally:
        snapshot.unpersist()
    return read_scored(spark, f"{out_dir}/state")


STREAM_FEATURE_SNAPSHOT_SQL = """
SELECT account_id, event_timestamp, avg_amount, transaction_count, fraud_rate, created_at
FROM account_features
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY event_timestamp DESC, created_at DESC) = 1
"""
