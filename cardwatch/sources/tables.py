"""Declared schemas of the project's tables and their readers.

Every table is read with its schema stated up front, so a reader never infers
types and a missing or retyped column fails at the scan instead of deep inside
a job. Timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import use_utc

SCHEMAS: dict[str, str] = {
    # labelled card transactions; copies of one transaction share txn_id
    "transactions": (
        "txn_id BIGINT, account_id BIGINT, event_timestamp TIMESTAMP, amount DOUBLE, "
        "hour INT, day_of_week INT, merchant_category STRING, is_fraud INT, "
        "ingested_at TIMESTAMP"
    ),
    # raw scoring requests with their JSON bodies; retries repeat request_id
    "scoring_requests": (
        "request_id STRING, received_at TIMESTAMP, account_id BIGINT, body STRING"
    ),
    # scored requests as appended by the scorer
    "prediction_log": (
        "request_id STRING, predicted_at TIMESTAMP, amount DECIMAL(12,4), hour SMALLINT, "
        "day_of_week SMALLINT, merchant_category STRING, feature_avg_amount DECIMAL(12,4), "
        "feature_tx_count INT, feature_fraud_rate DECIMAL(8,6), feature_status STRING, "
        "is_fraud BOOLEAN, fraud_probability DECIMAL(8,6), model_version STRING, "
        "model_source STRING"
    ),
    # one row per stored drift check
    "drift_checks": (
        "check_id STRING, created_at TIMESTAMP, window_size INT, current_samples INT, "
        "drift_share DECIMAL(8,6), n_features INT, n_drifted INT, alert BOOLEAN, "
        "threshold DECIMAL(8,6), drifted_columns ARRAY<STRING>, "
        "column_stats ARRAY<STRUCT<column: STRING, ks_statistic: DOUBLE, p_value: DOUBLE>>"
    ),
    # per-account feature snapshots
    "account_features": (
        "account_id BIGINT, event_timestamp TIMESTAMP, avg_amount FLOAT, "
        "transaction_count BIGINT, fraud_rate FLOAT, created_at TIMESTAMP"
    ),
    # per-category feature snapshots
    "merchant_features": (
        "merchant_category STRING, event_timestamp TIMESTAMP, avg_amount FLOAT, "
        "transaction_count BIGINT, fraud_rate FLOAT, created_at TIMESTAMP"
    ),
    # training runs and the versions registered from them
    "model_runs": (
        "run_id STRING, run_name STRING, created_at TIMESTAMP, model_version STRING, "
        "params ARRAY<STRUCT<key: STRING, value: STRING>>, "
        "metrics ARRAY<STRUCT<key: STRING, value: DOUBLE>>, aliases ARRAY<STRING>"
    ),
    # the saved forest and category vocabulary of each registered version
    "model_artifacts": (
        "run_id STRING, model_version STRING, categories ARRAY<STRING>, nodes ARRAY<STRUCT<tree: INT, node: INT, "
        "input: STRING, split: DOUBLE, left: INT, right: INT, fraud_share: DOUBLE>>"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` as a Parquet file in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read files under ``path`` as a stream of table ``name``; each new file is new input.

    ``file_glob`` narrows which files count (for a folder that holds several
    tables as single files, pass ``"<name>.parquet"``).
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, name: str = "transactions") -> DataFrame:
    """Read headed CSV files (such as a written train or test split) with table ``name``'s schema."""
    use_utc(spark)
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        # An empty field is null and a quoted "" is empty text: no text stands for null.
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )
