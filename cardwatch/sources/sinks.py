"""Sinks: headed CSV, Parquet tables and versioned snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV timestamps keep their microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV (no index column); text is written byte for byte, spaces included."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ensure_table(spark, path: str, schema: str, partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table at ``path`` unless one exists (a table this code owns and appends to)."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_empty(spark, path: str, schema: str) -> DataFrame:
    """Read a Parquet table at ``path``; a table that does not exist yet reads as empty."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append_new_keys(
    spark,
    batch: DataFrame,
    path: str,
    key: str,
    schema: str,
    partition_by: list[str] | None = None,
) -> int:
    """Append the rows of ``batch`` whose ``key`` is not yet in the table at ``path``.

    ``batch`` must hold one row per key already. The existing keys are read
    with only the key column (an anti join), so appending the same batch twice
    equals appending it once. Returns the number of rows appended. Safe for
    one writer at a time.
    """
    ensure_table(spark, path, schema, partition_by)
    existing = spark.read.schema(schema).parquet(path).select(key)
    new_rows = batch.join(existing, key, "left_anti")
    new_rows = new_rows.persist()
    try:
        n = new_rows.count()
        if n:
            writer = new_rows.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return n
    finally:
        new_rows.unpersist()


SNAPSHOT_MANIFEST_SCHEMA = "version INT, path STRING, written_at TIMESTAMP"


def latest_snapshot_version(spark, root: str) -> tuple[int, str] | None:
    """The newest published (version, path) under ``root``, or None before the first one."""
    manifest = read_or_empty(spark, f"{root}/_versions", SNAPSHOT_MANIFEST_SCHEMA)
    row = manifest.orderBy(manifest.version.desc()).limit(1).collect()
    return (row[0].version, row[0].path) if row else None


def publish_snapshot(spark, df: DataFrame, root: str) -> tuple[int, str]:
    """Write ``df`` as the next version under ``root``, never over an existing one, and record it.

    Readers of earlier versions are unaffected; the manifest row is written
    last, so a failed write leaves no visible version.
    """
    from datetime import datetime, timezone

    ensure_table(spark, f"{root}/_versions", SNAPSHOT_MANIFEST_SCHEMA)
    latest = latest_snapshot_version(spark, root)
    version = (latest[0] if latest else 0) + 1
    path = f"{root}/v{version:06d}"
    df.write.mode("errorifexists").parquet(path)
    row = spark.createDataFrame([(version, path, datetime.now(timezone.utc))], SNAPSHOT_MANIFEST_SCHEMA)
    row.write.mode("append").parquet(f"{root}/_versions")
    return version, path
