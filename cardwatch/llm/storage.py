"""Intermediate tables in the shared folder, so that a lost executor costs no earlier step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.session import new_run_dir


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh folder of the cluster's shared folder and read it back.

    The shuffle files of the write are dropped as soon as it ends, so a job of many
    steps needs the disk of its largest step only.
    """
    spark = table.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(table.schema).parquet(path)
