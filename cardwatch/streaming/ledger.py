"""Per-batch ledgers: exactly-once effects for ``foreachBatch`` sinks on plain Parquet.

A micro-batch writes its rows into its own ``batch_id`` partition with a
dynamic partition overwrite. A batch replayed after a failure rewrites the
same partition with the same rows, so its effect counts once; readers see
all batches, or only earlier ones when a batch must not see itself.

Many small batches make a ledger slow to read. ``compact`` merges the finished
ones into one base table, which readers then open in their place, together with
the batches after it. The merged batches stay on disk for readers that began
before; once those are done, an operator may delete the ``batch_id`` folders up to the
compacted one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.sinks import ensure_table, read_or_empty

COMPACTIONS_SCHEMA = "through BIGINT, path STRING, written_at TIMESTAMP"


class BatchLedger:
    """A Parquet table of rows keyed by the micro-batch that produced them."""

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        ensure_table(spark, self.root, self._full_schema(), [*self.partition_by, "batch_id"])

    def _full_schema(self) -> str:
        extra = "".join(f", {c} DATE" if c.endswith("date") else f", {c} STRING" for c in self.partition_by)
        return f"{self.schema}{extra}, batch_id BIGINT"

    def _typed(self, rows: DataFrame) -> DataFrame:
        declared = self.spark.createDataFrame([], self.schema).schema
        return rows.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields],
            *[F.col(c) for c in self.partition_by],
            "batch_id",
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        self.write_batches(rows.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def write_batches(self, rows: DataFrame) -> None:
        """Write the rows of several batches at once, each into the batch that its ``batch_id`` names."""
        (
            self._typed(rows).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "batch_id")
            .parquet(self.root)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the batches before one: the newest base that fits, and the batches after it."""
        base = self._base(before)
        rows = read_or_empty(self.spark, self.root, self._full_schema())
        if before is not None:
            rows = rows.filter(F.col("batch_id") < F.lit(before))
        if base is None:
            return rows
        merged = self.spark.read.schema(self._full_schema()).parquet(base.path)
        return merged.unionByName(rows.filter(F.col("batch_id") > F.lit(base.through)))

    def _base(self, before: int | None = None) -> Row | None:
        found = read_or_empty(self.spark, f"{self.root}/_compactions", COMPACTIONS_SCHEMA)
        if before is not None:
            found = found.filter(F.col("through") < F.lit(before))
        return found.orderBy(F.col("through").desc(), F.col("written_at").desc()).first()

    def compact(self, merge: Callable[[DataFrame], DataFrame], through: int) -> None:
        """Merge the batches up to ``through`` into a new base table; ``merge`` returns the rows to keep.

        Those batches must be finished: of a running stream, all but the newest. Later batches may
        arrive meanwhile. Readers change over when the last, single-row write is done, so
        a compaction that fails has no effect.
        """
        newest = self._base()
        if newest is not None and newest.through >= through:
            return
        path = f"{self.root}/_compacted/{uuid.uuid4().hex}"
        kept = self._typed(merge(self.read(before=through + 1)))
        if self.partition_by:
            # Few files per partition, and several tasks for a large one.
            kept.hint("rebalance", *self.partition_by).write.partitionBy(*self.partition_by).parquet(path)
        else:
            kept.write.parquet(path)
        done = self.spark.createDataFrame([(through, path, datetime.now(timezone.utc))], COMPACTIONS_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/_compactions")


def latest_by_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest batch (running aggregates carry their full value)."""
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.col("batch_id")).alias("_row")
    return rows.groupBy(*keys).agg(picked).select(*keys, "_row.*")
