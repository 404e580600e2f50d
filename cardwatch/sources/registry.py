"""The run table that training, ranking and champion lookup share.

Training runs and alias moves are only ever appended. A reader gets the stored
``model_runs`` table and the appended runs together, under the aliases that the
latest moves leave, so an earlier run is never rewritten.

The folder named by the session setting ``spark.cardwatch.registry`` keeps the appended
rows. A session without that setting gets a folder of its own with its first
training run or promotion, and later jobs of the session follow it.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import read_or_empty
from cardwatch.sources.tables import SCHEMAS, read_table

SETTING = "spark.cardwatch.registry"
MOVES_SCHEMA = "alias STRING, run_id STRING, move BIGINT, moved_at TIMESTAMP"


def folder_tag(folder: str) -> str:
    """A short name for a folder of tables, which keeps what belongs to different folders apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


class Registry:
    """Runs and aliases of the models trained from the tables in ``folder``. Safe for one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, root: str | None = None):
        self.spark, self.folder, self._root = spark, folder, root

    def _path(self, table: str, create: bool = False) -> str | None:
        root = self._root or self.spark.conf.get(SETTING, None)
        if root is None and create:
            root = new_run_dir(self.spark, "registry")
            self.spark.conf.set(SETTING, root)
        return f"{root.rstrip('/')}/{folder_tag(self.folder)}/{table}" if root else None

    def _read(self, table: str, schema: str) -> DataFrame:
        path = self._path(table)
        return read_or_empty(self.spark, path, schema) if path else self.spark.createDataFrame([], schema)

    def _append(self, table: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(self._path(table, create=True))

    def runs(self) -> DataFrame:
        """All runs in the layout of ``model_runs``, under their present aliases."""
        stored = read_table(self.spark, self.folder, "model_runs")
        if self._path("runs") is None:
            return stored
        runs = stored.unionByName(self._read("runs", SCHEMAS["model_runs"]))
        # One row per alias that was ever moved.
        moved = self._read("moves", MOVES_SCHEMA).groupBy("alias").agg(F.max_by("run_id", "move").alias("run_id"))
        names = [r.alias for r in moved.select("alias").collect()]
        if not names:
            return runs
        held = moved.groupBy("run_id").agg(F.collect_set("alias").alias("_held"))
        own = F.filter(F.coalesce("aliases", F.array().cast("array<string>")), lambda alias: ~alias.isin(names))
        none = F.array().cast("array<string>")
        return runs.join(held, "run_id", "left").withColumn("aliases", F.array_sort(F.array_union(own, F.coalesce("_held", none)))).select(*runs.columns)

    def log_run(self, run_id: str, run_name: str, version: str | None, params: dict, metrics: dict) -> None:
        """Append a training run; a ``version`` registers its model."""
        values = [(k, None if v is None else float(v)) for k, v in metrics.items()]
        row = (run_id, run_name, datetime.now(timezone.utc), version, [(k, str(v)) for k, v in params.items()], values, [])
        self._append("runs", row, SCHEMAS["model_runs"])

    def move_alias(self, alias: str, run_id: str) -> None:
        """Give ``alias`` to one run and take it from every other."""
        last = self._read("moves", MOVES_SCHEMA).agg(F.max("move")).first()[0] or 0
        self._append("moves", (alias, run_id, last + 1, datetime.now(timezone.utc)), MOVES_SCHEMA)

    def next_version(self) -> str:
        """One more than the largest version number that any run has."""
        largest = self.runs().agg(F.max(F.col("model_version").try_cast("long"))).first()[0]
        return str((largest or 0) + 1)
