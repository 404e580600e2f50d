"""A file-based model store: each version keeps its forest, vocabulary and decision threshold together."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.modeling import MODEL_INPUTS, SavedForest
from cardwatch.sources.sinks import ensure_table, read_or_empty

REGISTRY_SCHEMA = "name STRING, run_id STRING, model_version STRING, path STRING, threshold DOUBLE, meta STRING"


@dataclass(frozen=True)
class StoredModel:
    """A saved forest with the vocabulary and threshold of its version."""
    name: str
    run_id: str | None
    model_version: str | None
    threshold: float
    path: str
    model: RandomForestClassificationModel | SavedForest
    vocabulary: DataFrame


def split_points(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """The places where the forest saved at ``path`` splits each input, in ascending order (fewer per input than its bins)."""
    split = F.col("nodeData.split")
    places = spark.read.parquet(f"{path}/data").select(
        split["featureIndex"].alias("input"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("place")).where("input >= 0")
    return {MODEL_INPUTS[r.input]: sorted(r.places) for r in places.groupBy("input").agg(F.collect_set("place").alias("places")).collect()}


class ModelStore:
    """Saved models under ``root``, found by name through a small registry table.

    A version is written once (model, vocabulary and metadata in one folder)
    and then recorded; loading returns all three together, so a model is
    never paired with another run's vocabulary or threshold.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_table(spark, f"{self.root}/_registry", REGISTRY_SCHEMA)

    def _registry(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_registry", REGISTRY_SCHEMA)

    def find(self, name: str):
        rows = self._registry().filter(F.col("name") == F.lit(name)).limit(1).collect()
        return rows[0] if rows else None

    def save(
        self,
        name: str,
        model: RandomForestClassificationModel,
        vocabulary: DataFrame,
        threshold: float,
        run_id: str | None = None,
        model_version: str | None = None,
        meta: dict | None = None,
    ) -> str:
        path = f"{self.root}/{name}"
        model.write().overwrite().save(f"{path}/model")
        vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        row = (name, run_id, model_version, path, float(threshold), json.dumps(meta or {}))
        self.spark.createDataFrame([row], REGISTRY_SCHEMA).write.mode("append").parquet(f"{self.root}/_registry")
        return path

    def load(self, name: str) -> StoredModel | None:
        row = self.find(name)
        if row is None:
            return None
        model = RandomForestClassificationModel.load(f"{row.path}/model")
        vocabulary = self.spark.read.parquet(f"{row.path}/vocabulary")
        return StoredModel(row.name, row.run_id, row.model_version, row.threshold, row.path, model, vocabulary)

    def load_run(self, run_id: str) -> StoredModel | None:
        """The model that a training run saved, whatever name it has."""
        row = self._registry().filter(F.col("run_id") == F.lit(run_id)).select("name").first()
        return self.load(row.name) if row else None

    def next_version(self) -> str:
        largest = self._registry().agg(F.max(F.col("model_version").try_cast("long"))).first()[0]
        return str((largest or 0) + 1)
