"""Model jobs: the setup job, the forest and its sweep, the run table, champion resolution and scoring.

Training inputs follow one rule for both splits: merchant features as of the
last training event (7-day TTL, shared fallback) and the category's position
in the training vocabulary. Fitted forests are kept in a model store under
the shared folder together with their vocabulary and threshold. Runs and aliases
are kept in one registry (``sources.registry``), which training and promotion
append to and which ranking and champion lookup read.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import round_half_up
from cardwatch.operators import evaluation as ev
from cardwatch.operators import labelled as lab
from cardwatch.operators import modeling as mdl
from cardwatch.operators.features import merchant_stats, with_fallback
from cardwatch.operators.monitoring import head_rows
from cardwatch.operators.splits import TimeSplit
from cardwatch.plans.common import SPLIT_CTE, time_split
from cardwatch.plans.evaluation import DECISION_THRESHOLD, FALSE_NEGATIVE_COST, FALSE_POSITIVE_COST
from cardwatch.plans.features import attach_snapshot, merchant_features, merchant_snapshot_as_of
from cardwatch.session import new_run_dir, shared_dir
from cardwatch.sources.models import ModelStore, StoredModel, split_points
from cardwatch.sources.registry import Registry, folder_tag
from cardwatch.sources.sinks import write_csv, write_parquet
from cardwatch.sources.tables import read_table

CHAMPION = "champion"
CHALLENGER = "challenger"
# The six configurations of the hyperparameter sweep: (trees, depth, class weighting).
SWEEP_CONFIGS = [
    (100, 10, None),
    (50, 5, "balanced"),
    (100, 10, "balanced"),
    (100, 15, "balanced"),
    (200, 10, "balanced"),
    (200, 20, "balanced"),
]
EXAMPLE_ROWS = 5
RUN_SCHEMA = "run_id STRING, run_name STRING, model_version STRING, params MAP<STRING, STRING>, metrics MAP<STRING, DOUBLE>"


@dataclass
class ModelData:
    """Training and test rows with features attached, and the training vocabulary."""

    train: DataFrame
    test: DataFrame
    vocabulary: DataFrame
    as_of: datetime
    split: TimeSplit
    snapshot: DataFrame

    def inputs(self, part: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Id, label and model inputs of the complete rows of ``part``, one of the split's delivered parts.

        Copies are removed last, when only numbers are left: Spark then hashes the rows instead of sorting them.
        """
        rows = mdl.model_rows(attach_snapshot(part, self.snapshot), vocabulary)
        return self.split.once(rows.select("txn_id", "is_fraud", *mdl.MODEL_INPUTS))


def model_data(spark: SparkSession, folder: str, split: TimeSplit | None = None) -> ModelData:
    """Training and test rows with merchant features as of the last training event, and the vocabulary."""
    split = split or time_split(spark, folder)
    train, test = split.train, split.test
    as_of = split.delivered_train.agg(F.max("event_timestamp")).first()[0]
    snapshot = merchant_snapshot_as_of(merchant_features(spark, folder), as_of)
    vocabulary = lab.category_vocabulary(split.delivered_train)
    return ModelData(attach_snapshot(train, snapshot), attach_snapshot(test, snapshot), vocabulary, as_of, split, snapshot)


def model_store(spark: SparkSession, folder: str, root: str | None = None) -> ModelStore:
    """The model store for models trained from the tables in ``folder``."""
    if root is None:
        root = f"{shared_dir(spark)}/cardwatch/models/{folder_tag(folder)}"
    return ModelStore(spark, root)


def training_matrix(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The model inputs and label of every training row, and the vocabulary that encodes their categories."""
    data = model_data(spark, folder)
    rows = lab.label_encode(with_fallback(data.train), data.vocabulary, on_unseen="keep")
    return mdl.feature_array(rows).select("txn_id", "features", F.col("is_fraud").cast("int").alias("label")), data.vocabulary


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The seven model inputs of every training row in their fixed order, with the label."""
    return training_matrix(spark, folder)[0]


FEATURE_MATRIX_SQL = f"""
WITH {SPLIT_CTE},
as_of AS (SELECT max(event_timestamp) AS t FROM train),
snap AS (
  SELECT m.* FROM merchant_features m, as_of
  WHERE m.event_timestamp BETWEEN as_of.t - INTERVAL 7 DAY AND as_of.t
  QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY event_timestamp DESC, created_at DESC) = 1
),
vocab AS (
  SELECT merchant_category, row_number() OVER (ORDER BY merchant_category COLLATE C) - 1 AS position
  FROM (SELECT DISTINCT merchant_category FROM train WHERE merchant_category IS NOT NULL)
),
j AS (
  SELECT t.txn_id, t.amount, t.hour, t.day_of_week, v.position, t.is_fraud, s.avg_amount, s.transaction_count,
    s.fraud_rate, s.avg_amount IS NULL OR s.transaction_count IS NULL OR s.fraud_rate IS NULL AS missing
  FROM train t
  LEFT JOIN snap s ON t.merchant_category = s.merchant_category
  LEFT JOIN vocab v ON t.merchant_category = v.merchant_category
)
SELECT txn_id, [amount, hour::DOUBLE, day_of_week::DOUBLE, position::DOUBLE,
  CASE WHEN missing THEN 100.0 ELSE avg_amount::DOUBLE END,
  CASE WHEN missing THEN 0.0 ELSE transaction_count::DOUBLE END,
  CASE WHEN missing THEN 0.05 ELSE fraud_rate::DOUBLE END] AS features, is_fraud::INT AS label
FROM j
"""


def _fit_and_store(spark: SparkSession, store: ModelStore, data: ModelData, config: mdl.ForestConfig, name: str,
                   threshold: float = 0.5, run_id: str | None = None, version: str | None = None) -> StoredModel:
    # Only what the forest needs: the rows are read several times.
    train_rows = data.inputs(data.split.delivered_train, data.vocabulary).select("is_fraud", *mdl.MODEL_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = mdl.train_forest(train_rows, config)
    finally:
        train_rows.unpersist()
    store.save(name, model, data.vocabulary, threshold, run_id=run_id, model_version=version,
               meta={"config": config.key, "as_of": data.as_of.isoformat()})
    return store.load(name)


def _test_rows(data: ModelData, vocabulary: DataFrame) -> DataFrame:
    return mdl.model_rows(data.test, vocabulary, on_unseen="skip")


def _score_test(spark: SparkSession, stored: StoredModel, data: ModelData) -> DataFrame:
    splits = split_points(spark, f"{stored.path}/model")
    return mdl.predict_alike(stored.model, splits, data.inputs(data.split.delivered_test, stored.vocabulary), ["txn_id"])


def _held_inputs(data: ModelData) -> tuple[DataFrame, DataFrame]:
    """The label and inputs of the training and test rows, persisted: fitting and evaluating read them several times."""
    both = (data.inputs(part, data.vocabulary) for part in (data.split.delivered_train, data.split.delivered_test))
    return tuple(rows.select("is_fraud", *mdl.MODEL_INPUTS).persist(StorageLevel.MEMORY_AND_DISK) for rows in both)


def random_forest_train(spark: SparkSession, folder: str, config: mdl.ForestConfig | None = None) -> DataFrame:
    """Fit the forest (100 trees, depth 10, balanced weights, seed 42), save it with its vocabulary, score the test split."""
    config = config or mdl.ForestConfig()
    data = model_data(spark, folder)
    stored = _fit_and_store(spark, model_store(spark, folder), data, config, config.key)
    return _score_test(spark, stored, data)


def _load_or_fit(spark: SparkSession, folder: str, config: mdl.ForestConfig) -> tuple[StoredModel, ModelData]:
    data = model_data(spark, folder)
    store = model_store(spark, folder)
    stored = store.load(config.key) or _fit_and_store(spark, store, data, config, config.key)
    return stored, data


def predict_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved forest (fitted first if the store lacks it) to the test split's input rows."""
    stored, data = _load_or_fit(spark, folder, mdl.ForestConfig())
    return _score_test(spark, stored, data)


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The trained forest's impurity-based importance of each of the seven inputs."""
    stored, _ = _load_or_fit(spark, folder, mdl.ForestConfig())
    return mdl.feature_importance(stored.model, spark)


def evaluate_forest(spark: SparkSession, model, path: str, train_rows: DataFrame, test_rows: DataFrame) -> dict[str, float]:
    """Save the forest at ``path`` and evaluate it on all rows of both splits."""
    model.write().save(path)
    splits = split_points(spark, path)
    return evaluate_scores(*[mdl.count_scores(model, splits, rows, "is_fraud") for rows in (train_rows, test_rows)])


def evaluate_scores(train_scored: DataFrame, test_scored: DataFrame) -> dict[str, float]:
    """Split metrics at probability > 0.5, ROC AUC, average precision and the cost-optimal test threshold.

    A column ``rows``, if both have it, says how many rows each scored row stands for.
    """
    both = train_scored.withColumn("split", F.lit("train")).unionByName(test_scored.withColumn("split", F.lit("test")))
    number = F.sum("rows") if "rows" in both.columns else F.count(F.lit(1))
    # Score once: every metric below reads the same counts.
    both = both.groupBy("split", "probability", "is_fraud").agg(number.alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _metrics_of(both)
    finally:
        both.unpersist()


def _metrics_of(both: DataFrame) -> dict[str, float]:
    test_scored = both.filter(F.col("split") == "test")
    metrics: dict[str, float] = {}
    for r in ev.classification_metrics(both, "probability", "is_fraud", ["split"], rows="rows").orderBy("split").collect():
        for k in ("accuracy", "precision", "recall", "f1"):
            metrics[f"{r['split']}_{k}"] = float(r[k])
    for r in ev.roc_auc(both, "probability", "is_fraud", ["split"], rows="rows").collect():
        metrics[f"{r['split']}_roc_auc"] = r["roc_auc"]
    for r in ev.average_precision(both, "probability", "is_fraud", ["split"], rows="rows").collect():
        metrics[f"{r['split']}_pr_auc"] = r["average_precision"]
    sweep = ev.threshold_sweep(test_scored, "probability", "is_fraud", FALSE_POSITIVE_COST, FALSE_NEGATIVE_COST, rows="rows")
    best = ev.optimal_threshold(sweep).first()
    metrics["optimal_threshold"] = float(best["threshold"])
    metrics["optimal_threshold_cost"] = float(best["cost"])
    metrics["optimal_threshold_f1"] = float(best["f1"])
    return metrics


def _log_run(spark: SparkSession, folder: str, run_id: str, config: mdl.ForestConfig, version: str | None, params: dict, metrics: dict) -> DataFrame:
    """Append a run to the registry and return it as one row."""
    name = f"rf_est{config.trees}_depth{config.depth}_{datetime.now(timezone.utc):%H%M%S}"
    Registry(spark, folder).log_run(run_id, name, version, params, metrics)
    clean = {k: (float(v) if v is not None else None) for k, v in metrics.items()}
    return spark.createDataFrame([(run_id, name, version, {k: str(v) for k, v in params.items()}, clean)], RUN_SCHEMA)


def fraud_model_train(spark: SparkSession, folder: str, out_dir: str | None = None, config: mdl.ForestConfig | None = None) -> DataFrame:
    """The setup job: split, build features, encode, train, evaluate, tune the threshold, log the run, register a version.

    Writes the train and test CSV files and the merchant feature table under
    ``out_dir``, saves the forest with its vocabulary and threshold as a new
    version in the model store, and appends the run to the registry, where
    ranking and lookups find it. Promotion (moving an alias) is left to a person.
    """
    config = config or mdl.ForestConfig()
    out_dir = out_dir or new_run_dir(spark, "fraud_model_train")
    split = time_split(spark, folder)
    # Copies are removed once: the files, the features and the forest all read these rows.
    distinct = split.distinct.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train_and_log(spark, folder, out_dir, config, replace(split, source=distinct, copies=False))
    finally:
        distinct.unpersist()


def _train_and_log(spark: SparkSession, folder: str, out_dir: str, config: mdl.ForestConfig, split: TimeSplit) -> DataFrame:
    write_csv(split.train, f"{out_dir}/data/train")
    write_csv(split.test, f"{out_dir}/data/test")
    write_parquet(merchant_stats(split.train), f"{out_dir}/features/merchant_features")
    data = model_data(spark, folder, split)
    train_rows, test_rows = _held_inputs(data)
    try:
        model = mdl.train_forest(train_rows, config)
        metrics = evaluate_forest(spark, model, new_run_dir(spark, "forests"), train_rows, test_rows)
        balance = lab.class_balance(train_rows).first()
        n_train, n_test = train_rows.count(), test_rows.count()
    finally:
        train_rows.unpersist()
        test_rows.unpersist()
    importances = model.featureImportances.toArray().tolist()
    for name, value in zip(mdl.MODEL_INPUTS, importances):
        metrics[f"importance_{name}"] = float(value)
    threshold = metrics.pop("optimal_threshold")
    run_id, store = uuid.uuid4().hex, model_store(spark, folder)
    version = str(max(int(Registry(spark, folder).next_version()), int(store.next_version())))
    params = {
        "n_estimators": config.trees, "max_depth": config.depth, "min_samples_leaf": config.min_leaf,
        "model_type": "random_forest", "class_weight": config.weight_name,
        "class_0_count": balance["class_0_count"], "class_1_count": balance["class_1_count"],
        "imbalance_ratio": f"{balance['imbalance_ratio']:.2f}", "train_samples": n_train, "test_samples": n_test,
        "optimal_threshold": repr(threshold),
    }
    path = store.save(f"run-{run_id}", model, data.vocabulary, threshold, run_id=run_id, model_version=version,
               meta={"config": config.key})
    # An example of what the model takes, for whoever serves it.
    write_parquet(head_rows(data.train, EXAMPLE_ROWS, "event_timestamp", "txn_id"), f"{path}/example")
    return _log_run(spark, folder, run_id, config, version, params, metrics)


def hyperparameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the six listed configurations on one time split, logging one run each.

    One persisted training input feeds every fit, with or without class weights, and the fits run side by side, so that
    the tasks of one fill the cores that another leaves idle between its
    passes; no grid search and no cross-validation.
    """
    data = model_data(spark, folder)
    train_rows, test_rows = _held_inputs(data)
    held = mdl.training_input(train_rows, "is_fraud", None).persist(StorageLevel.MEMORY_AND_DISK)
    inputs = {None: held, "balanced": mdl.weighted_by_class(held, lab.class_weights(train_rows))}

    def fit(setting: tuple) -> tuple[mdl.ForestConfig, dict]:
        trees, depth, weighting = setting
        config = mdl.ForestConfig(trees=trees, depth=depth, class_weight=weighting)
        model = mdl.forest(config).fit(inputs[weighting])
        return config, evaluate_forest(spark, model, new_run_dir(spark, "forests"), train_rows, test_rows)

    try:
        held.count()
        with ThreadPoolExecutor(len(SWEEP_CONFIGS)) as pool:
            # Each thread gets its own copy of the session's local properties.
            started = [pool.submit(inheritable_thread_target(spark)(fit), setting) for setting in SWEEP_CONFIGS]
            done = [task.result() for task in started]
    finally:
        for df in (train_rows, test_rows, held):
            df.unpersist()
    out = []
    for config, metrics in done:
        run_id = uuid.uuid4().hex
        threshold = metrics.pop("optimal_threshold")
        params = {"n_estimators": config.trees, "max_depth": config.depth, "class_weight": config.weight_name,
                  "min_samples_leaf": config.min_leaf, "optimal_threshold": repr(threshold)}
        _log_run(spark, folder, run_id, config, None, params, metrics)
        out.append((config.trees, config.depth, config.weight_name, run_id, metrics["test_roc_auc"], metrics["test_pr_auc"],
                    metrics["test_f1"], threshold, metrics["optimal_threshold_cost"]))
    schema = ("trees INT, depth INT, class_weight STRING, run_id STRING, test_roc_auc DOUBLE, test_pr_auc DOUBLE, "
              "test_f1 DOUBLE, optimal_threshold DOUBLE, optimal_threshold_cost DOUBLE")
    return spark.createDataFrame(out, schema)


def model_runs(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """All logged runs under their present aliases; ``registry`` names another folder than the session's."""
    return Registry(spark, folder, registry).runs()


def tuned_threshold(default: float = DECISION_THRESHOLD) -> Column:
    """The decision threshold that a run was tuned to, or ``default`` without one."""
    return F.coalesce(F.try_element_at(F.map_from_entries("params"), F.lit("optimal_threshold")).try_cast("double"), F.lit(default))


def resolve_alias(runs: DataFrame, alias: str = CHAMPION, default_threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """The one run whose aliases hold ``alias``: version, run, name and its tuned threshold (0.30 without one).

    Fails when no run or several runs carry the alias.
    """
    picked = runs.filter(F.array_contains("aliases", F.lit(alias))).select(
        "model_version",
        "run_id",
        "run_name",
        tuned_threshold(default_threshold).alias("threshold"),
        F.map_from_entries("params").alias("_params"),
    )
    found = picked.limit(2).collect()
    if not found:
        raise LookupError(f"no model version carries the alias {alias!r}")
    if len(found) > 1:
        raise LookupError(f"several model versions carry the alias {alias!r}")
    return picked


def champion_resolve(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """The champion version with its run and decision threshold, resolved as one unit."""
    return resolve_alias(model_runs(spark, folder, registry)).drop("_params")


CHAMPION_RESOLVE_SQL = """
SELECT model_version, run_id, run_name,
  coalesce(TRY_CAST(map_from_entries(params)['optimal_threshold'] AS DOUBLE), 0.30) AS threshold
FROM model_runs WHERE list_contains(aliases, 'champion')
"""


def run_leaderboard(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Logged runs ranked for promotion: lowest cost at the tuned threshold, then highest test average precision."""
    runs = model_runs(spark, folder, registry)
    metrics = F.map_from_entries("metrics")
    ranked = runs.select(
        "run_id", "run_name", "model_version",
        F.try_element_at(metrics, F.lit("optimal_threshold_cost")).alias("cost"),
        F.try_element_at(metrics, F.lit("test_pr_auc")).alias("test_pr_auc"),
    )
    # The run table holds one row per training run: a small table, ranked in one window.
    order = Window.orderBy(F.col("cost").asc_nulls_last(), F.col("test_pr_auc").desc_nulls_last(), F.col("run_id").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


RUN_LEADERBOARD_SQL = """
WITH r AS (
  SELECT run_id, run_name, model_version, map_from_entries(metrics)['optimal_threshold_cost'] AS cost,
         map_from_entries(metrics)['test_pr_auc'] AS test_pr_auc
  FROM model_runs
)
SELECT *, (row_number() OVER (ORDER BY cost ASC NULLS LAST, test_pr_auc DESC NULLS LAST, run_id))::INT AS rank FROM r
"""


def promote_version(spark: SparkSession, folder: str, version: str | None = None, alias: str = CHAMPION,
                    registry: str | None = None) -> DataFrame:
    """Move ``alias`` to a registered version, by default the best one of the leaderboard.

    The move is appended to the registry, which later lookups read. Returns every registered
    version with its aliases. A version that is not registered fails before anything is written.
    """
    registered = model_runs(spark, folder, registry).where("model_version is not null")
    if version is None:
        best = run_leaderboard(spark, folder, registry).where("model_version is not null").orderBy("rank").first()
        version = best.model_version if best else None
    run = registered.where(F.col("model_version") == F.lit(version)).first() if version is not None else None
    if run is None:
        raise LookupError(f"no registered model version {version!r}")
    holders = [r.run_id for r in registered.where(F.array_contains("aliases", F.lit(alias))).select("run_id").collect()]
    if holders != [run.run_id]:
        Registry(spark, folder, registry).move_alias(alias, run.run_id)
    return model_runs(spark, folder, registry).where("model_version is not null").select(
        "run_id", "model_version", F.array_sort(F.array_distinct(F.coalesce("aliases", F.array().cast("array<string>")))).alias("aliases"))


def load_version(spark: SparkSession, folder: str, alias: str = CHAMPION, registry: str | None = None) -> tuple[StoredModel, dict]:
    """Resolve ``alias`` and load that version's model, vocabulary and threshold together.

    The model comes from the store if it was trained here, else from the table of saved
    artifacts. A version that never had a saved model fails: another forest under its
    name would not be that version.
    """
    resolved = resolve_alias(model_runs(spark, folder, registry), alias).first()
    info = {"model_version": resolved["model_version"], "run_id": resolved["run_id"], "threshold": resolved["threshold"]}
    stored = model_store(spark, folder).load_run(resolved["run_id"])
    if stored is None:
        stored = _saved_artifact(spark, folder, info)
    if stored is None:
        raise LookupError(f"version {info['model_version']} has no saved model")
    return stored, info


def load_saved(spark: SparkSession, folder: str, version: str) -> tuple[StoredModel, dict]:
    """A version from the table of saved artifacts, whatever aliases it has now, with its run's threshold."""
    run = read_table(spark, folder, "model_artifacts").where(F.col("model_version") == F.lit(version)).select("run_id").first()
    if run is None:
        raise LookupError(f"version {version!r} has no saved model")
    tuned = model_runs(spark, folder).where(F.col("run_id") == F.lit(run.run_id)).select(tuned_threshold().alias("threshold")).first()
    info = {"model_version": version, "run_id": run.run_id, "threshold": tuned.threshold if tuned else DECISION_THRESHOLD}
    return _saved_artifact(spark, folder, info), info


def _saved_artifact(spark: SparkSession, folder: str, info: dict) -> StoredModel | None:
    """The forest and vocabulary of one version from the table of saved artifacts (one row per version)."""
    row = read_table(spark, folder, "model_artifacts").where(F.col("run_id") == F.lit(info["run_id"])).first()
    if row is None:
        return None
    vocabulary = spark.createDataFrame(list(enumerate(row["categories"])), "position INT, merchant_category STRING")
    return StoredModel(f"run-{row['run_id']}", row["run_id"], row["model_version"], info["threshold"], "", mdl.SavedForest(row["nodes"]), vocabulary)


def score_rows(stored: StoredModel, info: dict, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability rounded to 4 decimals, verdict at the version's threshold on the unrounded probability."""
    scored = mdl.predict_probability(stored.model, rows, keep)
    t = float(info["threshold"])
    return scored.select(
        *keep,
        round_half_up("probability", 4).alias("fraud_probability"),
        (F.col("probability") >= F.lit(t)).alias("is_fraud"),
        F.lit(info["model_version"]).alias("model_version"),
        F.lit(t).alias("threshold"),
        F.col("probability").alias("_probability"),
    )


def score_with_champion(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Score the test split with the champion version, at that version's own threshold."""
    stored, info = load_version(spark, folder, CHAMPION, registry)
    data = model_data(spark, folder)
    return score_rows(stored, info, _test_rows(data, stored.vocabulary), ["txn_id"]).drop("_probability")


def score_same_rows(data: ModelData, versions: dict[str, tuple[StoredModel, dict]]) -> dict[str, DataFrame]:
    """Score the test rows with several versions, leaving out rows whose category any of them does not know."""
    test = data.test
    for stored, _ in versions.values():
        test = test.join(stored.vocabulary.select("merchant_category"), "merchant_category", "left_semi")
    return {name: score_rows(stored, info, _test_rows(replace(data, test=test), stored.vocabulary).withColumnRenamed("is_fraud", "label"), ["txn_id", "label"])
            for name, (stored, info) in versions.items()}


def champion_challenger_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Champion against challenger on the same test rows: metrics at each version's threshold and verdict disagreements."""
    scored = score_same_rows(model_data(spark, folder), {alias: load_version(spark, folder, alias) for alias in (CHAMPION, CHALLENGER)})
    # Each version scores the rows once, for all figures below.
    scored = {alias: df.persist(StorageLevel.MEMORY_AND_DISK) for alias, df in scored.items()}
    try:
        return _compared(spark, scored)
    finally:
        for df in scored.values():
            df.unpersist()


def _compared(spark: SparkSession, scored: dict[str, DataFrame]) -> DataFrame:
    champion = scored[CHAMPION].select("txn_id", F.col("is_fraud").alias("_champion_verdict"))
    challenger = scored[CHALLENGER].select("txn_id", F.col("is_fraud").alias("_challenger_verdict"))
    disagreements = champion.join(challenger, "txn_id").agg(
        F.count(F.lit(1)).alias("common_rows"),
        F.count_if(F.col("_champion_verdict") != F.col("_challenger_verdict")).alias("disagreements"),
    ).first()
    out = []
    for alias, df in scored.items():
        cm = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_fraud")).alias("flagged"),
            F.count_if(F.col("is_fraud") & (F.col("label") == 1)).alias("tp"),
            F.count_if(F.col("is_fraud") & (F.col("label") != 1)).alias("fp"),
            F.count_if(~F.col("is_fraud") & (F.col("label") == 1)).alias("fn"),
            F.first("model_version").alias("model_version"),
            F.first("threshold").alias("threshold"),
        ).first()
        auc = ev.roc_auc(df, "_probability", "label").first()["roc_auc"]
        ap = ev.average_precision(df, "_probability", "label").first()["average_precision"]
        tp, fp, fn = cm["tp"], cm["fp"], cm["fn"]
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        out.append((alias, cm["model_version"], cm["threshold"], cm["rows"], cm["flagged"], auc, ap, precision, recall,
                    f1, float(fp * FALSE_POSITIVE_COST + fn * FALSE_NEGATIVE_COST), disagreements["common_rows"],
                    disagreements["disagreements"]))
    schema = ("alias STRING, model_version STRING, threshold DOUBLE, rows BIGINT, flagged BIGINT, roc_auc DOUBLE, "
              "average_precision DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, cost DOUBLE, common_rows BIGINT, "
              "disagreements BIGINT")
    return spark.createDataFrame(out, schema)


def model_release(spark: SparkSession, folder: str, config: mdl.ForestConfig | None = None) -> DataFrame:
    """Train a new version, compare it with the champion on the same test rows, and promote the better one.

    The lower cost at each version's own threshold wins, then the higher average precision, then the
    present champion. Both are scored with their saved forests. Later jobs find the
    winner under the champion alias.
    """
    incumbent = load_version(spark, folder, CHAMPION)
    trained = fraud_model_train(spark, folder, config=config).first()
    stored = model_store(spark, folder).load_run(trained.run_id)
    candidate = stored, {"model_version": trained.model_version, "run_id": trained.run_id, "threshold": stored.threshold}
    versions = {"incumbent": incumbent, "candidate": candidate}
    rows = {}
    for role, scored in score_same_rows(model_data(spark, folder), versions).items():
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wrong = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") & (F.col("label") != 1)).alias("fp"),
                               F.count_if(~F.col("is_fraud") & (F.col("label") == 1)).alias("fn")).first()
            precision = ev.average_precision(scored, "_probability", "label").first()
        finally:
            scored.unpersist()
        cost = float(wrong["fp"] * FALSE_POSITIVE_COST + wrong["fn"] * FALSE_NEGATIVE_COST)
        rows[role] = wrong["rows"], cost, precision["average_precision"] if precision else None
    ranked = sorted(rows, key=lambda role: (rows[role][1], -(rows[role][2] or 0.0), role == "candidate"))
    if ranked[0] == "candidate":
        Registry(spark, folder).move_alias(CHAMPION, trained.run_id)
    out = [(role, info["model_version"], info["run_id"], float(info["threshold"]), *rows[role], role == ranked[0]) for role, (_, info) in versions.items()]
    return spark.createDataFrame(out, "role STRING, model_version STRING, run_id STRING, threshold DOUBLE, rows_compared BIGINT, cost DOUBLE, "
                                      "average_precision DOUBLE, is_champion BOOLEAN")
