"""Walk-forward backtest: how a model trained at one time does in the weeks after it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import evaluation as ev
from cardwatch.operators import features as feat
from cardwatch.operators import labelled as lab
from cardwatch.operators import modeling as mdl
from cardwatch.operators.dedup import distinct_by
from cardwatch.plans.common import transactions
from cardwatch.plans.evaluation import DECISION_THRESHOLD, FALSE_NEGATIVE_COST, FALSE_POSITIVE_COST
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import write_parquet

FIRST_TRAINING = timedelta(days=28)
STEP = timedelta(days=7)
# Forests fitted at the same time: enough to fill the pauses between one fit's passes.
FITS_AT_ONCE = 4
SCHEMA = ("cutoff DATE, train_rows BIGINT, test_rows BIGINT, test_frauds BIGINT, roc_auc DOUBLE, average_precision DOUBLE, cost DOUBLE, "
          "first_model_cost DOUBLE")


def cutoffs(first: datetime, last: datetime, training: timedelta = FIRST_TRAINING, step: timedelta = STEP) -> list[datetime]:
    """Midnights at which a model is trained anew: one ``training`` span after the first event's date, then every ``step``."""
    at, found = first.replace(hour=0, minute=0, second=0, microsecond=0) + training, []
    while at <= last:
        found.append(at)
        at += step
    return found


def with_known_features(rows: DataFrame) -> DataFrame:
    """Distinct transactions with the time when each became known and merchant features from what was known before it happened."""
    rows = rows.withColumn("known_at", F.greatest("event_timestamp", "ingested_at"))
    history = feat.merchant_history(rows).withColumn("created_at", F.col("event_timestamp"))
    return feat.asof_join(rows, history, ["merchant_category"], "event_timestamp").select(
        "event_timestamp", "known_at", "amount", "hour", "day_of_week", "merchant_category", "is_fraud", *feat.FEATURE_COLUMNS)


def _instant(at: datetime):
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp")


def walk_forward_backtest(spark: SparkSession, folder: str, config: mdl.ForestConfig | None = None) -> DataFrame:
    """Train a new forest every week on all that was known by then, and test it on the week that follows.

    Each week is also scored by the first week's forest: where its cost pulls away from the new
    one's, a model of that age is due for training. A transaction that arrived after a
    cutoff is no part of that cutoff's training, nor of the features of its rows.
    """
    config = config or mdl.ForestConfig()
    run_dir = new_run_dir(spark, "walk_forward_backtest")
    # Copies are removed once: the features read these rows several times.
    write_parquet(distinct_by(transactions(spark, folder), ["txn_id"]).drop("txn_id", "account_id"), f"{run_dir}/distinct")
    write_parquet(with_known_features(spark.read.parquet(f"{run_dir}/distinct")), f"{run_dir}/rows")
    rows = spark.read.parquet(f"{run_dir}/rows")
    # As text, the times stay in UTC whatever zone the driver runs in.
    span = rows.agg(*[f("event_timestamp").cast("string") for f in (F.min, F.max)]).first()
    if span[0] is None:
        return spark.createDataFrame([], SCHEMA)
    starts = cutoffs(*[datetime.fromisoformat(s) for s in span])
    if not starts:
        return spark.createDataFrame([], SCHEMA)

    def fit(at: datetime):
        known = rows.filter(F.col("known_at") < _instant(at))
        # A few short rows, held so that the scoring below does not derive them again.
        words = lab.category_vocabulary(known)
        vocabulary = spark.createDataFrame(words.collect(), words.schema)
        # Not persisted: each cutoff's rows contain those of the cutoffs before, and the written table is quick to read.
        train = mdl.model_rows(known, vocabulary)
        count = train.count()
        return mdl.train_forest(train, config, rows=count), vocabulary, count

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(fit), starts))

    first_model, first_vocabulary, _ = fitted[0]

    def scores(at: datetime, model, vocabulary: DataFrame, role: str) -> DataFrame:
        week = rows.filter((F.col("event_timestamp") >= _instant(at)) & (F.col("event_timestamp") < _instant(at + STEP)))
        shared = week.join(first_vocabulary.select("merchant_category"), "merchant_category", "left_semi")
        scored = mdl.predict_probability(model, mdl.model_rows(shared, vocabulary), ["is_fraud"])
        return scored.select(F.lit(f"{at:%Y-%m-%d}").alias("cutoff"), F.lit(role).alias("role"), "is_fraud", "probability")

    def store(week: tuple) -> str:
        number, (at, (model, vocabulary, _)) = week
        both = scores(at, model, vocabulary, "new").unionByName(scores(at, first_model, first_vocabulary, "first"))
        write_parquet(both, f"{run_dir}/scores/{number}")
        return f"{run_dir}/scores/{number}"

    # One small plan for each week: the forests are large, and a union of all would be planned as a whole.
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        scored = spark.read.parquet(*pool.map(inheritable_thread_target(spark)(store), enumerate(zip(starts, fitted))))
    flagged, fraud = F.col("probability") >= F.lit(DECISION_THRESHOLD), F.col("is_fraud") == 1
    cost = F.count_if(flagged & ~fraud) * F.lit(FALSE_POSITIVE_COST) + F.count_if(~flagged & fraud) * F.lit(FALSE_NEGATIVE_COST)
    counted = {(r.cutoff, r.role): r for r in scored.groupBy("cutoff", "role").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("frauds"), cost.cast("double").alias("cost")).collect()}
    new = scored.filter(F.col("role") == "new")
    areas = {r.cutoff: r.roc_auc for r in ev.roc_auc(new, "probability", "is_fraud", ["cutoff"]).collect()}
    precisions = {r.cutoff: r.average_precision for r in ev.average_precision(new, "probability", "is_fraud", ["cutoff"]).collect()}
    out = []
    for at, (_, _, train_rows) in zip(starts, fitted):
        day = f"{at:%Y-%m-%d}"
        own, old = counted.get((day, "new")), counted.get((day, "first"))
        both = own is not None and 0 < own.frauds < own.rows
        out.append((at.date(), train_rows, own.rows if own else 0, own.frauds if own else 0, areas[day] if both else None,
                    precisions[day] if both else None, own.cost if own else 0.0, old.cost if old else 0.0))
    return spark.createDataFrame(out, SCHEMA)
