"""Evaluation jobs on the time split, scored by the deterministic stand-in score.

The stand-in score lets every metric be checked exactly without a model; the
same operators evaluate the trained forest in ``cardwatch.plans.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import round_half_up
from cardwatch.operators import evaluation as ev
from cardwatch.plans.common import SPLIT_CTE, STANDIN_SCORE_SQL, time_split, transactions, with_standin_score
from cardwatch.operators.dedup import distinct_by

# Decision threshold for verdicts and the business costs of errors.
DECISION_THRESHOLD = 0.30
FALSE_POSITIVE_COST = 1.0
FALSE_NEGATIVE_COST = 10.0


def _scored_splits(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Both splits with the stand-in score, and the number of distinct rows (a bound on distinct scores)."""
    split = time_split(spark, folder)
    return with_standin_score(split.labelled()), split.cutoff.rows


def apply_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts at the 0.30 threshold; the probability is reported to 4 decimals, the verdict uses it unrounded."""
    scored = with_standin_score(distinct_by(transactions(spark, folder), ["txn_id"]), "s")
    return scored.select(
        "txn_id",
        round_half_up("s", 4).alias("fraud_probability"),
        (F.col("s") >= F.lit(DECISION_THRESHOLD)).alias("is_fraud_pred"),
    )


APPLY_THRESHOLD_SQL = f"""
WITH d AS (SELECT DISTINCT txn_id, is_fraud FROM transactions),
s AS (SELECT txn_id, {STANDIN_SCORE_SQL} AS s FROM d)
SELECT txn_id, round(s, 4) AS fraud_probability, s >= 0.30 AS is_fraud_pred FROM s
"""


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """TP, FP, FN, TN on the test split at the 0.30 threshold."""
    test = with_standin_score(time_split(spark, folder).test)
    return ev.confusion_counts(test, "score", "is_fraud", DECISION_THRESHOLD)


CONFUSION_COUNTS_SQL = f"""
WITH {SPLIT_CTE}, s AS (SELECT is_fraud, {STANDIN_SCORE_SQL} AS s FROM test)
SELECT CAST(count(*) FILTER (WHERE s >= 0.30 AND is_fraud = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE s >= 0.30 AND is_fraud <> 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE s < 0.30 AND is_fraud = 1) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE s < 0.30 AND is_fraud <> 1) AS BIGINT) AS tn
FROM s
"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per split, predicting fraud when the score exceeds 0.5."""
    return ev.classification_metrics(_scored_splits(spark, folder)[0], "score", "is_fraud", ["split"])


CLASSIFICATION_METRICS_SQL = f"""
WITH {SPLIT_CTE},
c AS (
  SELECT split,
    count(*) FILTER (WHERE s > 0.5 AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE s > 0.5 AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE s <= 0.5 AND is_fraud = 1) AS fn,
    count(*) FILTER (WHERE s <= 0.5 AND is_fraud <> 1) AS tn
  FROM (SELECT split, is_fraud, {STANDIN_SCORE_SQL} AS s FROM labelled) GROUP BY split
),
r AS (
  SELECT split, tp, fp, fn, tn,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM c
)
SELECT split, (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per split with tied scores counting half."""
    scored, rows = _scored_splits(spark, folder)
    return ev.roc_auc(scored, "score", "is_fraud", ["split"], rows_hint=rows)


ROC_AUC_SQL = f"""
WITH {SPLIT_CTE},
c AS (
  SELECT split, s, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud <> 1) AS neg
  FROM (SELECT split, is_fraud, {STANDIN_SCORE_SQL} AS s FROM labelled) GROUP BY split, s
),
k AS (
  SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY s DESC ROWS UNBOUNDED PRECEDING) - pos AS above,
         sum(pos) OVER (PARTITION BY split) AS P, sum(neg) OVER (PARTITION BY split) AS N
  FROM c
)
SELECT split, CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(neg * (above + pos / 2.0)) / (max(P) * max(N))::DOUBLE END AS roc_auc
FROM k GROUP BY split
"""


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise average precision per split (the metric logged as PR-AUC)."""
    scored, rows = _scored_splits(spark, folder)
    return ev.average_precision(scored, "score", "is_fraud", ["split"], rows_hint=rows)


AVERAGE_PRECISION_SQL = f"""
WITH {SPLIT_CTE},
c AS (
  SELECT split, s, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud <> 1) AS neg
  FROM (SELECT split, is_fraud, {STANDIN_SCORE_SQL} AS s FROM labelled) GROUP BY split, s
),
k AS (
  SELECT *, sum(pos) OVER (PARTITION BY split ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY split ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY split) AS P
  FROM c
)
SELECT split, CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM k GROUP BY split
"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, precision, recall, F1 and cost (1 per false positive, 10 per false negative) at 99 thresholds on test."""
    test = with_standin_score(time_split(spark, folder).test)
    return ev.threshold_sweep(test, "score", "is_fraud", FALSE_POSITIVE_COST, FALSE_NEGATIVE_COST)


THRESHOLD_SWEEP_SQL = f"""
WITH {SPLIT_CTE},
grid AS (SELECT i::INT AS i, i::DOUBLE * ((0.99::DOUBLE - 0.01::DOUBLE) / 98.0::DOUBLE) + 0.01::DOUBLE AS threshold
         FROM range(99) t(i)),
s AS (SELECT is_fraud, {STANDIN_SCORE_SQL} AS s FROM test),
c AS (
  SELECT i, threshold,
    count(*) FILTER (WHERE s >= threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE s >= threshold AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE s < threshold AND is_fraud = 1) AS fn,
    count(*) FILTER (WHERE s < threshold AND is_fraud <> 1) AS tn
  FROM grid, s GROUP BY i, threshold
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM c
)
SELECT i, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  (fp + 10 * fn)::DOUBLE AS cost
FROM r
"""


def optimal_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The cost-optimal threshold of the sweep: lowest cost, then highest F1, then lowest threshold."""
    return ev.optimal_threshold(threshold_sweep(spark, folder))


OPTIMAL_THRESHOLD_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL})
SELECT threshold, tp, fp, fn, cost, f1 FROM sweep ORDER BY cost, f1 DESC, threshold LIMIT 1
"""


RUN_RECORD_SCHEMA = "run_id STRING, params MAP<STRING, STRING>, metrics MAP<STRING, DOUBLE>"


def run_record(spark: SparkSession, run_id: str, balance, counts: tuple[int, int], metrics: dict[str, float]) -> DataFrame:
    """One run row: class balance and split sizes plus the tuned threshold as parameters, the metrics as a map."""
    metrics = dict(metrics)
    threshold = metrics.pop("optimal_threshold")
    params = {
        "class_0_count": str(balance["class_0_count"]),
        "class_1_count": str(balance["class_1_count"]),
        "imbalance_ratio": f"{balance['imbalance_ratio']:.2f}",
        "train_samples": str(counts[0]),
        "test_samples": str(counts[1]),
        "optimal_threshold": repr(float(threshold)),
    }
    clean = {k: (None if v is None else float(v)) for k, v in metrics.items()}
    return spark.createDataFrame([(run_id, params, clean)], RUN_RECORD_SCHEMA)


def run_log(spark: SparkSession, folder: str, run_id: str = "standin", runs_path: str | None = None) -> DataFrame:
    """Assemble one training-run record from the stand-in scores of both splits and append it to the run table.

    Parameters hold the class balance of the training split, the split sizes
    and the tuned threshold; metrics hold accuracy, precision, recall and F1
    at score > 0.5, ROC AUC and average precision per split, and the cost and
    F1 at the tuned threshold. Only aggregated single rows reach the driver.
    """
    from cardwatch.operators.labelled import class_balance
    from cardwatch.plans.models import evaluate_scores
    from cardwatch.session import new_run_dir

    split = time_split(spark, folder)
    train_rows, test_rows = split.both()
    train = with_standin_score(train_rows, "probability")
    test = with_standin_score(test_rows, "probability")
    metrics = evaluate_scores(train, test)
    balance = class_balance(split.train).first()
    counts = (split.cutoff.first_rows, split.cutoff.rows - split.cutoff.first_rows)
    record = run_record(spark, run_id, balance, counts, metrics)
    runs_path = runs_path or new_run_dir(spark, "runs") + "/runs"
    record.write.mode("append").parquet(runs_path)
    return record


RUN_LOG_SQL = f"""
WITH {SPLIT_CTE},
s AS (SELECT split, is_fraud, {STANDIN_SCORE_SQL} AS score FROM labelled),
cls AS (
  SELECT split,
    count(*) FILTER (WHERE score > 0.5 AND is_fraud = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND is_fraud = 1) AS fn, count(*) FILTER (WHERE score <= 0.5 AND is_fraud <> 1) AS tn
  FROM s GROUP BY split
),
rates AS (
  SELECT split, (tp + tn)::DOUBLE / (tp + fp + fn + tn) AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
  FROM cls
),
scores AS (
  SELECT split, score, count(*) FILTER (WHERE is_fraud = 1) AS pos, count(*) FILTER (WHERE is_fraud <> 1) AS neg
  FROM s GROUP BY split, score
),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY split) AS P,
         sum(neg) OVER (PARTITION BY split) AS N
  FROM scores WINDOW w AS (PARTITION BY split ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
ranking AS (
  SELECT split,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos + pos / 2.0)) / (max(P) * max(N))::DOUBLE END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS pr_auc
  FROM curve GROUP BY split
),
sweep AS ({THRESHOLD_SWEEP_SQL}),
best AS (SELECT * FROM sweep ORDER BY cost, f1 DESC, threshold LIMIT 1),
balance AS (
  SELECT count(*) FILTER (WHERE split = 'train' AND is_fraud = 0) AS c0,
         count(*) FILTER (WHERE split = 'train' AND is_fraud = 1) AS c1,
         count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
  FROM labelled
),
entries AS (
  SELECT split || '_accuracy' AS k, accuracy AS v FROM rates
  UNION ALL SELECT split || '_precision', precision FROM rates
  UNION ALL SELECT split || '_recall', recall FROM rates
  UNION ALL SELECT split || '_f1', CASE WHEN precision + recall = 0 THEN 0.0
                                        ELSE 2 * precision * recall / (precision + recall) END FROM rates
  UNION ALL SELECT split || '_roc_auc', roc_auc FROM ranking
  UNION ALL SELECT split || '_pr_auc', pr_auc FROM ranking
  UNION ALL SELECT 'optimal_threshold_cost', cost FROM best
  UNION ALL SELECT 'optimal_threshold_f1', f1 FROM best
)
SELECT 'standin' AS run_id,
  MAP {{
    'class_0_count': c0::VARCHAR, 'class_1_count': c1::VARCHAR,
    'imbalance_ratio': format('{{:.2f}}', ((200 * c0 + greatest(c1, 1)) // (2 * greatest(c1, 1)))::DOUBLE / 100),
    'train_samples': n_train::VARCHAR, 'test_samples': n_test::VARCHAR, 'optimal_threshold': best.threshold::VARCHAR
  }} AS params,
  (SELECT map_from_entries(list({{'key': k, 'value': v}})) FROM entries) AS metrics
FROM balance, best
"""
