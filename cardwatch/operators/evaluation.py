"""Classifier evaluation from (score, label) rows.

Every metric is computed from counts per distinct score, so the rows are
aggregated map-side first; ranking metrics then need running totals over the
distinct scores, which ``running_totals`` computes without a global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import threshold_grid_value, with_row_values
from cardwatch.operators.ordering import running_totals


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _rows_where(condition: Column, rows: str | None) -> Column:
    """How many rows meet ``condition``; ``rows`` names a column that says how many each one stands for."""
    if rows is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(rows)).otherwise(0)), F.lit(0))


def confusion_counts(df: DataFrame, score: str, label: str, threshold: float, by: Sequence[str] = ()) -> DataFrame:
    """TP, FP, FN and TN when ``score >= threshold`` predicts the positive class."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def rates(tp: Column, fp: Column, fn: Column, tn: Column | None = None) -> dict[str, Column]:
    """Precision, recall, F1 (and accuracy when TN is given); zero denominators give 0."""
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    f1 = _safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    out = {"precision": precision, "recall": recall, "f1": f1}
    if tn is not None:
        out["accuracy"] = _safe_ratio(tp + tn, tp + fp + fn + tn)
    return out


def classification_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), cut: float = 0.5, rows: str | None = None
) -> DataFrame:
    """Accuracy, precision, recall and F1 per group, predicting positive when ``score > cut``."""
    pred = F.col(score) > F.lit(cut)
    pos = F.col(label) == 1
    counts = df.groupBy(*by).agg(
        _rows_where(pred & pos, rows).alias("tp"),
        _rows_where(pred & ~pos, rows).alias("fp"),
        _rows_where(~pred & pos, rows).alias("fn"),
        _rows_where(~pred & ~pos, rows).alias("tn"),
    )
    r = rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select(
        *by,
        r["accuracy"].alias("accuracy"),
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
        r["f1"].alias("f1"),
    )


def attach(df: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a small per-group table (one row per group, or one row overall) onto ``df``."""
    keys = list(keys)
    if keys:
        return df.join(F.broadcast(small), keys, "left")
    return with_row_values(df, small)


def score_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), rows_hint: int | None = None, rows: str | None = None
) -> DataFrame:
    """Per group and distinct score v: pos, neg at v and tp, fp = positives, negatives with score >= v.

    Also carries the group totals P and N. ``rows`` names a column that says how many rows each one stands for.
    """
    by = list(by)
    pos = F.col(label) == 1
    counts = df.filter(F.col(score).isNotNull()).groupBy(*by, score).agg(
        _rows_where(pos, rows).alias("pos"), _rows_where(~pos, rows).alias("neg")
    )
    # Running totals from the top score down: order by the negated score.
    counts = counts.withColumn("_desc", -F.col(score))
    curve = running_totals(counts, by, "_desc", ["pos", "neg"], rows_hint=rows_hint)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = attach(curve, totals, by)
    return joined.select(
        *by,
        F.col(score),
        "pos",
        "neg",
        F.col("pos_cum").alias("tp"),
        F.col("neg_cum").alias("fp"),
        "P",
        "N",
    )


def roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), rows_hint: int | None = None, rows: str | None = None
) -> DataFrame:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ranked correctly, ties half.

    Null when a group has only one class.
    """
    curve = score_curve(df, score, label, by, rows_hint, rows)
    above = F.col("tp") - F.col("pos")
    pairs = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0)
    agg = curve.groupBy(*by).agg(
        F.sum(pairs).alias("_good"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    return agg.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_good") / (F.col("P").cast("double") * F.col("N"))).alias(
            "roc_auc"
        ),
    )


def average_precision(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), rows_hint: int | None = None, rows: str | None = None
) -> DataFrame:
    """Step-wise average precision: sum over distinct scores of recall gain times precision there.

    Null when a group has no positives.
    """
    curve = score_curve(df, score, label, by, rows_hint, rows)
    term = F.try_divide(F.col("pos"), F.col("P")) * F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    agg = curve.groupBy(*by).agg(F.sum(term).alias("_ap"), F.first("P").alias("P"))
    return agg.select(*by, F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"))


def threshold_sweep(
    df: DataFrame,
    score: str,
    label: str,
    fp_cost: float = 1.0,
    fn_cost: float = 10.0,
    points: int = 99,
    lo: float = 0.01,
    hi: float = 0.99,
    rows: str | None = None,
) -> DataFrame:
    """Counts, precision, recall, F1 and cost at ``points`` evenly spaced thresholds.

    Each row is first mapped to g = the number of grid thresholds at or below
    its score (exactly, by comparing with the grid values themselves), so the
    rows collapse to at most ``points + 1`` groups per class before any
    threshold is applied; threshold i predicts positive exactly when g > i.
    """
    spark = df.sparkSession
    step = (hi - lo) / (points - 1)
    s = F.col(score)
    guess = F.least(F.greatest(F.floor((s - F.lit(lo)) / F.lit(step)) + 1, F.lit(0)), F.lit(points)).cast("int")
    # Correct the guess by one step either way using the exact grid values.
    g = (
        F.when((guess > 0) & (threshold_grid_value(guess - 1, lo, hi, points) > s), guess - 1)
        .when((guess < points) & (threshold_grid_value(guess, lo, hi, points) <= s), guess + 1)
        .otherwise(guess)
    )
    pos = F.col(label) == 1
    levels = (
        df.filter(s.isNotNull())
        .groupBy(g.alias("g"))
        .agg(_rows_where(pos, rows).alias("pos"), _rows_where(~pos, rows).alias("neg"))
    )
    # Every level 0..points, present or not; the table has points + 1 rows by
    # construction, so the windows below run on a bounded input.
    full = (
        spark.range(points + 1)
        .select(F.col("id").cast("int").alias("g"))
        .join(F.broadcast(levels), "g", "left")
        .fillna(0, ["pos", "neg"])
    )
    everything = Window.partitionBy()
    above = Window.orderBy(F.col("g").desc()).rowsBetween(Window.unboundedPreceding, -1)
    out = (
        full.select(
            F.col("g").alias("i"),
            F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("tp"),
            F.coalesce(F.sum("neg").over(above), F.lit(0)).alias("fp"),
            F.sum("pos").over(everything).alias("P"),
            F.sum("neg").over(everything).alias("N"),
        )
        .filter(F.col("i") < points)
        .withColumn("threshold", threshold_grid_value("i", lo, hi, points))
    )
    out = out.withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    r = rates(F.col("tp"), F.col("fp"), F.col("fn"))
    return out.select(
        "i",
        "threshold",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
        F.col("tn").cast("long").alias("tn"),
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
        r["f1"].alias("f1"),
        (F.lit(fp_cost) * F.col("fp") + F.lit(fn_cost) * F.col("fn")).cast("double").alias("cost"),
    )


def optimal_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the lowest cost; ties to the highest F1, then the lowest threshold."""
    return sweep.orderBy(F.col("cost").asc(), F.col("f1").desc(), F.col("threshold").asc()).limit(1).select(
        "threshold", "tp", "fp", "fn", "cost", "f1"
    )
