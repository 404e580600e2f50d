"""Profiles, class balance and category encoding of labelled transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import exact_ratio, nan_to_null, with_row_values
from cardwatch.operators.features import join_small
from cardwatch.operators.ordering import global_positions, positions_by_weight


def dataset_profile(labelled: DataFrame, split: str = "split", label: str = "is_fraud", amount: str = "amount") -> DataFrame:
    """Rows, fraud rows, fraud ratio and mean amount per class, for all rows and per split.

    One ``rollup`` pass gives both the per-split rows and the overall row.
    """
    fraud = F.col(label) == 1
    legit = F.col(label) == 0
    value = nan_to_null(amount)
    agg = labelled.rollup(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(fraud).alias("fraud_rows"),
        F.avg(F.when(legit, value)).alias("mean_amount_legit"),
        F.avg(F.when(fraud, value)).alias("mean_amount_fraud"),
        F.grouping(split).alias("_all"),
    )
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col(split)).alias("scope"),
        "rows",
        "fraud_rows",
        (F.col("fraud_rows") / F.col("rows")).alias("fraud_ratio"),
        "mean_amount_legit",
        "mean_amount_fraud",
    )


def class_balance(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Class counts, fraud ratio and ``negatives / max(positives, 1)`` to 2 decimals."""
    agg = train.agg(
        F.count_if(F.col(label) == 0).alias("class_0_count"),
        F.count_if(F.col(label) == 1).alias("class_1_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "class_0_count",
        "class_1_count",
        (F.col("class_1_count") / F.col("_rows")).alias("fraud_ratio"),
        exact_ratio("class_0_count", F.greatest(F.col("class_1_count"), F.lit(1))).alias("imbalance_ratio"),
    )


def class_weights(train: DataFrame, label: str = "is_fraud", mode: str | None = "balanced", classes: int = 2) -> DataFrame:
    """Per-class training weights: ``n / (classes * rows_of_class)`` when balanced, 1.0 with no mode."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    if mode in (None, "none", "None"):
        return counts.select("label", "rows", F.lit(1.0).alias("weight"))
    if mode != "balanced":
        raise ValueError(f"unknown class weight mode {mode!r}")
    # Two rows at most: the total is a window over the per-class counts.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (total / (F.lit(classes) * F.col("rows"))).cast("double").alias("weight"))


def category_vocabulary(train: DataFrame, col: str = "merchant_category") -> DataFrame:
    """Sorted distinct non-null categories with their 0-based position (code-point order, exact text)."""
    distinct = train.select(col).filter(F.col(col).isNotNull()).distinct()
    return global_positions(distinct, [col]).select(F.col("position").cast("int").alias("position"), col)


def label_encode(
    df: DataFrame,
    vocabulary: DataFrame,
    col: str = "merchant_category",
    out: str = "merchant_encoded",
    on_unseen: str = "error",
) -> DataFrame:
    """Add the vocabulary position of ``col``; a null stays null.

    ``on_unseen='error'`` fails when a non-null value is missing from the
    vocabulary, ``'skip'`` drops such rows and ``'keep'`` leaves them null.
    """
    vocab = vocabulary.select(F.col(col).alias("_key"), F.col("position").alias(out))
    # Without a broadcast all rows of a category would go to one task.
    encoded = join_small(df, vocab, df[col] == F.col("_key")).drop("_key")
    unseen = F.col(col).isNotNull() & F.col(out).isNull()
    if on_unseen == "error":
        bad = encoded.filter(unseen).select(col).limit(5).collect()
        if bad:
            raise ValueError(f"categories unseen in training: {[r[0] for r in bad]}")
        return encoded
    if on_unseen == "skip":
        return encoded.filter(~unseen)
    if on_unseen == "keep":
        return encoded
    raise ValueError(f"unknown on_unseen mode {on_unseen!r}")


def category_share(df: DataFrame, col: str = "merchant_category", count_name: str = "fraud_rows") -> DataFrame:
    """Rows per non-null category and each category's share of them."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    # The number of distinct texts is not bounded, so the total is a one-row aggregate attached to every row.
    total = counts.agg(F.sum(count_name).alias("_total"))
    joined = with_row_values(counts, total)
    return joined.select(col, count_name, (F.col(count_name) / F.col("_total")).alias("share"))


def entity_frame(df: DataFrame, keys: Sequence[str], as_of, ts: str = "event_timestamp") -> DataFrame:
    """Distinct non-null entity keys, all stamped with one lookup time."""
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.select(*keys).filter(cond).distinct().withColumn(ts, F.lit(as_of).cast("timestamp"))


def seeded_shuffle(df: DataFrame, seed: int = 42, name: str = "position", rows_hint: int | None = None) -> DataFrame:
    """A reproducible permutation: every row gets a unique position 0..n-1 ordered by a seeded hash.

    Identical rows are collapsed to one row with a count first (map-side), then
    expanded into consecutive positions, so the result depends only on the
    multiset of rows and the seed, never on partitioning or file order.
    ``rows_hint`` bounds the number of rows when known.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    hashed = counted.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    out = positions_by_weight(hashed, "_h", "_copies", tiebreak=cols, name=name, rows_hint=rows_hint)
    return out.select(F.col(name).cast("long").alias(name), *cols)
