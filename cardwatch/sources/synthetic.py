"""A distributed source of synthetic labelled transactions, for trials and load tests.

Every random draw is a hash of (seed, column, row id) turned into a uniform
number in (0, 1), so a row's values do not depend on partitioning or on the
number of executors, and any slice of the id range can be generated alone.
The two classes differ in amount, hour and category mix; times are uniform
over the ``days`` before ``end``.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import SCHEMAS

# Merchant categories and their probabilities for legitimate and for fraudulent transactions.
CATEGORIES = ["grocery", "restaurant", "retail", "online", "travel"]
LEGIT_CATEGORY_WEIGHTS = [0.30, 0.25, 0.25, 0.15, 0.05]
FRAUD_CATEGORY_WEIGHTS = [0.05, 0.05, 0.10, 0.60, 0.20]
# Log-normal amount parameters (mu, sigma) of the two classes.
LEGIT_AMOUNT = (3.5, 1.2)
FRAUD_AMOUNT = (5.5, 1.5)
# Hours drawn for fraudulent transactions (late night); legitimate ones use 0..23.
FRAUD_HOURS = [0, 1, 2, 3, 4, 5, 23]


def hashed_uniform(seed: int, name: str, row_id: Column) -> Column:
    """A uniform number in (0, 1) from the first 48 bits of md5(seed, name, row id)."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(name), row_id.cast("string"))
    bits = F.conv(F.substring(F.md5(key), 1, 12), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 48))


def _normal(seed: int, name: str, row_id: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = hashed_uniform(seed, f"{name}.1", row_id)
    u2 = hashed_uniform(seed, f"{name}.2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _choice(u: Column, values: list, weights: list[float]) -> Column:
    """The value whose cumulative-weight interval holds ``u``."""
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[-1])) if expr is not None else F.lit(values[-1])


def _class_rows(spark: SparkSession, start: int, stop: int, fraud: bool, seed: int, end: datetime, days: int,
                partitions: int | None) -> DataFrame:
    ids = spark.range(start, stop, numPartitions=partitions) if partitions else spark.range(start, stop)
    row = F.col("id")
    mu, sigma = FRAUD_AMOUNT if fraud else LEGIT_AMOUNT
    if fraud:
        hour = F.element_at(F.array(*[F.lit(h) for h in FRAUD_HOURS]),
                            (F.floor(hashed_uniform(seed, "hour", row) * len(FRAUD_HOURS)) + 1).cast("int"))
    else:
        hour = F.floor(hashed_uniform(seed, "hour", row) * 24)
    weights = FRAUD_CATEGORY_WEIGHTS if fraud else LEGIT_CATEGORY_WEIGHTS
    span = days * 86400
    start_ts = end - timedelta(days=days)
    offset = F.floor(hashed_uniform(seed, "time", row) * span).cast("long")
    ts = F.timestamp_seconds(F.lit(int(start_ts.timestamp())) + offset)
    return ids.select(
        row.alias("txn_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        ts.alias("event_timestamp"),
        F.exp(F.lit(mu) + F.lit(sigma) * _normal(seed, "amount", row)).alias("amount"),
        hour.cast("int").alias("hour"),
        F.floor(hashed_uniform(seed, "day", row) * 7).cast("int").alias("day_of_week"),
        _choice(hashed_uniform(seed, "category", row), CATEGORIES, weights).alias("merchant_category"),
        F.lit(1 if fraud else 0).alias("is_fraud"),
        ts.alias("ingested_at"),
    )


def union_classes(legit: DataFrame, fraud: DataFrame) -> DataFrame:
    """Bag union of the two classes, aligned by column name."""
    return legit.unionByName(fraud)


def generate_transactions(
    spark: SparkSession,
    n: int = 10_000,
    fraud_ratio: float = 0.02,
    seed: int = 42,
    *,
    end: datetime,
    days: int = 90,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic transactions with exactly ``floor(n * fraud_ratio)`` fraudulent ones, in the transactions layout.

    Ids ``0 .. n_legit - 1`` are legitimate and the rest fraudulent; account
    ids are left empty. ``end`` is required so the output never depends on
    the clock.
    """
    n_fraud = math.floor(Fraction(str(fraud_ratio)) * n)
    legit = _class_rows(spark, 0, n - n_fraud, False, seed, end, days, partitions)
    fraud = _class_rows(spark, n - n_fraud, n, True, seed, end, days, partitions)
    columns = [c.split()[0] for c in SCHEMAS["transactions"].split(", ")]
    return union_classes(legit, fraud).select(*columns)
