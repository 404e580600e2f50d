"""One row per key.

Both helpers are aggregations, so Spark combines rows map-side before the
shuffle: a key repeated in a third of all rows is reduced in every task to one
candidate per task instead of being sent whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Any one row per key; for copies that are identical, this is the row."""
    return df.dropDuplicates(list(keys))


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (ties: any one of them).

    ``min_by`` over a struct of the ordering columns keeps the whole row and
    aggregates partially on each map task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` tuple per key (ties: any one of them)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*df.columns)
