"""Shared pieces of the jobs: table access, the time split and the stand-in score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.columns import standin_score
from cardwatch.operators.splits import TimeSplit, split_by_time
from cardwatch.sources.tables import read_table

# Share of distinct transactions, in time order, that forms the training split.
TRAIN_FRACTION = 0.8

# DuckDB form of the time split: distinct transactions by txn_id, the first
# floor(0.8 * n) by (event_timestamp, txn_id) are train, the rest test.
SPLIT_CTE = """
distinct_txn AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at) = 1
),
ranked_txn AS (
  SELECT *, row_number() OVER (ORDER BY event_timestamp, txn_id) AS rn_,
         count(*) OVER () AS n_
  FROM distinct_txn
),
labelled AS (
  SELECT * EXCLUDE (rn_, n_),
         CASE WHEN rn_ <= floor(n_ * 4 / 5) THEN 'train' ELSE 'test' END AS split
  FROM ranked_txn
),
train AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM labelled WHERE split = 'test')
"""

# DuckDB form of the stand-in score.
STANDIN_SCORE_SQL = "CAST(60 * (txn_id % 101) + 100 * is_fraud * (txn_id % 5) AS DOUBLE) / 10000.0"


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def time_split(spark: SparkSession, folder: str) -> TimeSplit:
    return split_by_time(transactions(spark, folder), TRAIN_FRACTION)


def with_standin_score(df: DataFrame, name: str = "score") -> DataFrame:
    """Add the deterministic stand-in score as column ``name``."""
    return df.withColumn(name, standin_score("txn_id", "is_fraud"))
