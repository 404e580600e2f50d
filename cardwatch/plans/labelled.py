"""Jobs over the labelled transactions: split, profile, balance, vocabulary and encoding."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import labelled as lab
from cardwatch.operators.dedup import distinct_by
from cardwatch.plans.common import SPLIT_CTE, time_split, transactions
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import write_csv

# Lookup time of the offline entity frame.
ENTITY_AS_OF = datetime(2025, 6, 1, tzinfo=timezone.utc)
SHUFFLE_SEED = 42


def train_test_split(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct transactions by time (first 80% train) and write both parts as headed CSV.

    Rows are not validated first: dirty rows are split like any other. The
    files go to ``out_dir`` (a fresh folder under the shared folder by default)
    as ``train/`` and ``test/``.
    """
    split = time_split(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "train_test_split")
    write_csv(split.train, f"{out_dir}/train")
    write_csv(split.test, f"{out_dir}/test")
    return split.labelled()


TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT * FROM labelled"


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and fraud ratio overall and per split, and mean amount per class."""
    return lab.dataset_profile(time_split(spark, folder).labelled())


DATASET_PROFILE_SQL = f"""
WITH {SPLIT_CTE},
scoped AS (SELECT 'all' AS scope, * FROM labelled UNION ALL SELECT split AS scope, * FROM labelled)
SELECT scope, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS fraud_rows,
  (count(*) FILTER (WHERE is_fraud = 1))::DOUBLE / count(*) AS fraud_ratio,
  avg(amount) FILTER (WHERE is_fraud = 0 AND NOT isnan(amount)) AS mean_amount_legit,
  avg(amount) FILTER (WHERE is_fraud = 1 AND NOT isnan(amount)) AS mean_amount_fraud
FROM scoped GROUP BY scope
"""


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts and imbalance of the training split."""
    return lab.class_balance(time_split(spark, folder).train)


CLASS_BALANCE_SQL = f"""
WITH {SPLIT_CTE},
c AS (SELECT count(*) FILTER (WHERE is_fraud = 0) AS c0, count(*) FILTER (WHERE is_fraud = 1) AS c1,
             count(*) AS n FROM train)
SELECT c0::BIGINT AS class_0_count, c1::BIGINT AS class_1_count, c1::DOUBLE / n AS fraud_ratio,
  floor((200 * c0 + greatest(c1, 1)) / (2 * greatest(c1, 1)))::DOUBLE / 100 AS imbalance_ratio
FROM c
"""


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced per-class weights for the training split."""
    return lab.class_weights(time_split(spark, folder).train, mode="balanced")


CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTE}
SELECT is_fraud::INT AS label, count(*)::BIGINT AS rows,
  (sum(count(*)) OVER ())::DOUBLE / (2 * count(*)) AS weight
FROM train GROUP BY is_fraud
"""


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The encoder's vocabulary: sorted distinct training categories with their positions."""
    return lab.category_vocabulary(time_split(spark, folder).train)


CATEGORY_VOCABULARY_SQL = f"""
WITH {SPLIT_CTE},
v AS (SELECT DISTINCT merchant_category FROM train WHERE merchant_category IS NOT NULL)
SELECT (row_number() OVER (ORDER BY merchant_category COLLATE C) - 1)::INT AS position, merchant_category FROM v
"""


def label_encode(spark: SparkSession, folder: str, on_unseen: str = "error") -> DataFrame:
    """Test-split categories encoded by their position in the training vocabulary."""
    train, test = time_split(spark, folder).both()
    vocab = lab.category_vocabulary(train)
    test = test.filter(F.col("merchant_category").isNotNull())
    encoded = lab.label_encode(test, vocab, on_unseen=on_unseen)
    return encoded.select("txn_id", "merchant_category", F.col("merchant_encoded").cast("int"))


LABEL_ENCODE_SQL = f"""
WITH {SPLIT_CTE},
v AS (SELECT merchant_category, (row_number() OVER (ORDER BY merchant_category COLLATE C) - 1)::INT AS position
      FROM (SELECT DISTINCT merchant_category FROM train WHERE merchant_category IS NOT NULL))
SELECT t.txn_id, t.merchant_category, v.position AS merchant_encoded
FROM test t JOIN v USING (merchant_category)
"""


def fraud_category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of all distinct fraud transactions."""
    fraud = distinct_by(transactions(spark, folder), ["txn_id"]).filter(F.col("is_fraud") == 1)
    return lab.category_share(fraud)


FRAUD_CATEGORY_SHARE_SQL = """
WITH d AS (SELECT DISTINCT txn_id, merchant_category, is_fraud FROM transactions),
c AS (SELECT merchant_category, count(*) AS n FROM d WHERE is_fraud = 1 AND merchant_category IS NOT NULL
      GROUP BY merchant_category)
SELECT merchant_category, n::BIGINT AS fraud_rows, n::DOUBLE / sum(n) OVER () AS share FROM c
"""


def entity_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchant categories stamped with one lookup time, for offline feature retrieval."""
    return lab.entity_frame(transactions(spark, folder), ["merchant_category"], ENTITY_AS_OF)


ENTITY_FRAME_SQL = """
SELECT DISTINCT merchant_category, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS event_timestamp
FROM transactions WHERE merchant_category IS NOT NULL
"""


def seeded_shuffle(spark: SparkSession, folder: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """A reproducible permutation of all stored transaction rows with a fresh position column."""
    txns = transactions(spark, folder)
    # The stored row count (answered from Parquet metadata) bounds the distinct rows.
    return lab.seeded_shuffle(txns, seed, rows_hint=txns.count())
