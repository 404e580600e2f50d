"""Data-quality jobs: request parsing, validation and quarantine; transaction checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import validation as val
from cardwatch.operators.dedup import distinct_by, earliest_per_key
from cardwatch.plans.common import transactions
from cardwatch.session import new_run_dir
from cardwatch.sources.sinks import write_parquet
from cardwatch.sources.tables import read_table


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")


def request_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every request row (retries included) with its body parsed into the four typed fields."""
    parsed = val.parse_requests(requests(spark, folder))
    return parsed.select(
        "request_id", "received_at", "account_id", "body_ok", "amount", "hour", "day_of_week", "merchant_category", "bad_fields"
    )


def request_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every request row with its validity and its errors, at most one per field."""
    return val.parse_and_validate(requests(spark, folder)).select("request_id", "received_at", "valid", "errors")


def request_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Invalid requests with their input unchanged and their errors.

    Valid rows are written as the scoring input and invalid rows as the
    quarantine table, both under ``out_dir``; the quarantine is returned.
    """
    validated = val.parse_and_validate(requests(spark, folder))
    valid, invalid = val.quarantine(validated)
    out_dir = out_dir or new_run_dir(spark, "request_quarantine")
    quarantined = invalid.select("request_id", "received_at", "account_id", "body", "errors")
    write_parquet(quarantined, f"{out_dir}/quarantine")
    write_parquet(valid.select("request_id", "received_at", "account_id", "body"), f"{out_dir}/scoring_input")
    return spark.read.parquet(f"{out_dir}/quarantine")


def request_retry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids received more than once, and whether the retries carried different bodies.

    Bodies are compared by their SHA-256 digest, so the shuffle carries 32
    bytes per row instead of bodies of kilobytes; a null body is one value.
    """
    df = requests(spark, folder).withColumn("_digest", F.coalesce(F.sha2(F.col("body"), 256), F.lit("null")))
    df = df.withColumn("_digest", F.when(F.col("body").isNull(), F.lit("<null>")).otherwise(F.col("_digest")))
    agg = df.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("_digest").alias("distinct_bodies"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.filter(F.col("receipts") >= 2).select(
        "request_id", "receipts", "distinct_bodies", "first_received_at", "last_received_at",
        (F.col("distinct_bodies") > 1).alias("conflicting"),
    )


REQUEST_RETRY_CONFLICTS_SQL = """
SELECT request_id, count(*)::BIGINT AS receipts,
  (count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_bodies,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM scoring_requests GROUP BY request_id HAVING count(*) >= 2
"""


def missing_from_log(received: DataFrame, log: DataFrame) -> DataFrame:
    """Valid first receipts, parsed, of requests whose id is not in ``log``."""
    first = earliest_per_key(received, ["request_id"], ["received_at"])
    valid = val.parse_and_validate(first).filter(F.col("valid"))
    # Distinct ids first: repeats of one id collapse map-side instead of meeting in one join task.
    return valid.join(log.select("request_id").distinct(), "request_id", "left_anti")


def unlogged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid first receipts of requests whose id never reached the prediction log."""
    missing = missing_from_log(requests(spark, folder), read_table(spark, folder, "prediction_log"))
    return missing.select("request_id", "received_at", "account_id")


def transaction_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct transaction flagged valid or invalid with the names of its failing fields."""
    txns = distinct_by(transactions(spark, folder), ["txn_id"])
    return val.validate_transactions(txns).select("txn_id", "valid", "errors")


TRANSACTION_VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
e AS (
  SELECT txn_id, list_filter([
    CASE WHEN amount IS NULL OR isnan(amount) OR amount <= 0 OR amount > 50000 THEN 'amount' END,
    CASE WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'hour' END,
    CASE WHEN day_of_week IS NULL OR day_of_week NOT BETWEEN 0 AND 6 THEN 'day_of_week' END,
    CASE WHEN merchant_category IS NULL
      OR merchant_category NOT IN ('grocery', 'restaurant', 'retail', 'online', 'travel') THEN 'merchant_category' END
  ], lambda x: x IS NOT NULL) AS errors FROM d
)
SELECT txn_id, len(errors) = 0 AS valid, errors FROM e
"""


def validation_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The eight named batch data-quality checks over all stored transaction rows, with the suite summary."""
    return val.validation_suite(transactions(spark, folder))


VALIDATION_SUITE_SQL = """
WITH a AS (
  SELECT count(*) AS rows,
    count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS amount_n,
    count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount NOT BETWEEN 0.01 AND 50000) AS amount_out,
    count(hour) AS hour_n, count(*) FILTER (WHERE hour NOT BETWEEN 0 AND 23) AS hour_out,
    count(day_of_week) AS day_n, count(*) FILTER (WHERE day_of_week NOT BETWEEN 0 AND 6) AS day_out,
    count(merchant_category) AS cat_n,
    count(*) FILTER (WHERE merchant_category NOT IN ('grocery', 'restaurant', 'retail', 'online', 'travel')) AS cat_out
  FROM transactions
),
c AS (
  SELECT 1 AS position, 'amount_not_null' AS "check", rows - amount_n = 0 AS success, rows - amount_n AS unexpected, rows AS checked FROM a
  UNION ALL SELECT 2, 'amount_range', amount_n = 0 OR (amount_n - amount_out)::DOUBLE / amount_n >= 0.99, amount_out, amount_n FROM a
  UNION ALL SELECT 3, 'hour_not_null', rows - hour_n = 0, rows - hour_n, rows FROM a
  UNION ALL SELECT 4, 'hour_range', hour_out = 0, hour_out, hour_n FROM a
  UNION ALL SELECT 5, 'day_of_week_not_null', rows - day_n = 0, rows - day_n, rows FROM a
  UNION ALL SELECT 6, 'day_range', day_out = 0, day_out, day_n FROM a
  UNION ALL SELECT 7, 'merchant_category_not_null', rows - cat_n = 0, rows - cat_n, rows FROM a
  UNION ALL SELECT 8, 'category_valid', cat_out = 0, cat_out, cat_n FROM a
)
SELECT position, "check", success, unexpected::BIGINT AS unexpected, checked::BIGINT AS checked,
  (sum(success::INT) OVER ())::INT AS passed, 8 AS total, sum(success::INT) OVER () = 8 AS suite_success,
  (sum(success::INT) OVER ())::DOUBLE / 8 AS pass_rate
FROM c
"""


def request_checks_cte(source: str) -> str:
    """DuckDB CTEs that parse and validate requests of ``source`` with DuckDB's JSON functions; the last is ``e``."""
    return REQUEST_CHECKS_TEMPLATE.replace("{source}", source)


# DuckDB: requests parsed and validated field by field (a CTE chain ending in ``e``).
REQUEST_CHECKS_TEMPLATE = r"""
r AS (
  SELECT request_id, received_at, account_id, body,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
  FROM {source}
),
t AS (
  SELECT *,
    CASE WHEN ok THEN json_type(body, '$.amount') END AS ta,
    CASE WHEN ok THEN json_type(body, '$.hour') END AS th,
    CASE WHEN ok THEN json_type(body, '$.day_of_week') END AS td,
    CASE WHEN ok THEN json_type(body, '$.merchant_category') END AS tc,
    CASE WHEN ok THEN json_extract_string(body, '$.amount') END AS sa,
    CASE WHEN ok THEN json_extract_string(body, '$.hour') END AS sh,
    CASE WHEN ok THEN json_extract_string(body, '$.day_of_week') END AS sd,
    CASE WHEN ok THEN json_extract_string(body, '$.merchant_category') END AS sc
  FROM r
),
v AS (
  SELECT *,
    CASE WHEN ta IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(sa AS DOUBLE)
         WHEN ta = 'VARCHAR' AND regexp_full_match(sa, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
           THEN TRY_CAST(trim(sa) AS DOUBLE) END AS amount,
    ta IS NOT NULL AND ta <> 'NULL' AND ta NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      AND NOT (ta = 'VARCHAR' AND (regexp_full_match(sa, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                                   OR regexp_full_match(lower(sa), '\s*[+-]?nan\s*'))) AS amount_bad,
    CASE WHEN th IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (th = 'VARCHAR'
           AND regexp_full_match(sh, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'))
         THEN TRY_CAST(trim(sh) AS DOUBLE) END AS hour_num,
    CASE WHEN td IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (td = 'VARCHAR'
           AND regexp_full_match(sd, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'))
         THEN TRY_CAST(trim(sd) AS DOUBLE) END AS day_num
  FROM t
),
w AS (
  SELECT *,
    CASE WHEN hour_num = floor(hour_num) THEN hour_num::BIGINT END AS hour,
    th IS NOT NULL AND th <> 'NULL' AND (hour_num IS NULL OR hour_num <> floor(hour_num)) AS hour_bad,
    CASE WHEN day_num = floor(day_num) THEN day_num::BIGINT END AS day_of_week,
    td IS NOT NULL AND td <> 'NULL' AND (day_num IS NULL OR day_num <> floor(day_num)) AS day_bad,
    CASE WHEN tc = 'VARCHAR' THEN sc END AS merchant_category,
    tc IS NOT NULL AND tc <> 'NULL' AND tc <> 'VARCHAR' AS cat_bad
  FROM v
),
named AS (
  SELECT *,
    CASE ta WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'str' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict'
      WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS na,
    CASE th WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'str' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict'
      WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS nh,
    CASE td WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'str' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict'
      WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS nd,
    CASE tc WHEN 'BOOLEAN' THEN 'bool' WHEN 'VARCHAR' THEN 'str' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'dict'
      WHEN 'DOUBLE' THEN 'float' ELSE 'int' END AS nc
  FROM w
),
e AS (
  SELECT request_id, received_at, account_id, body, merchant_category, list_filter([
    CASE WHEN amount_bad THEN 'amount must be a number (got ' || na || ')'
         WHEN amount IS NULL THEN 'amount is required'
         WHEN amount <= 0 THEN 'amount must be positive'
         WHEN amount > 50000 THEN format('amount exceeds maximum allowed value of 50,000 (got {:,.2f})', amount) END,
    CASE WHEN hour_bad THEN 'hour must be an integer (got ' || CASE WHEN th = 'VARCHAR' THEN 'str' WHEN th IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'float' ELSE nh END || ')'
         WHEN hour IS NULL THEN 'hour is required'
         WHEN hour NOT BETWEEN 0 AND 23 THEN 'hour must be between 0 and 23 (got ' || hour || ')' END,
    CASE WHEN day_bad THEN 'day_of_week must be an integer (got ' || CASE WHEN td = 'VARCHAR' THEN 'str' WHEN td IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN 'float' ELSE nd END || ')'
         WHEN day_of_week IS NULL THEN 'day_of_week is required'
         WHEN day_of_week NOT BETWEEN 0 AND 6
           THEN 'day_of_week must be between 0 (Monday) and 6 (Sunday) (got ' || day_of_week || ')' END,
    CASE WHEN cat_bad THEN 'merchant_category must be a string (got ' || nc || ')'
         WHEN merchant_category IS NULL THEN 'merchant_category is required'
         WHEN merchant_category NOT IN ('grocery', 'online', 'restaurant', 'retail', 'travel')
           THEN 'merchant_category must be one of [''grocery'', ''online'', ''restaurant'', ''retail'', ''travel''] (got '''
                || merchant_category || ''')' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM named
)
"""

REQUEST_VALIDATE_SQL = f"""
WITH {request_checks_cte("scoring_requests")}
SELECT request_id, received_at, len(errors) = 0 AS valid, errors FROM e
"""

REQUEST_QUARANTINE_SQL = f"""
WITH {request_checks_cte("scoring_requests")}
SELECT request_id, received_at, account_id, body, errors FROM e WHERE len(errors) > 0
"""

UNLOGGED_REQUESTS_SQL = f"""
WITH first_requests AS (
  SELECT * FROM scoring_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
{request_checks_cte("first_requests")}
SELECT request_id, received_at, account_id FROM e
WHERE len(errors) = 0 AND request_id NOT IN (SELECT request_id FROM prediction_log)
"""

REQUEST_PARSE_SQL = f"""
WITH {request_checks_cte("scoring_requests")}
SELECT request_id, received_at, account_id, ok AS body_ok, amount, hour::INT AS hour, day_of_week::INT AS day_of_week,
  merchant_category,
  list_filter([CASE WHEN amount_bad THEN 'amount' END, CASE WHEN hour_bad THEN 'hour' END,
               CASE WHEN day_bad THEN 'day_of_week' END, CASE WHEN cat_bad THEN 'merchant_category' END],
              lambda x: x IS NOT NULL) AS bad_fields
FROM named
"""


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the accounts and merchant categories of all transactions have stored features; one row per check."""
    txns = distinct_by(read_table(spark, folder, "transactions").select("txn_id", "account_id", "merchant_category"), ["txn_id"])
    accounts = read_table(spark, folder, "account_features").select("account_id")
    categories = read_table(spark, folder, "merchant_features").select("merchant_category")
    return val.expect_in_table(txns, "account_id", accounts, "account_has_features").unionByName(
        val.expect_in_table(txns, "merchant_category", categories, "category_has_features")
    )


FEATURE_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) account_id, merchant_category FROM transactions),
n AS (
  SELECT 'account_has_features' AS "check", count(account_id) AS checked,
    count(account_id) FILTER (WHERE account_id NOT IN (SELECT account_id FROM account_features)) AS unexpected FROM t
  UNION ALL
  SELECT 'category_has_features', count(merchant_category),
    count(merchant_category) FILTER (WHERE merchant_category NOT IN (SELECT merchant_category FROM merchant_features)) FROM t
)
SELECT "check", unexpected = 0 AS success, unexpected::BIGINT AS unexpected, checked::BIGINT AS checked FROM n
"""
