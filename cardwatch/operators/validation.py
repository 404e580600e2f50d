"""Parsing and validation of scoring requests and stored transactions.

Request bodies are parsed with Spark's VARIANT type (``try_parse_json``), so
the JSON type of every field is known without a Python parser: a field can be
told apart as missing, null, number, text, boolean, array or object. Field
rules yield at most one error per field, in field order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The model's merchant categories: the values a request may carry (case-sensitive, untrimmed).
MERCHANT_CATEGORIES = ["grocery", "online", "restaurant", "retail", "travel"]

# Field limits of a scoring request.
AMOUNT_MAX = 50000.0
HOUR_RANGE = (0, 23)
WEEKDAY_RANGE = (0, 6)

# Batch checks: an amount range met by at least 99% of values passes.
BATCH_AMOUNT_RANGE = (0.01, 50000.0)
BATCH_AMOUNT_MOSTLY = 0.99

REQUEST_FIELDS = ["amount", "hour", "day_of_week", "merchant_category"]
_HELPERS = [*[f"_{f}_type" for f in REQUEST_FIELDS], "_hour_given", "_day_of_week_given"]

# Text that reads as a number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NAN_TEXT = r"^\s*[+-]?(?i)nan\s*$"


def materialize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``cols`` once per row and expose them as plain columns.

    The columns pass through a one-row generator. A filter on them can then
    not be pushed below it by substituting their (costly) expressions into
    the predicate, which would evaluate every JSON extraction many times.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols]))))


def _json_type_name(kind: Column) -> Column:
    """Python-style type name of a JSON value from its variant schema."""
    return (
        F.when(kind == "BOOLEAN", F.lit("bool"))
        .when(kind == "STRING", F.lit("str"))
        .when(kind == "BIGINT", F.lit("int"))
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"), F.lit("float"))
        .when(kind.startswith("ARRAY"), F.lit("list"))
        .when(kind.startswith("OBJECT"), F.lit("dict"))
        .otherwise(F.lower(kind))
    )


def _is_number_kind(kind: Column) -> Column:
    return (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse JSON bodies into typed ``amount``, ``hour``, ``day_of_week`` and ``merchant_category``.

    Adds ``body_ok`` (the body is a JSON object), the four typed values and
    ``bad_fields`` (fields present with a wrong type, in field order) plus
    ``_<field>_type`` columns naming the JSON type of each wrong value and
    ``_<field>_given`` columns with the integers as sent.
    Missing fields and JSON nulls give nulls and are not bad. Numbers may come
    as text; whole numbers such as 14.0 are accepted as integers; NaN text is
    missing.
    """
    # Of a repeated key the last value counts, as in most JSON readers; without this setting the whole body is rejected.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.expr(f"try_parse_json(`{body}`)")
    parsed = df.withColumn("_v", v)
    ok = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("body_ok", ok)
    cols: dict[str, Column] = {}
    for f in REQUEST_FIELDS:
        fv = F.expr(f"variant_get(_v, '$.{f}')")
        parsed = parsed.withColumn(f"_{f}_v", F.when(F.col("body_ok"), fv))
        parsed = parsed.withColumn(f"_{f}_kind", F.expr(f"schema_of_variant(_{f}_v)"))

    def text_of(f: str) -> Column:
        return F.expr(f"try_variant_get(_{f}_v, '$', 'string')")

    # amount: a number, or text holding one; NaN text counts as missing.
    kind = F.col("_amount_kind")
    text = text_of("amount")
    number_text = text.rlike(_NUMBER_TEXT)
    nan_text = text.rlike(_NAN_TEXT)
    cols["amount"] = (
        F.when(_is_number_kind(kind), F.expr("try_variant_get(_amount_v, '$', 'double')"))
        .when((kind == "STRING") & number_text, F.trim(text).cast("double"))
    )
    amount_bad = kind.isNotNull() & (kind != "VOID") & ~_is_number_kind(kind) & ~((kind == "STRING") & (number_text | nan_text))

    # hour and day_of_week: integers, whole numbers, or text of either.
    int_bad: dict[str, Column] = {}
    for f in ("hour", "day_of_week"):
        kind = F.col(f"_{f}_kind")
        text = text_of(f)
        as_decimal = (
            F.when(_is_number_kind(kind), F.expr(f"try_variant_get(_{f}_v, '$', 'decimal(38,10)')"))
            .when((kind == "STRING") & text.rlike(_NUMBER_TEXT), F.trim(text).try_cast("decimal(38,10)"))
        )
        # The decimal is rounded, so the text decides whether there is a fraction.
        fraction = text.rlike(r"^[^eE]*\.0*[1-9][^eE]*$")
        whole = as_decimal.isNotNull() & (as_decimal == F.floor(as_decimal)) & ~fraction
        # What an int cannot hold is far outside every domain: it stays at the nearest int and fails there, reported as given.
        near = F.least(F.greatest(as_decimal, F.lit(-(2**31))), F.lit(2**31 - 1))
        cols[f] = F.when(whole, near.cast("int"))
        parsed = parsed.withColumn(f"_{f}_given", F.when(whole, F.floor(as_decimal).cast("string")))
        present = kind.isNotNull() & (kind != "VOID")
        int_bad[f] = present & ~whole
    # merchant_category: a JSON string, unchanged.
    kind = F.col("_merchant_category_kind")
    cols["merchant_category"] = F.when(kind == "STRING", text_of("merchant_category"))
    category_bad = kind.isNotNull() & (kind != "VOID") & (kind != "STRING")

    bad = {"amount": amount_bad, "hour": int_bad["hour"], "day_of_week": int_bad["day_of_week"], "merchant_category": category_bad}
    out = parsed
    for f in REQUEST_FIELDS:
        out = out.withColumn(f, cols[f]).withColumn(f"_{f}_bad", F.coalesce(bad[f], F.lit(False)))
    out = out.withColumn(
        "bad_fields",
        F.array_compact(F.array(*[F.when(F.col(f"_{f}_bad"), F.lit(f)) for f in REQUEST_FIELDS])),
    )
    for f in REQUEST_FIELDS:
        kind = F.col(f"_{f}_kind")
        # A fraction sent for an integer field is reported as a float.
        out = out.withColumn(f"_{f}_type", F.when(F.col(f"_{f}_bad"), _json_type_name(kind)))
    drop = ["_v"] + [c for f in REQUEST_FIELDS for c in (f"_{f}_v", f"_{f}_kind", f"_{f}_bad")]
    parsed_cols = ["body_ok", *REQUEST_FIELDS, "bad_fields", *_HELPERS]
    return materialize_columns(out.drop(*drop), parsed_cols)


def _python_list_text(values: Sequence[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


def validate_requests(parsed: DataFrame, categories: Sequence[str] = MERCHANT_CATEGORIES) -> DataFrame:
    """Add ``errors`` (at most one per field, in field order) and ``valid`` to parsed requests.

    For each field the first failing rule wins: missing, then wrong type, then
    outside the domain. A body that is not an object misses all four fields.
    """
    categories = sorted(categories)
    allowed = _python_list_text(categories)
    a, h, d, c = (F.col(x) for x in REQUEST_FIELDS)
    amount_err = (
        F.when(a.isNull() & F.col("_amount_type").isNull(), F.lit("amount is required"))
        .when(F.col("_amount_type").isNotNull(), F.format_string("amount must be a number (got %s)", F.col("_amount_type")))
        .when(a <= 0, F.lit("amount must be positive"))
        .when(
            a > F.lit(AMOUNT_MAX),
            F.format_string("amount exceeds maximum allowed value of 50,000 (got %s)", F.format_number(a, 2)),
        )
    )

    def int_err(col: Column, name: str, lo: int, hi: int, domain: str) -> Column:
        t = F.col(f"_{name}_type")
        return (
            F.when(col.isNull() & t.isNull(), F.lit(f"{name} is required"))
            .when(t.isNotNull(), F.format_string(f"{name} must be an integer (got %s)", t))
            .when((col < lo) | (col > hi), F.format_string(domain, F.col(f"_{name}_given")))
        )

    hour_err = int_err(h, "hour", *HOUR_RANGE, "hour must be between 0 and 23 (got %s)")
    day_err = int_err(d, "day_of_week", *WEEKDAY_RANGE, "day_of_week must be between 0 (Monday) and 6 (Sunday) (got %s)")
    cat_type = F.col("_merchant_category_type")
    cat_err = (
        F.when(c.isNull() & cat_type.isNull(), F.lit("merchant_category is required"))
        .when(cat_type.isNotNull(), F.format_string("merchant_category must be a string (got %s)", cat_type))
        .when(~c.isin(*categories), F.format_string(f"merchant_category must be one of {allowed} (got '%s')", c))
    )
    errors = F.array_compact(F.array(amount_err, hour_err, day_err, cat_err))
    checked = parsed.withColumn("errors", errors)
    return materialize_columns(checked, ["errors"]).withColumn("valid", F.size("errors") == 0)


def parse_and_validate(requests: DataFrame, categories: Sequence[str] = MERCHANT_CATEGORIES) -> DataFrame:
    """``parse_requests`` then ``validate_requests``; drops the helper columns."""
    out = validate_requests(parse_requests(requests), categories)
    return out.drop(*_HELPERS)


def quarantine(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, invalid); invalid rows keep their input and errors."""
    return validated.filter(F.col("valid")), validated.filter(~F.col("valid"))


def validate_transactions(df: DataFrame, categories: Sequence[str] = MERCHANT_CATEGORIES) -> DataFrame:
    """Add ``errors`` (names of failing fields, in field order) and ``valid`` to typed transactions.

    NaN amounts are missing. A field fails when missing or outside its domain:
    amount in (0, 50000], hour in 0..23, weekday in 0..6, category exactly one
    of the allowed names.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    checks = [
        ("amount", amount.isNull() | (amount <= 0) | (amount > F.lit(AMOUNT_MAX))),
        ("hour", F.col("hour").isNull() | ~F.col("hour").between(*HOUR_RANGE)),
        ("day_of_week", F.col("day_of_week").isNull() | ~F.col("day_of_week").between(*WEEKDAY_RANGE)),
        ("merchant_category", F.col("merchant_category").isNull() | ~F.col("merchant_category").isin(*categories)),
    ]
    errors = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


@dataclass(frozen=True)
class Expectation:
    """A named batch check: how many values it examines, how many are unexpected, and when it passes."""

    name: str
    checked: Column
    unexpected: Column
    mostly: float = 1.0

    def success(self, checked: Column, unexpected: Column) -> Column:
        """Pass when no value is examined, or the share of expected values is at least ``mostly``."""
        if self.mostly >= 1.0:
            return unexpected == 0
        inside = (checked - unexpected).cast("double")
        return (checked == 0) | (inside / checked >= F.lit(self.mostly))


def expect_not_null(name: str, col: Column) -> Expectation:
    """Every row has a value (NaN counts as missing when ``col`` maps it to null)."""
    return Expectation(name, F.count(F.lit(1)), F.count_if(col.isNull()))


def expect_between(name: str, col: Column, lo, hi, mostly: float = 1.0) -> Expectation:
    """Values lie in [lo, hi] (inclusive) for at least a ``mostly`` share of the non-null values."""
    return Expectation(name, F.count(col), F.count_if(col.isNotNull() & ~col.between(lo, hi)), mostly)


def expect_in_set(name: str, col: Column, values: Sequence) -> Expectation:
    """Every non-null value is one of ``values`` (exact match)."""
    return Expectation(name, F.count(col), F.count_if(col.isNotNull() & ~col.isin(*values)))


def expect_in_table(df: DataFrame, col: str, allowed: DataFrame, name: str = "in_table", mostly: float = 1.0) -> DataFrame:
    """Check the non-null values of ``col`` against the first column of ``allowed``, a vocabulary of any size.

    Equal values are counted before the join, so a frequent value costs no more than a rare one and
    neither side needs to fit in memory. Repeats and nulls in ``allowed`` do not matter; a NaN is a value.
    Returns one row: the check's name, success, and the unexpected and checked counts.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    known = allowed.select(F.col(allowed.columns[0]).alias("_value")).distinct().withColumn("_known", F.lit(True))
    none = F.lit(0).cast("long")
    found = counts.join(known, "_value", "left").agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), none).alias("unexpected"),
        F.coalesce(F.sum("_rows"), none).alias("checked"),
    )
    rule = Expectation(name, F.col("checked"), F.col("unexpected"), mostly)
    return found.select(F.lit(name).alias("check"), rule.success(rule.checked, rule.unexpected).alias("success"), "unexpected", "checked")


def transaction_expectations(categories: Sequence[str] = MERCHANT_CATEGORIES) -> list[Expectation]:
    """The eight batch checks of stored transactions, in order. NaN amounts count as missing."""
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    lo, hi = BATCH_AMOUNT_RANGE
    return [
        expect_not_null("amount_not_null", amount),
        expect_between("amount_range", amount, lo, hi, BATCH_AMOUNT_MOSTLY),
        expect_not_null("hour_not_null", F.col("hour")),
        expect_between("hour_range", F.col("hour"), *HOUR_RANGE),
        expect_not_null("day_of_week_not_null", F.col("day_of_week")),
        expect_between("day_range", F.col("day_of_week"), *WEEKDAY_RANGE),
        expect_not_null("merchant_category_not_null", F.col("merchant_category")),
        expect_in_set("category_valid", F.col("merchant_category"), categories),
    ]


def validation_suite(df: DataFrame, checks: Sequence[Expectation] | None = None) -> DataFrame:
    """Run ``checks`` (default: the eight transaction checks) in one aggregation pass; one row per check.

    Each row has the check's position, name, success, unexpected and checked
    counts, plus the suite's passed and total counts, overall success and
    pass rate (0.0 with no checks).
    """
    checks = list(checks) if checks is not None else transaction_expectations()
    total = len(checks)
    if not total:
        schema = ("position INT, check STRING, success BOOLEAN, unexpected BIGINT, checked BIGINT, passed INT, "
                  "total INT, suite_success BOOLEAN, pass_rate DOUBLE")
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(checks):
        aggs += [c.checked.alias(f"_n{i}"), c.unexpected.alias(f"_u{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c.name).alias("check"),
            c.success(F.col(f"_n{i}"), F.col(f"_u{i}")).alias("success"),
            F.col(f"_u{i}").cast("long").alias("unexpected"),
            F.col(f"_n{i}").cast("long").alias("checked"),
        )
        for i, c in enumerate(checks)
    ])
    with_checks = agg.select(rows.alias("_checks"))
    passed = F.aggregate("_checks", F.lit(0), lambda acc, x: acc + F.when(x["success"], 1).otherwise(0))
    return with_checks.select(F.inline("_checks"), passed.alias("passed")).select(
        "position",
        "check",
        "success",
        "unexpected",
        "checked",
        F.col("passed").cast("int").alias("passed"),
        F.lit(total).alias("total"),
        (F.col("passed") == total).alias("suite_success"),
        (F.col("passed") / F.lit(float(total))).alias("pass_rate"),
    )
