"""Scalar column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels for weekday numbers 0..6, Monday first.
WEEKDAY_LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value, as null is."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Half-up rounding on the decimal form of the value (Spark ``round``)."""
    return F.round(_col(c), scale)


def exact_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded half-up to ``scale`` decimals exactly.

    Computed in integers as ``floor((2 * 10^scale * 100 * part + whole) / (2 * whole))``
    so that a tie such as 12.345 rounds up instead of on its nearest binary
    double. Null when ``whole`` is zero.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    unit = 10**scale
    num = part * F.lit(200 * unit) + whole
    den = whole * F.lit(2)
    quotient = (num - F.pmod(num, den)) / den
    return F.when(whole != 0, quotient / F.lit(float(unit)))


def exact_ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` for non-negative integers, rounded half-up to ``scale`` decimals exactly."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    unit = 10**scale
    top = num * F.lit(2 * unit) + den
    bottom = den * F.lit(2)
    return F.when(den != 0, ((top - F.pmod(top, bottom)) / bottom) / F.lit(float(unit)))


def standin_score(txn_id: Column | str = "txn_id", label: Column | str = "is_fraud") -> Column:
    """A deterministic stand-in fraud score for evaluating metrics without a model.

    ``(60 * (txn_id mod 101) + 100 * label * (txn_id mod 5)) / 10000`` as a double;
    positives score higher on average, so rank metrics are informative.
    """
    t, y = _col(txn_id), _col(label)
    return (F.lit(60) * (t % 101) + F.lit(100) * y * (t % 5)).cast("double") / F.lit(10000.0)


def threshold_grid_value(i: Column | str, lo: float = 0.01, hi: float = 0.99, points: int = 99) -> Column:
    """The i-th of ``points`` evenly spaced decision thresholds from lo to hi, in double arithmetic."""
    step = (hi - lo) / (points - 1)
    return _col(i).cast("double") * F.lit(step) + F.lit(lo)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 text with six fraction digits and an explicit UTC offset."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def weekday_label(day: Column | str) -> Column:
    """Weekday number 0..6 (Monday = 0) to its short label."""
    return F.get(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), _col(day))


def parse_utc(text: Column | str, fmt: str | None = None) -> Column:
    """Text to a UTC instant; with ANSI mode on, malformed text fails the job instead of becoming null."""
    return F.to_timestamp(_col(text), fmt) if fmt else F.to_timestamp(_col(text))


def time_offset(end: Column | str, days: int = 0, seconds: Column | int = 0) -> Column:
    """``end - days + seconds``: an instant moved back by whole days and forward by seconds."""
    secs = _col(seconds) if isinstance(seconds, Column) else F.lit(seconds)
    back = F.make_dt_interval(F.lit(days), F.lit(0), F.lit(0), F.lit(0))
    return _col(end) - back + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def drift_stats_json(drifted: Column | str = "drifted_columns", stats: Column | str = "column_stats") -> Column:
    """The drifted-column list and the per-column statistics map as one JSON text."""
    return F.to_json(F.struct(_col(drifted).alias("drifted_columns"), _col(stats).alias("column_stats")))


# Schema of the JSON text written by ``drift_stats_json``.
DRIFT_STATS_JSON_SCHEMA = (
    "drifted_columns ARRAY<STRING>, column_stats MAP<STRING, STRUCT<ks_statistic: DOUBLE, p_value: DOUBLE>>"
)


def drift_stats_from_json(text: Column | str) -> Column:
    """Read back the struct written by ``drift_stats_json``."""
    return F.from_json(_col(text), DRIFT_STATS_JSON_SCHEMA)


def stable_request_id(*keys: Column | str) -> Column:
    """A request id derived from a stable source key, so replays and retries map to the same id."""
    parts = [F.coalesce(_col(k).cast("string"), F.lit("")) for k in keys]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def with_row_values(df, one_row) -> "DataFrame":
    """Add the columns of a one-row DataFrame (an aggregate) to every row of ``df`` as literals.

    The single row is computed once and reaches the driver; the values then
    travel inside the plan, so no join with the one-row table is needed.
    An empty ``one_row`` gives nulls.
    """
    row = one_row.first()
    out = df
    for field in one_row.schema.fields:
        value = row[field.name] if row is not None else None
        out = out.withColumn(field.name, F.lit(value).cast(field.dataType))
    return out
