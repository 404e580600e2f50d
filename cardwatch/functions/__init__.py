"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cardwatch.functions.columns import (
    exact_percent,
    exact_ratio,
    iso_utc_text,
    nan_to_null,
    round_half_up,
    standin_score,
    threshold_grid_value,
    utc_date,
    weekday_label,
)

__all__ = [
    "exact_percent",
    "exact_ratio",
    "iso_utc_text",
    "nan_to_null",
    "round_half_up",
    "standin_score",
    "threshold_grid_value",
    "utc_date",
    "weekday_label",
]
