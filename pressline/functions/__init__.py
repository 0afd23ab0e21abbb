"""Column expressions shared by the preparation steps and the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from pressline.functions.labels import (
    clean_name,
    direction_label,
    joint_direction_label,
    normalize_currency,
    parse_month,
    parse_quarter,
    strip_ws,
    tier_number,
    yes_no,
)
from pressline.functions.numeric import (
    exact_rational_key,
    percent_of_total,
    round_ratio,
)
from pressline.functions.timeutil import (
    days_after,
    epoch_micros,
    month_close,
    quarter_close,
    year_range,
)
from pressline.functions.text import concat_label, trend_items

__all__ = [
    "clean_name",
    "concat_label",
    "days_after",
    "direction_label",
    "epoch_micros",
    "exact_rational_key",
    "joint_direction_label",
    "month_close",
    "normalize_currency",
    "parse_month",
    "parse_quarter",
    "percent_of_total",
    "quarter_close",
    "round_ratio",
    "strip_ws",
    "tier_number",
    "trend_items",
    "year_range",
    "yes_no",
]
