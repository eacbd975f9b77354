"""Column expressions composed of Spark built-in functions, so they benefit from code generation."""

from orderloom.functions.dates import (
    calendar_day,
    calendar_year,
    day_literal,
    days_between,
    format_day,
    month_end,
    month_end_of_index,
    month_index,
    parse_timestamp,
    seconds_between,
)
from orderloom.functions.ratios import safe_percent
from orderloom.functions.text import (
    fold_name,
    full_name,
    normalize_id,
    null_tokens,
    plain_text,
    trim_space,
)

__all__ = [
    "calendar_day",
    "calendar_year",
    "day_literal",
    "days_between",
    "fold_name",
    "format_day",
    "full_name",
    "month_end",
    "month_end_of_index",
    "month_index",
    "normalize_id",
    "null_tokens",
    "parse_timestamp",
    "plain_text",
    "safe_percent",
    "seconds_between",
    "trim_space",
]
