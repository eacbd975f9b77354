"""Ratio functions that handle zero and null denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.arguments import ColumnOrName, as_column


def safe_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`, or 0 if the denominator is 0 or null."""
    return F.coalesce(
        F.try_divide(as_column(numerator) * 100.0, as_column(denominator)), F.lit(0.0)
    )
