"""Period and status filters shared by all reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import calendar_day, day_literal


def filter_period(
    orders: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter orders to the calendar days from `start` to `end`, inclusive; None means unbounded.

    On a mart partitioned by `order_year`, partitions outside the range are pruned.
    """
    day = calendar_day("order_date")
    if start is not None:
        orders = orders.where(day >= day_literal(start))
    if end is not None:
        orders = orders.where(day <= day_literal(end))
    if "order_year" in orders.columns and (start or end):
        orders = orders.where(
            F.col("order_year").between(
                (start or date.min).year, (end or date.max).year
            )
        )
    return orders


def filter_status(orders: DataFrame, status: str | None = None) -> DataFrame:
    """Filter orders by exact status; None or `schema.ALL_STATUSES` keeps every order."""
    return (
        orders
        if status in (None, schema.ALL_STATUSES)
        else orders.where(F.col("status") == status)
    )


@dataclass(frozen=True)
class ReportFilter:
    """User-selected filter criteria for a report. The defaults match all orders."""

    start: date | None = None
    end: date | None = None
    status: str | None = schema.ALL_STATUSES

    def apply(self, orders: DataFrame) -> DataFrame:
        """Apply the period and status filters to `orders`."""
        return filter_status(filter_period(orders, self.start, self.end), self.status)
