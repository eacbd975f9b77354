"""Order volume and shipping lead-time trends.

Windows run on pre-aggregated daily or monthly counts, so partition size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import days_between, month_end, month_end_of_index, month_index
from orderloom.reports.views import count_orders_by


def lead_time_days() -> Column:
    """Return calendar days from order to shipment; negative if the ship date precedes the order date."""
    return days_between("order_date", "shipped_date")


def latest_order_time(orders: DataFrame) -> Column:
    """Return the latest order date, used as the as-of date so that age calculations are reproducible."""
    return orders.agg(F.max("order_date")).scalar()


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return monthly volume, growth rates and a trailing 12-month total, zero-filling months with no orders."""
    monthly_counts = count_orders_by(
        orders, month_index("order_date").alias("counted_month")
    )
    month = F.col("counted_month")
    fill_end_month = F.coalesce(F.lead(month).over(Window.orderBy(month)) - 1, month)
    month_spine = monthly_counts.withColumn("until", fill_end_month).withColumn(
        "month", F.explode(F.sequence(month, "until"))
    )
    filled_counts = month_spine.select(
        "month",
        F.when(F.col("month") == month, F.col("volume")).otherwise(0).alias("volume"),
    )

    month_window = Window.orderBy("month")

    def growth_pct(lag_months: int) -> Column:
        previous_volume = F.lag("volume", lag_months).over(month_window)
        return F.try_divide(
            (F.col("volume") - previous_volume) * 100.0, previous_volume
        )

    return filled_counts.select(
        month_end_of_index("month").alias("month_end"),
        "volume",
        growth_pct(1).alias("month_growth_pct"),
        growth_pct(12).alias("year_growth_pct"),
        F.sum("volume").over(month_window.rowsBetween(-11, 0)).alias("trailing_volume"),
    )


def shipping_lead_times(orders: DataFrame) -> DataFrame:
    """Compute exact lead-time statistics per order month from a histogram with one-day bins."""
    histogram = count_orders_by(
        orders,
        month_end("order_date").alias("month_end"),
        lead_time_days().alias("days"),
    )
    days = F.col("days")

    def count_orders_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("volume")).otherwise(0))

    month_window = Window.partitionBy("month_end")
    valid_count = count_orders_if(days >= 0)
    cumulative_histogram = histogram.withColumns(
        {
            "up_to": valid_count.over(month_window.orderBy(days)),
            "all": valid_count.over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when((days >= 0) & (F.col("up_to") * 100 >= F.col("all") * percent), days)
        )

    return cumulative_histogram.groupBy("month_end").agg(
        count_orders_if(days.isNull()).alias("undelivered"),
        count_orders_if(days < 0).alias("negative"),
        valid_count.alias("measured"),
        F.try_divide(
            F.sum(F.when(days >= 0, days * F.col("volume"))), valid_count
        ).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(F.when(days >= 0, days)).alias("max_days"),
    )
