"""Customer order analytics. All functions expect orders with a non-null order date.

Orders are aggregated to one row per customer and day or month before any window is applied,
so the window partition for a skewed customer key is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.trends import latest_order_time
from orderloom.functions import (
    calendar_day,
    days_between,
    month_end_of_index,
    month_index,
    safe_percent,
)
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.reports.views import customer_volume
from orderloom.workspace import materialize


def customer_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order counts, last activity and longest order gap per customer, including those with no orders."""
    daily_counts = orders.groupBy(
        "customer_id", calendar_day("order_date").alias("day")
    ).agg(
        F.count("*").alias("volume"),
        F.count_if(F.col("shipped_date").isNull()).alias("undelivered"),
    )
    gap_days = days_between(
        F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    activity = (
        daily_counts.withColumn("gap", gap_days)
        .groupBy("customer_id")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("undelivered").alias("undelivered"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    return customers.join(activity, "customer_id", "left").select(
        "customer_id",
        "company_name",
        F.coalesce("volume", F.lit(0)).alias("volume"),
        F.coalesce("undelivered", F.lit(0)).alias("undelivered"),
        "first_day",
        "last_day",
        days_between("last_day", latest_order_time(orders)).alias("days_idle"),
        "longest_gap_days",
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    active_months = (
        orders.where(F.col("customer_id").isNotNull())
        .select("customer_id", month_index("order_date").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    counts = active_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers")
    )
    # Every customer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts.select(
        month_end_of_index("cohort").alias("cohort_month_end"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "active_customers",
        safe_percent("active_customers", cohort_size).alias("retention_pct"),
    )


def customer_concentration(orders: DataFrame) -> DataFrame:
    """Rank all customer names by volume and compute their cumulative percentage of orders."""
    volumes = materialize(customer_volume(orders))
    ranking = (
        OrderedGroups.of(
            volumes.withColumn("most_first", -F.col("volume")),
            [],
            ["most_first", "company_name"],
        )
        .with_running_total("position", F.lit(1))
        .with_running_total("cumulative", F.col("volume"))
    )
    cumulative_pct = safe_percent("cumulative", volumes.agg(F.sum("volume")).scalar())
    return ranking.rows().select(
        "company_name", "volume", "position", cumulative_pct.alias("cumulative_pct")
    )
