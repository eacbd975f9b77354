"""Employee and team workload and delivery metrics. All functions expect orders with a non-null order date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.trends import latest_order_time
from orderloom.functions import calendar_day, calendar_year, days_between, safe_percent
from orderloom.operators.hierarchy import subtree_totals
from orderloom.reports.views import count_deliveries_by


def employee_yearly_ranking(orders: DataFrame) -> DataFrame:
    """Rank employees by yearly volume, with customer count, delivery rate and prior-year rank."""
    counts = count_deliveries_by(
        orders,
        calendar_year("order_date").alias("order_year"),
        "employee_name",
        "company_name",
    )
    yearly = counts.groupBy("order_year", "employee_name").agg(
        F.sum("volume").alias("volume"),
        F.count("*").alias("customers"),
        safe_percent(F.sum("delivered"), F.sum("volume")).alias("delivered_pct"),
    )
    # The windows below operate on one row per employee and year.
    ranked = yearly.withColumn(
        "volume_rank",
        F.rank().over(Window.partitionBy("order_year").orderBy(F.desc("volume"))),
    )
    prior_year_window = (
        Window.partitionBy("employee_name").orderBy("order_year").rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "previous_rank", F.max("volume_rank").over(prior_year_window)
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Return daily opened and closed order counts and the end-of-day backlog per employee."""

    def build_event(timestamp: Column, is_open_event: bool) -> Column:
        return F.struct(
            calendar_day(timestamp).alias("calendar_day"),
            F.lit(is_open_event).alias("opens"),
        )

    # If the ship date precedes the order date, treat the order as closed on the order date.
    closed_at = F.when(
        F.col("shipped_date").isNotNull(), F.greatest("order_date", "shipped_date")
    )
    events = orders.select(
        "employee_id",
        F.inline(
            F.array(
                build_event(F.col("order_date"), True), build_event(closed_at, False)
            )
        ),
    )
    daily_counts = (
        events.where(F.col("calendar_day").isNotNull())
        .groupBy("employee_id", "calendar_day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("employee_id").orderBy("calendar_day")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    )


def undelivered_aging(orders: DataFrame) -> DataFrame:
    """Bucket each employee's undelivered orders by age in days, as of the latest order date."""
    age = F.col("age")
    age_band = (
        F.when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 365, "91-365")
        .otherwise("366+")
    )
    return (
        orders.where(F.col("shipped_date").isNull())
        .withColumn("age", days_between("order_date", latest_order_time(orders)))
        .groupBy("employee_name", age_band.alias("age_band"))
        .agg(F.count("*").alias("volume"), F.min("order_date").alias("oldest"))
    )


def team_delivery_rollup(employees: DataFrame, orders: DataFrame) -> DataFrame:
    """Roll up order and delivery counts for each employee and their direct and indirect reports."""
    employee_counts = orders.groupBy("employee_id").agg(
        F.count("*").alias("volume"), F.count("shipped_date").alias("delivered")
    )
    members = (
        employees.select(
            "employee_id", "reports_to", F.lit(1).cast("long").alias("members")
        )
        .join(employee_counts, "employee_id", "left")
        .fillna(0, ["volume", "delivered"])
    )
    return subtree_totals(
        members, "employee_id", "reports_to", ["members", "volume", "delivered"]
    ).select(
        "employee_id",
        F.col("total_members").alias("team_size"),
        F.col("volume").alias("own_volume"),
        F.col("total_volume").alias("team_volume"),
        F.col("total_delivered").alias("team_delivered"),
        safe_percent("total_delivered", "total_volume").alias("delivered_pct"),
    )
