"""Dashboard views that compute order counts from filtered or unfiltered mart rows.

Customers and employees are grouped by name, so ids that share a name are merged. All
counts use partial aggregation before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import (
    calendar_day,
    calendar_year,
    format_day,
    month_end,
    safe_percent,
)
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.ordering import top_rows
from orderloom.operators.skew import deterministic_salt

TOP_CUSTOMERS = 10
OLAP_DIMENSIONS = ("order_date", "company_name", "employee_name", "status")

# Pages that end within this many rows use a top-k query; later pages need a full sort.
SHALLOW_PAGE_ROWS = 10_000


def is_delivered() -> Column:
    """Return a predicate that matches mart rows with the delivered status."""
    return F.col("status") == schema.DELIVERED


def count_orders_by(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and count the orders as `volume`."""
    return orders.groupBy(*keys).agg(F.count("*").alias("volume"))


def count_deliveries_by(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Count orders like `count_orders_by`, adding a `delivered` count for each group."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("volume"), F.count_if(is_delivered()).alias("delivered")
    )


def customer_sort_order() -> list[Column]:
    """Return the sort keys for all customer rankings: order count descending, then name ascending."""
    return [F.desc("volume"), F.asc("company_name")]


def date_bounds(orders: DataFrame) -> DataFrame:
    """Return the earliest and latest order dates."""
    return orders.agg(*_date_bound_columns())


def status_values(orders: DataFrame) -> DataFrame:
    """Return the distinct order statuses, sorted."""
    return orders.select("status").distinct().orderBy("status")


def filter_choices(orders: DataFrame) -> DataFrame:
    """Return the status options in menu order, 'all' first, each with the available date range."""
    choices = F.array_prepend(
        F.sort_array(F.collect_set("status")), schema.ALL_STATUSES
    )
    filter_options = orders.agg(choices.alias("choices"), *_date_bound_columns())
    return filter_options.select(
        F.posexplode("choices").alias("place", "status"), "min_date", "max_date"
    ).select(
        "status",
        (F.col("place") + 1).alias("position"),
        "min_date",
        "max_date",
        format_day("min_date").alias("min_label"),
        format_day("max_date").alias("max_label"),
    )


def kpi_columns(volume: Column, day: Column | str) -> list[Column]:
    """Build the KPI aggregate expressions for rows that each represent `volume` orders of one status."""
    total = F.coalesce(F.sum(volume), F.lit(0))
    delivered = F.coalesce(F.sum(F.when(is_delivered(), volume)), F.lit(0))
    return [
        total.alias("total_orders"),
        delivered.alias("delivered"),
        (total - delivered).alias("undelivered"),
        safe_percent(delivered, total).alias("delivered_pct"),
        calendar_year(F.max(day)).alias("last_year"),
    ]


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Return the KPIs as a single row; empty input yields zeros and a null `last_year`."""
    return orders.agg(*kpi_columns(F.lit(1), "order_date"))


def compute_kpis_from_volumes(monthly_volumes: DataFrame) -> DataFrame:
    """Compute the KPI summary from the output of `monthly_volume`, without rescanning the orders."""
    return monthly_volumes.agg(*kpi_columns(F.col("volume"), "month_end"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Return the total order count."""
    return kpi_summary(orders).select("total_orders")


def delivery_counts(orders: DataFrame) -> DataFrame:
    """Count delivered and undelivered orders."""
    return kpi_summary(orders).select("delivered", "undelivered")


def delivery_rate(orders: DataFrame) -> DataFrame:
    """Compute the percentage of orders delivered."""
    return kpi_summary(orders).select("delivered_pct")


def last_activity(orders: DataFrame) -> DataFrame:
    """Return the year of the latest order."""
    return kpi_summary(orders).select("last_year")


def status_share(orders: DataFrame) -> DataFrame:
    """Return the order count and share of the total for each status."""
    return with_share(count_orders_by(orders, "status"))


def with_share(status_volumes: DataFrame) -> DataFrame:
    """Add each status's share of the total; the unpartitioned window holds only one row per status."""
    return status_volumes.withColumn(
        "share", F.col("volume") / F.sum("volume").over(Window.partitionBy())
    )


def monthly_volume(orders: DataFrame, *keys: str) -> DataFrame:
    """Count orders by month, any additional `keys` and status; groups with no orders are omitted."""
    return count_orders_by(
        orders, month_end("order_date").alias("month_end"), *keys, "status"
    )


def customer_volume(orders: DataFrame) -> DataFrame:
    """Count orders by customer name."""
    return count_orders_by(orders, "company_name")


def top_customers(orders: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top `k` customer names by order count, with their rank as `position`."""
    return top_rows(customer_volume(orders), customer_sort_order(), k)


def orders_of_top_customers(orders: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return all orders for the top `k` customer names, broadcasting the names to avoid shuffling orders."""
    top_names = top_customers(orders, k).select("company_name")
    return orders.join(F.broadcast(top_names), "company_name", "left_semi").select(
        *orders.columns
    )


def top_customer_status(orders: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Count orders by status for each of the top `k` customer names in a single pass."""
    top_counts = (
        count_deliveries_by(orders, "company_name")
        .orderBy(*customer_sort_order())
        .limit(k)
    )
    volume_by_status = F.create_map(
        F.lit(schema.DELIVERED),
        "delivered",
        F.lit(schema.UNDELIVERED),
        F.col("volume") - F.col("delivered"),
    )
    return top_counts.select(
        "company_name", F.explode(volume_by_status).alias("status", "volume")
    ).where(F.col("volume") > 0)


def employee_status(orders: DataFrame) -> DataFrame:
    """Count orders by employee name and status."""
    return count_orders_by(orders, "employee_name", "status")


def olap_volume(orders: DataFrame) -> DataFrame:
    """Count orders by exact timestamp, customer, employee and status, without subtotals."""
    return count_orders_by(orders, *OLAP_DIMENSIONS)


def olap_subtotals(orders: DataFrame) -> DataFrame:
    """Count orders by year, customer and employee with all subtotals; null marks a rolled-up dimension.

    The cube expands each input row into eight, so orders are pre-aggregated at the finest grain.
    """
    base_counts = count_deliveries_by(
        orders,
        calendar_year("order_date").alias("order_year"),
        "company_name",
        "employee_name",
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("volume", "delivered"))
    return base_counts.cube("order_year", "company_name", "employee_name").agg(
        *agg_exprs
    )


def order_details(
    orders: DataFrame, limit: int | None = None, offset: int = 0
) -> DataFrame:
    """Return orders newest first with their row number as `position`, skipping the first `offset` rows.

    All other columns break ties, so pages never overlap or skip a row.
    """
    df = orders.select(*schema.MART.names)
    tie_breakers = [name for name in df.columns if name != "order_date"]
    if limit is not None and offset + limit <= SHALLOW_PAGE_ROWS:
        latest_orders = top_rows(
            df, [F.desc("order_date"), *tie_breakers], offset + limit
        )
        page = latest_orders.where(F.col("position") > offset).orderBy("position")
        return page.withColumn("position", F.col("position").cast("long"))
    desc_date_key = F.lit("1970-01-01").cast(schema.TIMESTAMP) - F.col("order_date")
    salted_df = df.withColumns(
        {"_age": desc_date_key, "_scatter": deterministic_salt(df.columns)}
    )
    ordered_groups = OrderedGroups.of(
        salted_df, [], ["_age", *tie_breakers, "_scatter"]
    )
    numbered_df = ordered_groups.with_running_total("position", F.lit(1)).rows()
    page = numbered_df.select("position", *df.columns).where(F.col("position") > offset)
    return (
        page if limit is None else page.where(F.col("position") <= offset + limit)
    ).orderBy("position")


def _date_bound_columns() -> list[Column]:
    return [
        calendar_day(F.min("order_date")).alias("min_date"),
        calendar_day(F.max("order_date")).alias("max_date"),
    ]
