"""Metrics for a table of saved report filters, computed in a single pass over the orders.

Orders are pre-aggregated by day and status, then equi-joined to the filters on month and
status, so the cost of processing orders does not grow with the number of filters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import calendar_day, month_index
from orderloom.operators.ordering import top_per_group
from orderloom.operators.skew import choose_partition_count
from orderloom.operators.skew import lookup
from orderloom.reports.views import (
    TOP_CUSTOMERS,
    customer_sort_order,
    is_delivered,
    kpi_columns,
    count_orders_by,
)

# Months before 1970 are clamped to the first join key and months from 2070 to the last,
# which limits the number of keys generated for an open-ended date range.
_LAST_MONTH_KEY = 100 * 12

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def kpis_per_filter(orders: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each filter; a filter that matches no orders gets zeros."""
    daily_counts = count_orders_by(orders, _order_day(), "status")
    joined = filters.select("filter_id").join(
        _match_filters(daily_counts, filters), "filter_id", "left"
    )
    return joined.groupBy("filter_id").agg(*kpi_columns(F.col("volume"), "day"))


def top_customers_per_filter(
    orders: DataFrame, filters: DataFrame, k: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return each filter's top `k` customer names by order count, with their delivered counts."""
    # Each name has at most two rows per day here. Partitioning by name avoids another shuffle
    # for the per-filter totals, and only each partition's top rows reach the final ranking.
    daily_counts = count_orders_by(
        orders, "company_name", _order_day(), "status"
    ).repartition(choose_partition_count(orders), "company_name")
    totals = (
        _match_filters(daily_counts, filters)
        .groupBy("filter_id", "company_name")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(F.when(is_delivered(), F.col("volume")).otherwise(0)).alias(
                "delivered"
            ),
        )
    )
    ranked = top_per_group(totals, ["filter_id"], customer_sort_order(), k)
    return ranked.select("filter_id", "position", "company_name", "volume", "delivered")


def estimate_active_customers_per_filter(
    orders: DataFrame, filters: DataFrame
) -> DataFrame:
    """Count each filter's orders exactly and estimate its distinct customer ids from daily HLL sketches."""
    daily_sketches = orders.groupBy(_order_day(), "status").agg(
        F.count("*").alias("volume"),
        F.hll_sketch_agg(_customer_hash(), _SKETCH_PRECISION).alias("customers"),
    )
    totals = (
        _match_filters(daily_sketches, filters)
        .groupBy("filter_id")
        .agg(
            F.sum("volume").alias("total_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
    )
    return filters.select("filter_id").join(totals, "filter_id", "left").fillna(0)


def _match_filters(daily_df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row of `daily_df` to every filter that matches its `day` and `status`."""
    matches_any_status = (
        F.coalesce("status", F.lit(schema.ALL_STATUSES)) == schema.ALL_STATUSES
    )
    statuses = F.when(
        matches_any_status, F.lit([schema.DELIVERED, schema.UNDELIVERED])
    ).otherwise(F.array("status"))
    month_keys = F.sequence(
        _month_key("start_date"), _month_key("end_date", if_open=_LAST_MONTH_KEY)
    )
    exploded_filters = filters.withColumn("status", F.explode(statuses)).withColumn(
        "month_key", F.explode(month_keys)
    )
    day = F.col("day")
    return (
        lookup(
            daily_df.withColumn("month_key", _month_key("day")),
            exploded_filters,
            ["month_key", "status"],
            "inner",
        )
        .where(day.between(F.coalesce("start_date", day), F.coalesce("end_date", day)))
        .select("filter_id", *daily_df.columns)
    )


def _month_key(date_col: str, if_open: int = 0) -> Column:
    month = F.coalesce(month_index(date_col), F.lit(if_open))
    return F.least(F.greatest(month, F.lit(0)), F.lit(_LAST_MONTH_KEY))


def _order_day() -> Column:
    return calendar_day("order_date").alias("day")


def _customer_hash() -> Column:
    # Hash the id because the HLL sketch ignores empty strings.
    return F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
