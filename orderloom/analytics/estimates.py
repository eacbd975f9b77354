"""Approximate analytics with error bounds, using mergeable sketches and samples of dated orders."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import calendar_year, seconds_between
from orderloom.operators.ordering import top_per_group
from orderloom.reports.views import OLAP_DIMENSIONS, olap_volume

# Merge per-partition sketches in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def frequent_customers(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters: every customer id with at least `min_share` of all orders.

    False positives are at most `2 * max_error` below the threshold. Frequent-items sketches
    avoid shuffling all customer ids. With m ids tracked per sketch, the combined count error
    is under 4 / m of all orders, which is bounded by `max_error`.
    """
    max_items_tracked = math.ceil(4 / max_error)
    sketches = (
        orders.where(F.col("customer_id").isNotNull())
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(
                f"approx_top_k(customer_id, {max_items_tracked}, {max_items_tracked})"
            ).alias("leaders"),
            F.count("*").alias("orders"),
        )
    )
    # The unpartitioned window only processes one row per merge group.
    return (
        sketches.withColumn("total_orders", F.sum("orders").over(Window.partitionBy()))
        .select(F.inline("leaders"), "total_orders")
        .groupBy(F.col("item").alias("customer_id"))
        .agg(
            F.sum("count").alias("volume_estimate"),
            F.max("total_orders").alias("total_orders"),
        )
        .where(
            F.col("volume_estimate") >= F.col("total_orders") * (min_share - max_error)
        )
    )


def lead_time_quantiles(orders: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 shipping lead time in seconds per employee.

    The rank error is at most about `1 / accuracy` of the employee's order count.
    """
    percentiles = (50, 90, 99)
    lead_time_seconds = seconds_between("order_date", "shipped_date")
    estimates = F.percentile_approx(
        lead_time_seconds, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.where(F.col("shipped_date") >= F.col("order_date"))
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("measured"),
            *(
                estimates[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def sample_olap_points(orders: DataFrame, per_group: int = 200) -> DataFrame:
    """Return a weighted stratified sample of `olap_volume`, with up to `per_group` rows per year and status.

    Selecting the rows with the smallest hashes makes the sample uniform and deterministic.
    """
    points = olap_volume(orders)
    strata = ["order_year", "status"]
    points_with_year = points.withColumn("order_year", calendar_year("order_date"))
    sampled = top_per_group(
        points_with_year,
        strata,
        [F.xxhash64(*OLAP_DIMENSIONS), *OLAP_DIMENSIONS],
        per_group,
    )
    # Referencing `volume` keeps the shuffle identical in both branches, so Spark reuses the exchange.
    stratum_size = F.count_if(F.col("volume") > 0)
    weights = points_with_year.groupBy(*strata).agg(
        (stratum_size / F.least(stratum_size, F.lit(per_group))).alias("weight")
    )
    # The weights are small enough to broadcast: two rows per calendar year.
    return sampled.join(F.broadcast(weights), strata).select(*points.columns, "weight")
