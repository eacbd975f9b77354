"""Validate order volumes before publishing the mart, so a source outage cannot silently drop orders from reports."""

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import month_end
from orderloom.sources.mart import open_mart, publish_mart
from orderloom.sources.stages import get_current_folder
from orderloom.sources.store import TableStore

log = logging.getLogger(__name__)

MIN_VOLUME_RATIO = 0.9


@dataclass(frozen=True)
class ReleaseResult:
    """Whether a candidate mart was `released`, with both marts' volumes and a `passed` flag for each month."""

    released: bool
    months: DataFrame


def count_orders_by_month(orders: DataFrame, count_col: str) -> DataFrame:
    """Count orders per `month_end`, returning the count in `count_col`."""
    return orders.groupBy(month_end("order_date").alias("month_end")).agg(
        F.count("*").alias(count_col)
    )


def release_mart(
    candidate: DataFrame,
    mart_path: str,
    audit_path: str,
    share: float = MIN_VOLUME_RATIO,
) -> ReleaseResult:
    """Publish `candidate` in full if every month's order count is at least `share` of the published count.

    New and growing months always pass, as does the first mart. The candidate is first written to
    `audit_path`, which reports do not read, as the table `orders`, with the comparison as `months`.
    A rejected candidate remains there, and the published mart is left unchanged.
    """
    if not 0 <= share <= 1:
        raise ValueError("the required share must be between 0 and 1")
    spark = candidate.sparkSession
    audit_store = TableStore(spark, audit_path)
    orders = audit_store.replace("orders", candidate.select(*schema.MART.names))
    published = (
        open_mart(spark, mart_path)
        if get_current_folder(spark, mart_path)
        else orders.limit(0)
    )
    before = count_orders_by_month(published, "published_volume")
    after = count_orders_by_month(orders, "candidate_volume")
    # Use a decimal so that floating-point error cannot fail a month exactly at the threshold.
    passed = F.col("candidate_volume") >= F.col("published_volume") * F.lit(
        Decimal(str(share))
    )
    monthly_checks = audit_store.replace(
        "months",
        before.join(after, "month_end", "full").fillna(0).withColumn("passed", passed),
    )
    failed_month_count = monthly_checks.where(~F.col("passed")).count()
    audit_store.commit(failing_months=failed_month_count)
    if failed_month_count:
        log.warning(
            "refused the new mart: %d months lost too many orders; it is kept in %s",
            failed_month_count,
            audit_path,
        )
    else:
        log.info("released %d orders as %s", publish_mart(orders, mart_path), mart_path)
    return ReleaseResult(not failed_month_count, monthly_checks)
