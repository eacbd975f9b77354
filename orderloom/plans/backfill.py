"""Backfill one year of the published mart, for example after a source outage."""

import logging

from pyspark.sql import SparkSession

from orderloom.errors import SourceUnavailable
from orderloom.operators.cleaning import clean_orders
from orderloom.plans.extract import (
    OrderSources,
    consolidate_sources,
    read_lookup_tables,
    read_order_sources,
)
from orderloom.sources.mart import replace_year

log = logging.getLogger(__name__)


def backfill_year(
    spark: SparkSession, sources: OrderSources, mart_path: str, year: int
) -> None:
    """Overwrite only the `year` partition with the rows that a full build would produce.

    Deduplication runs across all years first, so a row in `year` can still be superseded by
    one that is undated or in another year. Unlike a full build, a backfill fails if any of
    its sources is unavailable, since it would remove that source's orders from the mart.
    """
    lookup_tables = read_lookup_tables(spark, sources)
    orders, skipped = read_order_sources(spark, sources)
    if len(orders) < sum(
        source is not None for source in (sources.history, sources.sheet)
    ):
        raise SourceUnavailable(f"a backfill needs all its sources: {skipped}")
    replace_year(
        clean_orders(consolidate_sources(orders, *lookup_tables)), mart_path, year
    )
    log.info("rebuilt %d in %s", year, mart_path)
