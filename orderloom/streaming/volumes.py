"""Order counts computed with stateful streaming aggregations over raw-stage rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import schema
from orderloom.functions import calendar_year
from orderloom.operators.cleaning import clean_orders
from orderloom.operators.ordering import top_per_group
from orderloom.reports.views import (
    TOP_CUSTOMERS,
    customer_sort_order,
    monthly_volume,
    count_orders_by,
)
from orderloom.session import setting
from orderloom.sources.store import TableStore
from orderloom.streaming.sink import stream_into_store

# Monthly keys have low cardinality and rows are pre-aggregated before the shuffle, so a few partitions suffice.
_VOLUME_PARTITIONS = 8

_VOLUMES_SCHEMA = schema.layout(
    month_end=schema.DATE,
    source=schema.STRING,
    status=schema.STRING,
    volume=schema.LONG,
)
_RANKING_SCHEMA = schema.layout(
    order_year=schema.INT,
    position=schema.INT,
    company_name=schema.STRING,
    volume=schema.LONG,
)


def track_monthly_volume(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish order counts by month, source and status after each batch."""

    def publish_volumes(store: TableStore, volumes: DataFrame) -> None:
        store.replace("volumes", volumes)

    # The shuffle partition count is fixed when the query starts, and each batch writes a state file per partition.
    with setting(raw.sparkSession, "spark.sql.shuffle.partitions", _VOLUME_PARTITIONS):
        return stream_into_store(
            monthly_volume(clean_orders(raw), "source"),
            folder,
            publish_volumes,
            every,
            "complete",
        )


def read_current_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest volumes published by `track_monthly_volume`."""
    return TableStore(spark, folder).read("volumes", _VOLUMES_SCHEMA)


def track_top_customers(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish each year's top customers after each batch.

    Streaming state holds counts for every company name. Counts only increase, so a customer can enter
    the top N only when updated. It is enough to rank the previous top N and the updated customers.
    """
    group_keys = ["order_year", "company_name"]

    def publish_ranking(store: TableStore, updated_counts: DataFrame) -> None:
        top_updated = top_per_group(
            updated_counts, ["order_year"], customer_sort_order(), TOP_CUSTOMERS
        )
        candidates = store.read("ranking", _RANKING_SCHEMA).unionByName(top_updated)
        latest_counts = candidates.groupBy(*group_keys).agg(
            F.max("volume").alias("volume")
        )
        store.replace(
            "ranking",
            top_per_group(
                latest_counts, ["order_year"], customer_sort_order(), TOP_CUSTOMERS
            ),
        )

    counts = count_orders_by(
        clean_orders(raw).withColumn("order_year", calendar_year("order_date")),
        *group_keys
    )
    return stream_into_store(counts, folder, publish_ranking, every, "update")


def read_current_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest ranking published by `track_top_customers`."""
    return TableStore(spark, folder).read("ranking", _RANKING_SCHEMA)
