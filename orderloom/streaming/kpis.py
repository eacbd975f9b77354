"""KPIs updated incrementally from a stream of database changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from orderloom import schema
from orderloom.plans.order_history import OrderHistory
from orderloom.reports.views import compute_kpis_from_volumes
from orderloom.sources.store import TableStore
from orderloom.streaming.sink import stream_into_store

_KPIS_SCHEMA = schema.layout(
    total_orders=schema.LONG,
    delivered=schema.LONG,
    undelivered=schema.LONG,
    delivered_pct=DoubleType(),
    last_year=schema.INT,
)


def track_kpis(
    changes: DataFrame, orders: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Apply each batch of `changes` to the stored history and publish the KPIs.

    `orders` is the initial snapshot, read only on the first run. After that the KPIs are derived
    from the monthly volumes, which each batch adjusts for the orders it changed.
    """
    initial_store = TableStore(changes.sparkSession, folder)
    if not (history := OrderHistory(initial_store)).is_started():
        history.start(orders)
        _publish_kpis(history)
        initial_store.commit()

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        current_history = OrderHistory(store)
        current_history.apply(batch)
        _publish_kpis(current_history)

    return stream_into_store(changes, folder, process_batch, every)


def read_current_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest KPIs published by `track_kpis`."""
    return TableStore(spark, folder).read("kpis", _KPIS_SCHEMA)


def _publish_kpis(history: OrderHistory) -> None:
    history.store.replace("kpis", compute_kpis_from_volumes(history.volumes()))
