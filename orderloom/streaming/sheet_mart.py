"""Incrementally update the worksheet part of the mart as worksheet rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom import schema
from orderloom.operators.cleaning import (
    DEFAULT_NAMES,
    drop_undated,
    with_delivery_status,
)
from orderloom.operators.columns import fill_defaults
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    LINEAGE_STAGE,
    consolidate_with_lineage,
    join_history,
    order_number,
)
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import TableStore
from orderloom.streaming.customers import CustomerIndex
from orderloom.streaming.sink import stream_into_store
from orderloom.workspace import Workspace

_SHEET_ORDERS_SCHEMA = schema.layout(LINEAGE_STAGE, status=schema.STRING)


def track_sheet_orders(
    sheet: DataFrame,
    history: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Clean each batch, enrich it with names, exclude orders already in the database and upsert the rest.

    An order's highest-priority row is stored even if its order date is null. It acts as a tombstone,
    removing the order from the mart and preventing lower-priority dated rows from restoring it.
    """
    customer_index = CustomerIndex(customers)

    def upsert_batch(store: TableStore, batch: DataFrame) -> None:
        with Workspace(store.spark) as workspace:
            enriched_rows = consolidate_with_lineage(
                None, batch, customer_index.mentioned_in(batch, workspace), employees
            )
            keyed_batch = KeyedBatch.store(
                enriched_rows.withColumn("number", order_number()), "number", workspace
            )
            # A direct anti-join would shuffle the whole history, however small the batch.
            existing_ids = keyed_batch.matches_in(
                history.select("order_id").toDF("number")
            ).toDF("order_id")
            sheet_only_rows = join_history(keyed_batch.rows, existing_ids, "left_anti")
            _get_sheet_orders_table(store).merge(
                fill_defaults(with_delivery_status(sheet_only_rows), DEFAULT_NAMES),
                distinct_keys=True,
            )

    return stream_into_store(
        sheet.select(*schema.SHEET.names), folder, upsert_batch, every
    )


def read_current_sheet_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current mart rows published by `track_sheet_orders`."""
    return drop_undated(
        _get_sheet_orders_table(TableStore(spark, folder)).read()
    ).select(*schema.MART.names)


def _get_sheet_orders_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "orders", _SHEET_ORDERS_SCHEMA, "order_id", SHEET_PRIORITY)
