"""Incrementally update the full mart as database changes and worksheet rows arrive.

Besides the mart, the store keeps each order's latest database version and first worksheet row.
An overridden worksheet row is retained as a fallback in case the database row is deleted. Each
batch updates both tables and reapplies source precedence to only the orders it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import schema
from orderloom.operators.cleaning import (
    DEFAULT_NAMES,
    drop_undated,
    with_delivery_status,
)
from orderloom.operators.columns import conform_to_schema, fill_defaults, union_sources
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    LINEAGE_STAGE,
    consolidate,
    consolidate_with_lineage,
    join_history,
    order_number,
)
from orderloom.plans.order_history import (
    changes_to_versions,
    to_initial_versions,
    get_versions_table,
)
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import TableStore
from orderloom.streaming.customers import CustomerIndex
from orderloom.streaming.sink import stream_into_store
from orderloom.workspace import Workspace

# A removed order is kept as a tombstone row with a null order date.
_REVISIONS_SCHEMA = schema.layout(schema.MART, revision=schema.LONG)


def track_mart(
    changes: DataFrame,
    sheet: DataFrame,
    history: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Initialize the mart from `history` on the first run, then apply the `changes` and `sheet` streams.

    After every batch the mart equals a full rebuild from the data received so far, regardless of arrival order.
    """
    initial_store = TableStore(changes.sparkSession, folder)
    if not _get_mart_table(initial_store).is_started():
        initial_versions = get_versions_table(initial_store).reset(
            to_initial_versions(history)
        )
        _get_mart_table(initial_store).reset(
            _to_mart_revision(
                consolidate(initial_versions, None, customers, employees), 0
            )
        )
        initial_store.commit(revision=0)
    customer_index = CustomerIndex(customers)

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        versions_table = get_versions_table(store)
        sheet_table = KeyedTable(
            store, "sheet_rows", LINEAGE_STAGE, "order_id", SHEET_PRIORITY
        )
        with Workspace(store.spark) as workspace:
            staged_batch = workspace.materialize(batch)
            new_changes, new_sheet_rows = (
                staged_batch.where(F.isnotnull(name)).select(f"{name}.*")
                for name in batch.columns
            )
            enriched_rows = consolidate_with_lineage(
                None,
                new_sheet_rows,
                customer_index.mentioned_in(new_sheet_rows, workspace),
                employees,
            )
            changed_versions = versions_table.merge(changes_to_versions(new_changes))
            active_versions = changed_versions.where(~F.col("deleted"))
            deleted_ids = changed_versions.where(F.col("deleted")).select(
                F.col("order_id").cast("string")
            )
            sheet_only_rows = _exclude_database_orders(
                sheet_table.merge(enriched_rows, distinct_keys=True),
                versions_table,
                workspace,
            )
            database_rows = consolidate(
                active_versions,
                None,
                customer_index.mentioned_in(active_versions, workspace),
                employees,
            )
            fallback_rows = sheet_table.rows_for(
                KeyedBatch.store(deleted_ids, "order_id", workspace)
            )
            candidates = [database_rows, sheet_only_rows, fallback_rows, deleted_ids]
            store.notes["revision"] += 1
            _get_mart_table(store).supersede(
                _to_mart_revision(union_sources(candidates), store.notes["revision"])
            )

    # Union the two streams so they share a single writer and one commit per batch.
    streams = {
        "change": changes.select(*schema.CHANGES.names),
        "sheet_row": sheet.select(*schema.SHEET.names),
    }
    combined_stream = union_sources(
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return stream_into_store(combined_stream, folder, process_batch, every)


def read_current_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current orders published by `track_mart`."""
    return drop_undated(_get_mart_table(TableStore(spark, folder)).read()).select(
        *schema.MART.names
    )


def _get_mart_table(store: TableStore) -> KeyedTable:
    """Return the mart table, ranking rows by latest revision and then by source: database, worksheet, tombstone."""
    source = F.col("source")
    priority = [-F.col("revision"), source.isNull(), source != schema.DATABASE_SOURCE]
    return KeyedTable(store, "mart", _REVISIONS_SCHEMA, "order_id", priority)


def _exclude_database_orders(
    sheet_rows: DataFrame, versions_table: KeyedTable, workspace: Workspace
) -> DataFrame:
    """Anti-join worksheet rows against active database orders, which take precedence in the mart."""
    lookup_keys = KeyedBatch.store(
        sheet_rows.select(order_number().alias("order_id")).dropna(),
        "order_id",
        workspace,
    )
    active_ids = (
        versions_table.rows_for(lookup_keys).where(~F.col("deleted")).select("order_id")
    )
    return join_history(sheet_rows, workspace.materialize(active_ids), "left_anti")


def _to_mart_revision(raw_orders: DataFrame, revision: int) -> DataFrame:
    return conform_to_schema(
        fill_defaults(with_delivery_status(raw_orders), DEFAULT_NAMES),
        _REVISIONS_SCHEMA,
        {"revision": revision},
    )
