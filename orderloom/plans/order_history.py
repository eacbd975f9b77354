"""Apply a change data capture (CDC) feed of inserts, updates and deletes to the order history.

For each order, the highest `change_id` takes precedence, even with late or duplicate changes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import calendar_day, day_literal, month_end
from orderloom.operators.cleaning import (
    delivery_status,
    drop_undated,
    with_delivery_status,
)
from orderloom.operators.columns import conform_to_schema, union_sources
from orderloom.operators.dedup import dedup_by_priority
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.skew import with_join_hint
from orderloom.reports.views import monthly_volume
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import TableStore

DELETED = "deleted"

# A deleted order is kept as a tombstone so that an older, late-arriving change cannot reinsert it.
_VERSIONS_SCHEMA = schema.layout(
    schema.HISTORY, last_change_id=schema.LONG, deleted=schema.BOOLEAN
)


def is_delete() -> Column:
    """Return a boolean column that is true when the change is a delete."""
    return F.col("change_kind") == "delete"


def get_upserted_orders(changes: DataFrame) -> DataFrame:
    """Return the latest row for each order in `changes`, excluding orders whose latest change is a delete."""
    latest_changes = dedup_by_priority(changes, ["order_id"], [F.desc("change_id")])
    return latest_changes.where(~is_delete()).select(*schema.HISTORY.names)


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the order history with all `changes` applied."""
    unchanged = orders.join(
        with_join_hint(changes.select("order_id").distinct()), "order_id", "left_anti"
    )
    return unchanged.unionByName(get_upserted_orders(changes))


def get_orders_as_of(
    orders: DataFrame, changes: DataFrame, as_of_date: date
) -> DataFrame:
    """Return a snapshot of the database orders at the end of `as_of_date`, including late-arriving changes."""
    return apply_order_changes(
        orders, changes.where(calendar_day("changed_at") <= day_literal(as_of_date))
    )


def get_versions_table(store: TableStore) -> KeyedTable:
    """Return the table holding the latest version of each order, with its `last_change_id` and `deleted` flag."""
    latest_first = [F.col("last_change_id").isNull(), -F.col("last_change_id")]
    return KeyedTable(store, "orders", _VERSIONS_SCHEMA, "order_id", latest_first)


def to_initial_versions(orders: DataFrame) -> DataFrame:
    """Convert `orders` to initial versions, which any change supersedes."""
    return conform_to_schema(orders, _VERSIONS_SCHEMA, {"deleted": False})


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert each change to an order version."""
    return changes.withColumns(
        {"last_change_id": F.col("change_id"), "deleted": is_delete()}
    )


class MonthlyVolumes:
    """Persisted counts of dated orders per month and status, updated incrementally.

    Besides the counts, only changed orders are stored. The previous month and status of any other
    order are looked up in `original`, which must not change after initialization.
    """

    def __init__(self, store: TableStore, original: DataFrame | None):
        self.store = store
        self._original = original

    def is_started(self) -> bool:
        """Return whether the initial counts have been stored."""
        return bool(self.store.segments("volumes"))

    def start(self) -> None:
        """Initialize the counts from the original orders."""
        self.store.replace(
            "volumes",
            monthly_volume(with_delivery_status(drop_undated(self._original))),
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, moving each affected order's count from its old month and status to the new."""
        merged = get_versions_table(self.store).merge(
            changes_to_versions(changes), ["order_date", "shipped_date", "deleted"]
        )
        deltas = [
            _to_volume_deltas(merged, 1),
            _to_volume_deltas(merged.select("replaced.*"), -1),
        ]
        if self._original is not None:
            first_changes = KeyedBatch(
                merged.where(F.col("replaced").isNull()), "order_id"
            )
            deltas.append(
                _to_volume_deltas(
                    to_initial_versions(first_changes.matches_in(self._original)), -1
                )
            )
        volumes = union_sources([self.read(), *deltas]).groupBy("month_end", "status")
        self.store.replace(
            "volumes",
            volumes.agg(F.sum("volume").alias("volume")).where(F.col("volume") != 0),
        )

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self.store.read("volumes", schema.MONTHLY_VOLUME)


class OrderHistory:
    """A persisted copy of the order history and its monthly volumes, updated incrementally.

    Both share one store and are updated atomically when the caller commits it.
    """

    def __init__(self, store: TableStore):
        self.store = store
        # Every order has a stored version here, so no lookup in the original table is needed.
        self._volumes = MonthlyVolumes(store, original=None)

    def is_started(self) -> bool:
        """Return whether the initial snapshot has been stored."""
        return self._volumes.is_started()

    def start(self, orders: DataFrame) -> None:
        """Store the initial snapshot and compute its monthly volumes."""
        MonthlyVolumes(
            self.store,
            get_versions_table(self.store).reset(to_initial_versions(orders)),
        ).start()

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes into the orders and the volumes."""
        self._volumes.apply(changes)

    def orders(self) -> DataFrame:
        """Return the non-deleted orders, each with its `last_change_id`."""
        return (
            get_versions_table(self.store)
            .read()
            .where(~F.col("deleted"))
            .drop("deleted")
        )

    def volumes(self) -> DataFrame:
        """Return the counts of dated orders per month and status."""
        return self._volumes.read()


def build_status_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the versioned status periods (SCD Type 2) of each order, including the 'deleted' status.

    `valid_from` is null for a period that predates the changes, and `valid_to` is null for the current period.
    """
    status = F.when(is_delete(), DELETED).otherwise(delivery_status()).alias("status")
    initial_statuses = orders.select("order_id", delivery_status().alias("status"))
    change_batch = KeyedBatch(changes, "order_id")
    # Most orders never change. They have one period and need no sorting.
    unchanged = change_batch.others_in(initial_statuses).withColumn(
        "version_no", F.lit(1)
    )
    status_events = union_sources(
        [
            change_batch.matches_in(initial_statuses),
            changes.select(
                "order_id", status, "change_id", F.col("changed_at").alias("valid_from")
            ).distinct(),
        ]
    )
    periods = (
        OrderedGroups.of(status_events, ["order_id"], ["change_id"])
        .with_previous("status_before", F.col("status"))
        .where(~F.col("status").eqNullSafe(F.col("status_before")))
        .with_running_total("version_no", F.lit(1))
        .with_next("valid_to", F.col("valid_from"))
    )
    columns = [
        "order_id",
        F.col("version_no").cast("int"),
        "status",
        "valid_from",
        "valid_to",
    ]
    return union_sources([periods.rows().select(*columns), unchanged])


def _to_volume_deltas(versions: DataFrame, delta: int) -> DataFrame:
    return drop_undated(versions.where(~F.col("deleted"))).select(
        month_end("order_date").alias("month_end"),
        delivery_status().alias("status"),
        F.lit(delta).cast("long").alias("volume"),
    )
