"""Alerts for new orders that are not closed (shipped or deleted) by their deadline.

Deadlines are checked against event time (the latest `changed_at` seen), not processing time.
An insert's state only moves forward, from pending to overdue to deadline met, so a late-arriving
event for an on-time shipment retracts the alert and duplicate changes have no effect.

Each batch reads the pending inserts, which cover the last two weeks. Alerts and close events
are append-only, but are sorted by order ID so a batch scans only the key ranges it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import schema
from orderloom.functions import calendar_day
from orderloom.operators.columns import union_sources
from orderloom.operators.skew import lookup
from orderloom.plans.order_history import is_delete
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.store import TableStore
from orderloom.streaming.sink import stream_into_store
from orderloom.workspace import Workspace

DAYS_ALLOWED = 14

_ALERTS_SCHEMA = schema.layout(
    change_id=schema.LONG,
    order_id=schema.LONG,
    customer_id=schema.STRING,
    employee_id=schema.LONG,
    deadline=schema.TIMESTAMP,
)
_INSERTS_SCHEMA = schema.layout(_ALERTS_SCHEMA, changed_at=schema.TIMESTAMP)
_CLOSINGS_SCHEMA = schema.layout(order_id=schema.LONG, changed_at=schema.TIMESTAMP)


def track_overdue_orders(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Update the stored alerts with each batch of database changes."""
    return stream_into_store(changes, folder, _update_alerts, every)


def read_current_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts for inserts that missed their deadline, excluding retracted alerts."""
    store = TableStore(spark, folder)
    raised_alerts = store.read("raised", _ALERTS_SCHEMA)
    retracted_alerts = store.read("withdrawn", _ALERTS_SCHEMA)
    return raised_alerts.join(retracted_alerts, "change_id", "left_anti").distinct()


def _update_alerts(store: TableStore, batch: DataFrame) -> None:
    """Check deadlines for new and pending inserts, and re-evaluate alerts for orders closed in this batch."""
    max_event_time = _advance_clock(store, batch)
    is_close_event = is_delete() | F.col("shipped_date").isNotNull()
    new_close_events = store.append(
        "closings",
        batch.where(is_close_event).select(*_CLOSINGS_SCHEMA.names),
        sorted_by="order_id",
    )
    deadline = F.col("changed_at") + F.make_dt_interval(F.lit(DAYS_ALLOWED))
    new_inserts = batch.where(F.col("change_kind") == "insert").withColumn(
        "deadline", deadline
    )

    pending_inserts = store.read("waiting", _INSERTS_SCHEMA).union(
        new_inserts.select(*_INSERTS_SCHEMA.names)
    )
    affected_alerts = KeyedBatch(new_close_events, "order_id").matches_in(
        store.read("raised", _INSERTS_SCHEMA)
    )
    candidates = union_sources(
        [
            pending_inserts.withColumn("raised", F.lit(False)),
            affected_alerts.withColumn("raised", F.lit(True)),
        ]
    )
    with Workspace(store.spark) as workspace:
        deduplicated = candidates.groupBy(*_INSERTS_SCHEMA.names).agg(
            F.bool_or("raised").alias("raised")
        )
        inserts = KeyedBatch.store(deduplicated, "order_id", workspace)
        evaluated = workspace.materialize(
            _with_deadline_met(
                inserts.rows,
                inserts.matches_in(store.read("closings", _CLOSINGS_SCHEMA)),
            )
        )
        deadline_met = F.col("met")
        deadline_passed = F.col("deadline") < max_event_time
        was_raised = F.col("raised")
        store.replace(
            "waiting",
            evaluated.where(~deadline_met & ~deadline_passed).select(
                *_INSERTS_SCHEMA.names
            ),
        )
        newly_overdue = evaluated.where(
            ~deadline_met & deadline_passed & ~was_raised
        ).select(*_INSERTS_SCHEMA.names)
        store.append("raised", newly_overdue, sorted_by="order_id")
        store.append(
            "withdrawn",
            evaluated.where(deadline_met & was_raised).select(*_ALERTS_SCHEMA.names),
        )


def _advance_clock(store: TableStore, batch: DataFrame) -> Column:
    previous_event_time = F.lit(store.notes.get("clock")).cast(schema.TIMESTAMP)
    store.notes["clock"] = batch.agg(
        F.greatest(F.max("changed_at"), previous_event_time).cast("string")
    ).first()[0]
    return F.lit(store.notes["clock"]).cast(schema.TIMESTAMP)


def _with_deadline_met(inserts: DataFrame, close_events: DataFrame) -> DataFrame:
    """Add a `met` column indicating whether the order has a close event between its insert and deadline.

    Events are bucketed into tumbling windows of `DAYS_ALLOWED` days, so that interval covers the end
    of one window and the start of the next. Only the last event in the former and the first in the
    latter need checking, so the join yields one row per insert however many changes an order has.
    """
    window_id = F.floor(F.unix_date(calendar_day("changed_at")) / DAYS_ALLOWED)
    boundary_events = (
        close_events.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy("order_id", (window_id - F.col("ahead")).alias("span"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("changed_at"))).alias(
                "last_in_span"
            ),
            F.min(F.when(F.col("ahead") == 1, F.col("changed_at"))).alias(
                "first_in_next"
            ),
        )
    )
    deadline_met = (F.col("last_in_span") >= F.col("changed_at")) | (
        F.col("first_in_next") <= F.col("deadline")
    )
    joined = lookup(
        inserts.withColumn("span", window_id), boundary_events, ["order_id", "span"]
    )
    return joined.select(
        *inserts.columns, F.coalesce(deadline_met, F.lit(False)).alias("met")
    )
