"""Tests that streaming jobs match their batch equivalents, even after crashes around a commit."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import timedelta
from os import utime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom import schema
from orderloom.operators import dedup
from orderloom.operators.cleaning import (
    clean_orders,
    drop_undated,
    with_delivery_status,
)
from orderloom.operators.queries import consolidate
from orderloom.plans.order_history import get_upserted_orders, apply_order_changes
from orderloom.reports.queries import read_staged_orders
from orderloom.reports.views import kpi_summary, monthly_volume
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.store import TableStore
from orderloom.sources.tables import TABLE_SCHEMAS, read_table, read_tables, table_path
from orderloom.streaming import intake, kpis, live_mart, overdue, sheet_mart, volumes
from orderloom.streaming.feeds import read_parquet_stream
from tests.builders import build_arrow_table, at, frame, workbook
from tests.comparison import assert_same_rows, records, to_tuples


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


@contextmanager
def crash(after_commit):
    """Fail the stream after its table writes, either before the commit or between it and Spark's checkpoint."""
    original_commit = TableStore.commit

    def commit_with_failure(store, **metadata):
        is_batch = "batch_id" in metadata
        if after_commit or not is_batch:
            original_commit(store, **metadata)
        if is_batch:
            raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(TableStore, "commit", commit_with_failure)
        yield


@pytest.fixture
def replay(spark, awkward_tables, inbox):
    """Return a function that streams a table to a job in three micro-batches, failing the last two once each."""

    def run(table_name, start_job):
        table = pq.read_table(table_path(awkward_tables, table_name))
        stream = read_parquet_stream(
            spark, str(inbox), TABLE_SCHEMAS[table_name], max_files=1
        )
        for batch_id in range(3):
            pq.write_table(table[batch_id::3], inbox / f"{batch_id}.parquet")
            if batch_id:
                with crash(after_commit=batch_id == 1):
                    start_job(stream).awaitTermination()
            start_job(stream).awaitTermination()

    return run


def test_monthly_volumes_match_batch_result(spark, awkward_tables, replay, folder):
    replay("stage_orders", lambda stream: volumes.track_monthly_volume(stream, folder))
    expected = monthly_volume(read_staged_orders(spark, awkward_tables), "source")
    assert_same_rows(volumes.read_current_monthly_volume(spark, folder), expected)


@pytest.mark.parametrize("state_store", ["RocksDB", "HDFSBacked"])
def test_top_customers_match_batch_result(
    spark, awkward_tables, configure, replay, folder, state_store
):
    provider = f"org.apache.spark.sql.execution.streaming.state.{state_store}StateStoreProvider"
    configure("spark.sql.streaming.stateStore.providerClass", provider)
    replay("stage_orders", lambda stream: volumes.track_top_customers(stream, folder))
    counts_by_year = defaultdict(Counter)
    for order in records(read_staged_orders(spark, awkward_tables)):
        counts_by_year[order["order_date"].year][order["company_name"]] += 1
    expected = [
        (year, position, *entry)
        for year, counts in counts_by_year.items()
        for position, entry in enumerate(
            sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10],
            start=1,
        )
    ]
    assert_same_rows(volumes.read_current_top_customers(spark, folder), expected)


def test_live_kpis_match_batch_result(spark, awkward_tables, replay, folder):
    orders, changes = read_tables(
        spark, awkward_tables, "db_orders", "db_order_changes"
    )
    replay("db_order_changes", lambda stream: kpis.track_kpis(stream, orders, folder))
    final_orders = orders.join(changes, "order_id", "left_anti").unionByName(
        get_upserted_orders(changes)
    )
    assert_same_rows(
        kpis.read_current_kpis(spark, folder),
        kpi_summary(with_delivery_status(drop_undated(final_orders))),
    )


def test_sheet_mart_matches_batch_result(spark, awkward_tables, replay, folder):
    db_tables = read_tables(
        spark, awkward_tables, "db_orders", "db_customers", "db_employees"
    )
    replay(
        "sheet_orders",
        lambda stream: sheet_mart.track_sheet_orders(stream, *db_tables, folder),
    )
    expected = clean_orders(consolidate(spark, awkward_tables)).where(
        "source = 'Excel_Orders'"
    )
    assert_same_rows(sheet_mart.read_current_sheet_orders(spark, folder), expected)


def test_late_undated_row_retracts_published_order(
    spark, example_tables, inbox, folder
):
    db_tables = read_tables(
        spark, example_tables, "db_orders", "db_customers", "db_employees"
    )
    stream = read_parquet_stream(spark, str(inbox), schema.SHEET)
    for file_name, order_date, expected_count in [
        ("b", "2025-01-01", 1),
        ("a", "soon", 0),
        ("c", "2025-01-01", 0),
    ]:
        pq.write_table(
            build_arrow_table(
                schema.SHEET, [(file_name, 2, "90", "AAAAA", "1", order_date)]
            ),
            inbox / file_name,
        )
        sheet_mart.track_sheet_orders(stream, *db_tables, folder).awaitTermination()
        assert (
            sheet_mart.read_current_sheet_orders(spark, folder).count()
            == expected_count
        )


def test_live_mart_from_two_streams_matches_batch_result(
    spark, awkward_tables, replay, folder, tmp_path
):
    table_names = (
        "db_order_changes",
        "sheet_orders",
        "db_orders",
        "db_customers",
        "db_employees",
    )
    changes, sheet, history, *lookup_tables = read_tables(
        spark, awkward_tables, *table_names
    )
    (sheet_inbox := tmp_path / "sheets").mkdir()
    sheet_rows = pq.read_table(table_path(awkward_tables, "sheet_orders"))
    for part in range(2):
        pq.write_table(sheet_rows[part::2], sheet_inbox / str(part))
    sheet_stream = read_parquet_stream(
        spark, str(sheet_inbox), schema.SHEET, max_files=1
    )
    replay(
        "db_order_changes",
        lambda stream: live_mart.track_mart(
            stream, sheet_stream, history, *lookup_tables, folder
        ),
    )
    expected = clean_orders(
        dedup.consolidate(apply_order_changes(history, changes), sheet, *lookup_tables)
    )
    assert_same_rows(live_mart.read_current_mart(spark, folder), expected)


def test_batch_writes_only_changed_orders_without_scanning_mart(
    spark, inbox, folder, monkeypatch
):
    day = at("2025-01-01")
    tables_read = set()
    original_read = TableStore.read
    history = frame(
        spark, schema.HISTORY, [(order_id, None, None, day) for order_id in (1, 2, 3)]
    )
    deletes = [
        (order_id, None, None, None, None, order_id, day, day, "delete")
        for order_id in (2, 3)
    ]
    sheet_rows = [
        ("a.xlsx", order_id, str(order_id), None, None, "2025-01-02")
        for order_id in (1, 2, 4)
    ]
    streams = []
    for name, source_schema, rows in [
        ("changes", schema.CHANGES, deletes),
        ("sheets", schema.SHEET, sheet_rows),
    ]:
        (inbox / name).mkdir()
        pq.write_table(build_arrow_table(source_schema, rows), inbox / name / "first")
        streams.append(read_parquet_stream(spark, str(inbox / name), source_schema))

    def spy_read(store, table, table_schema, part=slice(None)):
        if part == slice(None):
            tables_read.add(table)
        return original_read(store, table, table_schema, part)

    monkeypatch.setattr(TableStore, "read", spy_read)
    lookup_tables = frame(spark, schema.CUSTOMERS, []), frame(
        spark, schema.EMPLOYEES, []
    )
    live_mart.track_mart(*streams, history, *lookup_tables, folder).awaitTermination()
    assert tables_read == {"orders", "sheet_rows"}
    changed_df = TableStore(spark, folder).read("mart", schema.MART, slice(1, None))
    assert_same_rows(changed_df.select("order_id"), [("2",), ("3",), ("4",)])
    expected = [
        ("1", schema.DATABASE_SOURCE),
        ("2", schema.SHEET_SOURCE),
        ("4", schema.SHEET_SOURCE),
    ]
    assert_same_rows(
        live_mart.read_current_mart(spark, folder).select("order_id", "source"),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_state_rows_read_per_batch_stay_bounded(spark, inbox, folder, monkeypatch):
    read_counts = []
    original_matches_in = KeyedBatch.matches_in

    def spy_matches_in(batch, table):
        read_counts.append(table.where(batch.in_ranges).count())
        return original_matches_in(batch, table)

    for batch_id in range(8):
        event_time = at("2025-01-01") + timedelta(days=10 * batch_id)
        keys = range(20 * batch_id, 20 * batch_id + 20)
        inserts = [
            (
                key,
                None,
                None,
                event_time,
                event_time if key % 2 else None,
                key,
                event_time,
                event_time,
                "insert",
            )
            for key in keys
        ]
        pq.write_table(
            build_arrow_table(schema.CHANGES, inserts), inbox / str(batch_id)
        )
        utime(inbox / str(batch_id), (event_time.timestamp(), event_time.timestamp()))
    monkeypatch.setattr(KeyedBatch, "matches_in", spy_matches_in)
    stream = read_parquet_stream(spark, str(inbox), schema.CHANGES, max_files=1)
    overdue.track_overdue_orders(stream, folder).awaitTermination()
    assert read_counts == [0, 10] * 8
    assert TableStore(spark, folder).read("waiting", schema.CHANGES).count() == 20
    assert overdue.read_current_overdue_orders(spark, folder).count() == 60


def test_overdue_orders_match_batch_result(spark, awkward_tables, replay, folder):
    replay(
        "db_order_changes", lambda stream: overdue.track_overdue_orders(stream, folder)
    )
    changes = pq.read_table(table_path(awkward_tables, "db_order_changes")).to_pylist()
    max_event_time = max(change["changed_at"] for change in changes)
    close_events = [
        change
        for change in changes
        if change["shipped_date"] or change["change_kind"] == "delete"
    ]
    expected = set()
    for insert in (change for change in changes if change["change_kind"] == "insert"):
        deadline = insert["changed_at"] + timedelta(days=14)
        close_times = (
            event["changed_at"]
            for event in close_events
            if event["order_id"] == insert["order_id"]
        )
        if deadline < max_event_time and not any(
            insert["changed_at"] <= time <= deadline for time in close_times
        ):
            expected.add(
                (
                    insert["change_id"],
                    insert["order_id"],
                    insert["customer_id"],
                    insert["employee_id"],
                    deadline,
                )
            )
    assert_same_rows(overdue.read_current_overdue_orders(spark, folder), expected)


def test_alert_is_raised_after_deadline_and_retracted_by_late_event(
    spark, inbox, folder
):
    start = at("2025-03-01 02:30")
    deadline = at("2025-03-15 02:30")
    tick = timedelta(microseconds=1)

    def build_change(change_id, order_id, kind, event_time):
        return order_id, None, None, None, None, change_id, event_time, event_time, kind

    steps = [
        (
            [
                build_change(1, 10, "insert", start),
                build_change(2, 20, "insert", start),
                build_change(3, 30, "update", deadline),
            ],
            [],
        ),
        ([build_change(4, 20, "delete", deadline + tick)], [10, 20]),
        (
            [
                build_change(5, 10, "delete", deadline),
                build_change(6, 20, "delete", start - tick),
            ],
            [20],
        ),
    ]
    stream = read_parquet_stream(spark, str(inbox), schema.CHANGES)
    for batch_id, (changes, expected_ids) in enumerate(steps):
        pq.write_table(
            build_arrow_table(schema.CHANGES, changes), inbox / f"{batch_id}.parquet"
        )
        overdue.track_overdue_orders(stream, folder).awaitTermination()
        assert (
            sorted(
                row[1]
                for row in to_tuples(overdue.read_current_overdue_orders(spark, folder))
            )
            == expected_ids
        )


def test_workbooks_are_ingested_exactly_once_including_late_arrivals(
    spark, inbox, folder
):
    def write_inbox_file(name, content, day):
        (inbox / name).write_bytes(content)
        mtime = at(f"{day} 12:00+00:00").timestamp()
        utime(inbox / name, (mtime, mtime))

    def run_ingestion():
        intake.watch_inbox(spark, str(inbox), folder, max_files=2).awaitTermination()

    workbook_bytes = workbook(["Order ID", "Customer"], ["1", "A"], ["2", "B"])
    write_inbox_file("first.xlsx", workbook_bytes, "2025-06-01")
    run_ingestion()
    (inbox / "south").mkdir()
    write_inbox_file("_hidden.xlsx", workbook_bytes, "2025-06-01")
    write_inbox_file("south/first.xlsx", workbook_bytes, "2024-01-01")
    write_inbox_file("foreign.xlsx", workbook(["Client"], ["A"]), "2025-06-01")
    write_inbox_file("cut_off.xlsx", workbook_bytes[:100], "2025-06-01")
    with crash(after_commit=True):
        run_ingestion()
    run_ingestion()

    loaded_df = intake.read_loaded_rows(spark, folder).select("file_name", "order_id")
    assert_same_rows(
        loaded_df,
        [
            (name, order_id)
            for name in ("first.xlsx", "south/first.xlsx")
            for order_id in "12"
        ],
    )
    rejected_df = intake.read_rejected_files(spark, folder).select(
        "file_name", "headers"
    )
    assert_same_rows(
        rejected_df,
        [("foreign.xlsx", "Client"), ("cut_off.xlsx", None), ("_hidden.xlsx", None)],
    )
    assert sorted(
        (str(day), *rest)
        for day, *rest in to_tuples(intake.read_intake_ledger(spark, folder))
    ) == [
        ("2024-01-01", "accepted", 1, 2),
        ("2025-06-01", "accepted", 1, 2),
        ("2025-06-01", "no_customer_column", 1, 0),
        ("2025-06-01", "unreadable", 1, 0),
    ]


def test_running_stream_publishes_after_each_batch(
    spark, example_tables, inbox, folder
):
    orders = read_table(spark, example_tables, "db_orders")
    now = at("2025-01-01")
    steps = [
        ((6, "AAAAA", 1, now, None, 1, now, now, "insert"), (5, 3, 2, 60.0, 2025)),
        ((6, None, None, None, None, 3, now, now, "delete"), (4, 3, 1, 75.0, 1996)),
        ((6, "AAAAA", 1, now, now, 2, now, now, "update"), (4, 3, 1, 75.0, 1996)),
    ]
    query = kpis.track_kpis(
        read_parquet_stream(spark, str(inbox), schema.CHANGES),
        orders,
        folder,
        every="100 milliseconds",
    )
    try:
        for batch_id, (change, expected_kpis) in enumerate(steps):
            # Write, then rename: Spark ignores names with a leading underscore, so it never reads a partial file.
            pq.write_table(
                build_arrow_table(schema.CHANGES, [change]), inbox / "_arriving"
            )
            (inbox / "_arriving").rename(inbox / f"{batch_id}.parquet")
            query.processAllAvailable()
            assert to_tuples(kpis.read_current_kpis(spark, folder)) == [expected_kpis]
    finally:
        query.stop()


def test_stream_rejects_tables_from_different_checkpoint(spark, inbox, folder):
    TableStore(spark, folder).commit(stream_id="another stream", batch_id=7)
    pq.write_table(
        build_arrow_table(schema.RAW_STAGE, [("1",)]), inbox / "rows.parquet"
    )
    with pytest.raises(StreamingQueryException, match="does not belong"):
        volumes.track_monthly_volume(
            read_parquet_stream(spark, str(inbox), schema.RAW_STAGE), folder
        ).awaitTermination()
