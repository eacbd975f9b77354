"""Test each query's boundary conditions against hand-calculated results."""

from datetime import date, timedelta

import pytest

from orderloom.analytics import queries as analytics
from orderloom.plans import queries as jobs
from orderloom.quality import queries as quality
from orderloom.reports import queries as reports
from orderloom.schema import (
    DATABASE_SOURCE,
    DELIVERED,
    SHEET_SOURCE,
    UNASSIGNED,
    UNDELIVERED,
)
from tests.builders import at, write_tables
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_staged_row(ordered, shipped=None, employee=None):
    return "1", None, None, None, employee, ordered, shipped, DATABASE_SOURCE


def change(change_id, operation, order_id, changed_at, ordered=None, shipped=None):
    return (
        order_id,
        None,
        None,
        ordered,
        shipped,
        change_id,
        changed_at,
        changed_at,
        operation,
    )


def test_growth_across_empty_months(run):
    order_dates = ["2023-01-31 23:59:59"] * 2 + ["2023-03-01"] + ["2024-01-01"] * 3
    growth_df = run(
        analytics.monthly_growth,
        stage_orders=[make_staged_row(at(day)) for day in order_dates]
        + [make_staged_row(None)],
    )
    assert growth_df.count() == 13
    assert_same_rows(
        growth_df.where("month(month_end) IN (1, 2, 3, 12)"),
        [
            (date(2023, 1, 31), 2, None, None, 2),
            (date(2023, 2, 28), 0, -100.0, None, 2),
            (date(2023, 3, 31), 1, None, None, 3),
            (date(2023, 12, 31), 0, None, None, 3),
            (date(2024, 1, 31), 3, None, 50.0, 4),
        ],
    )


def test_cohorts_count_calendar_months(run):
    rows = [
        ("A", "2023-12-31 23:59"),
        ("A", "2024-01-01"),
        ("A", "2024-01-31"),
        ("a", "2023-12-01"),
    ]
    rows += [("a", "2024-03-01"), (None, "2023-11-01")]
    history = [
        (order_id, customer_id, None, at(day))
        for order_id, (customer_id, day) in enumerate(rows)
    ]
    december = date(2023, 12, 31)
    expected = [(december, 0, 2, 100.0), (december, 1, 1, 50.0), (december, 3, 1, 50.0)]
    assert_same_rows(run(analytics.customer_cohorts, db_orders=history), expected)


def test_backlog_closes_order_on_order_date_when_shipped_date_is_earlier(run):
    history = [
        (1, 7, at("2024-05-02 18:00"), at("2024-05-01")),
        (2, 7, at("2024-05-02"), at("2024-05-04 23:59")),
        (3, None, at("2024-05-03"), None),
        (4, 7, None, at("2024-05-09")),
    ]
    backlog_df = run(
        analytics.daily_backlog,
        db_orders=[(order_id, "A", *rest) for order_id, *rest in history],
    )
    expected = [
        (7, date(2024, 5, 2), 2, 1, 1),
        (7, date(2024, 5, 4), 0, 1, 0),
        (None, date(2024, 5, 3), 1, 0, 1),
    ]
    assert_same_rows(backlog_df, expected)


def test_age_bands_include_both_bounds(run):
    def days_ago(days):
        return at("2025-06-30 23:00") - timedelta(days)

    latest_order = make_staged_row(at("2025-06-30 01:00"), shipped=at("2025-07-09"))
    undelivered_orders = [
        make_staged_row(days_ago(days)) for days in (1, 30, 31, 90, 91, 365, 366)
    ]
    aging_df = run(
        analytics.undelivered_aging, stage_orders=[latest_order, *undelivered_orders]
    )
    bands = [("0-30", 2, 30), ("31-90", 2, 90), ("91-365", 2, 365), ("366+", 1, 366)]
    assert_same_rows(
        aging_df,
        [
            (UNASSIGNED, band, order_count, days_ago(age))
            for band, order_count, age in bands
        ],
    )


def test_lead_time_quantiles_are_observed_values(run):
    order_date = at("2024-01-31 23:00")
    history = [
        (days, "A", 1, order_date, at("2024-01-31 01:00") + timedelta(days))
        for days in range(-1, 10)
    ]
    history.append((99, "A", 1, at("2024-02-01"), None))
    expected = [
        (date(2024, 1, 31), 0, 1, 10, 4.5, 4, 8, 9),
        (date(2024, 2, 29), 1, 0, 0, None, None, None, None),
    ]
    assert_same_rows(run(analytics.shipping_lead_times, db_orders=history), expected)


def test_reconciliation_compares_normalized_ids_and_calendar_days(run):
    history = [
        (1, " 7.0", 3, at("2024-03-07 18:00"), None),
        (2, "NA", None, None, at("2024-03-08")),
        (7, "A", 1),
    ]
    sheet = [
        ("a", 2, "1", "other", "9"),
        ("B", 9, "1.0", "7", "3.0", "3/7/2024", "soon"),
        ("a", 3, "2", "NA", "1", "2024-03-07", "2024-03-09"),
        ("a", 4, "007", "A", "1"),
    ]
    expected = [
        (1, "B", 9, False, False, False, False),
        (2, "a", 3, True, True, True, True),
    ]
    assert_same_rows(
        run(quality.reconcile_sources, db_orders=history, sheet_orders=sheet), expected
    )


def test_cdc_inserts_override_and_deletes_restore_worksheet_rows(run):
    day = at("2025-01-01")
    diff_df = run(
        jobs.compare_mart_runs,
        db_orders=[(order_id, None, None, day) for order_id in (1, 2, 3)],
        db_order_changes=[
            change(1, "delete", 1, day),
            change(2, "update", 2, day),
            change(3, "update", 3, day, day),
            change(4, "insert", 4, day, day, day),
            change(5, "insert", 5, day, day),
        ],
        sheet_orders=[
            ("a", order_id, str(order_id), None, None, "2025-01-01")
            for order_id in (1, 2, 4)
        ],
        db_customers=[],
        db_employees=[],
    )
    assert_same_rows(
        diff_df,
        [
            ("1", "changed", DATABASE_SOURCE, SHEET_SOURCE, UNDELIVERED, UNDELIVERED),
            ("2", "removed", DATABASE_SOURCE, None, UNDELIVERED, None),
            ("4", "changed", SHEET_SOURCE, DATABASE_SOURCE, UNDELIVERED, DELIVERED),
            ("5", "added", None, DATABASE_SOURCE, None, UNDELIVERED),
        ],
    )


def test_status_history_keeps_zero_length_periods(run):
    day1, day2 = at("2025-01-01"), at("2025-01-02")
    shipment = change(2, "update", 1, day2, day1, day2)
    changes = [
        change(1, "update", 1, day1, day1),
        shipment,
        shipment,
        change(3, "delete", 1, day2),
    ]
    assert_same_rows(
        run(
            jobs.delivery_status_history,
            db_orders=[(1,), (2,)],
            db_order_changes=changes,
        ),
        [
            (1, 1, UNDELIVERED, None, day2),
            (1, 2, DELIVERED, day2, day2),
            (1, 3, "deleted", day2, None),
            (2, 1, UNDELIVERED, None, None),
        ],
    )


def test_filters_include_full_days_and_allow_empty_results(run):
    dec_31 = date(2023, 12, 31)
    jan_1 = date(2024, 1, 1)
    staged_rows = [
        make_staged_row(at("2023-12-31 23:59:59.997"), at("2024-01-02")),
        make_staged_row(at("2024-01-01")),
        make_staged_row(None),
    ]
    filters = [
        (1, dec_31, dec_31, None),
        (2, jan_1, dec_31, "Tous"),
        (3, None, None, "livré"),
        (4, dec_31, None, "Tous"),
    ]
    expected = [
        (1, 1, 1, 0, 100.0, 2023),
        (2, 0, 0, 0, 0.0, None),
        (3, 0, 0, 0, 0.0, None),
        (4, 2, 1, 1, 50.0, 2024),
    ]
    assert_same_rows(
        run(reports.kpis_per_filter, stage_orders=staged_rows, report_filters=filters),
        expected,
    )
