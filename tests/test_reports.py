"""Tests for the report job and order list, using the worked example data."""

from datetime import date

import pytest

from orderloom import schema
from orderloom.operators.selection import ReportFilter
from orderloom.reports import views
from orderloom.reports.dashboard import report
from orderloom.sources.mart import publish_mart
from tests.builders import frame
from tests.comparison import assert_same_rows, to_tuples
from tests.worked_example import BETA_COMPANY_NAME, EXPECTED_MART


@pytest.fixture(scope="module")
def mart_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mart"))
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), path)
    return path


@pytest.mark.usefixtures("as_if_large")
def test_default_report_includes_all_orders(spark, mart_path, tmp_path):
    full_report = report(spark, mart_path, str(tmp_path))
    assert to_tuples(full_report.period) == [("31/01/1996", "01/03/2006")]
    assert_same_rows(full_report.kpis, [(7, 4, 3, 400 / 7, 2006)])
    assert_same_rows(full_report.status, [("Livré", 4, 4 / 7), ("Non Livré", 3, 3 / 7)])
    assert (date(1996, 1, 31), "Livré", 2) in to_tuples(full_report.monthly)
    assert (full_report.monthly.count(), full_report.olap.count()) == (6, 6)
    assert to_tuples(full_report.orders) == EXPECTED_MART
    assert {
        total
        for _, total in to_tuples(
            full_report.chart_rows().groupBy("view_name").sum("volume")
        )
    } == {7}


def test_period_filter_includes_entire_end_date(spark, mart_path, tmp_path):
    january_report = report(
        spark, mart_path, str(tmp_path), ReportFilter(None, date(1996, 1, 31), "Livré")
    )
    assert to_tuples(january_report.period) == [("31/01/1996", "31/01/1996")]
    assert to_tuples(january_report.top_customers) == [("Alpha Foods", "Livré", 2)]
    assert to_tuples(january_report.employees) == [("Ana Roy", "Livré", 2)]


def test_report_returns_zeros_when_no_orders_match(spark, mart_path, tmp_path):
    empty_report = report(
        spark,
        mart_path,
        str(tmp_path),
        ReportFilter(date(1997, 1, 1), date(1997, 12, 31)),
    )
    assert to_tuples(empty_report.kpis) == [(0, 0, 0, 0.0, None)]
    assert to_tuples(empty_report.chart_rows().select("view_name", "volume")) == [
        ("total", 0)
    ]


def test_top_customers_breaks_ties_by_name_ascending(spark):
    top_df = views.top_customers(frame(spark, schema.MART, EXPECTED_MART), k=3)
    assert to_tuples(top_df) == [
        (1, "Alpha Foods", 3),
        (2, BETA_COMPANY_NAME, 2),
        (3, "Client Inconnu", 1),
    ]


def test_shallow_and_deep_pages_have_no_gaps_or_overlaps(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(views, "SHALLOW_PAGE_ROWS", 5)
    orders = frame(spark, schema.MART, EXPECTED_MART + EXPECTED_MART)
    pages = [
        to_tuples(views.order_details(orders, limit=5, offset=offset))
        for offset in (0, 5, 10)
    ]
    expected_rows = (row for row in EXPECTED_MART for _ in range(2))
    assert [row for page in pages for row in page] == [
        (position, *row) for position, row in enumerate(expected_rows, start=1)
    ]
