"""Tests that each catalog query matches its reference SQL, where one is defined."""

import sys

import pytest

from orderloom.catalog import discover_queries
from orderloom.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}

# Queries that return rows for empty input, or that write data, iterate or use sketches.
SENSITIVE_TO_EMPTY_INPUT = [
    "backfill_mart_year",
    "cleaning_audit",
    "customer_concentration",
    "customer_identity_groups",
    "dashboard_report",
    "export_filtered_csv",
    "filter_choices",
    "kpi_summary",
    "monthly_growth",
    "olap_subtotals",
    "refresh_monthly_volume",
    "resume_after_stop",
    "source_counts",
    "status_share",
    "team_delivery_rollup",
]


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(QUERIES[name](spark, small_tables), SQL[name], small_tables)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_skewed_edge_case_tables(spark, awkward_tables, name):
    assert_matches_sql(QUERIES[name](spark, awkward_tables), SQL[name], awkward_tables)


@pytest.mark.parametrize(
    "name",
    ["consolidate", "reconcile_sources", "source_counts", "upsert_order_changes"],
)
def test_matches_sql_when_only_small_tables_can_be_broadcast(
    spark, medium_tables, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", 20_000)
    configure(HOT_KEY_ROWS_SETTING, 500)
    assert_matches_sql(QUERIES[name](spark, medium_tables), SQL[name], medium_tables)


@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(QUERIES[name](spark, empty_tables), SQL[name], empty_tables)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []
