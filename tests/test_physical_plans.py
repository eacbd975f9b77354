"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from orderloom.catalog import discover_queries
from orderloom.operators.cleaning import clean_sheet
from orderloom.operators.dedup import deduplicate_sheet_orders
from orderloom.operators.enrich import enrich_history, enrich_sheet
from orderloom.sources.tables import read_tables

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, small_tables, configure, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(name):
        QUERIES[name](spark, small_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_customers",
        "cleaning_audit",
        "consolidate",
        "customer_activity",
        "filter_choices",
        "forecast_monthly_volume",
        "kpis_per_filter",
        "match_ship_names",
        "top_customers_per_filter",
        "undelivered_aging",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["consolidate", "refresh_stale_names", "discarded_duplicates", "kpis_per_filter"],
)
def test_joins_respect_broadcast_threshold(plan_of, name):
    assert "Broadcast" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "filter_choices",
        "monthly_volume",
        "top_customers",
        "top_customer_status",
        "olap_volume",
    ],
)
def test_dashboard_views_use_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_" in plan


def test_period_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("filter_period")
    assert (
        "GreaterThanOrEqual(order_date,2021-03-15T00:00), LessThan(order_date,2025-07-01T00:00)"
        in plan
    )


def test_unused_columns_are_pruned(plan_of):
    assert (
        "ReadSchema: struct<company_name:string,order_date:timestamp_ntz>"
        in plan_of("customer_volume")
    )
    assert "ship_name" not in plan_of("monthly_volume_from_sources")


@pytest.mark.parametrize(
    "name",
    [
        "consolidate",
        "dedup_by_priority",
        "top_customers_per_filter",
        "sample_olap_points",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*, Partial", plan_of(name))


@pytest.mark.usefixtures("as_if_large")
def test_sheet_deduplication_shuffles_each_input_once(spark, example_tables, capsys):
    sheet, history = read_tables(spark, example_tables, "sheet_orders", "db_orders")
    deduplicate_sheet_orders(clean_sheet(sheet), history).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert re.search("WindowGroupLimit .*, Partial", plan)


@pytest.mark.usefixtures("as_if_large")
def test_employee_join_runs_after_customer_join(spark, example_tables, capsys):
    table_names = ("sheet_orders", "db_orders", "db_customers", "db_employees")
    sheet, history, *lookup_tables = read_tables(spark, example_tables, *table_names)
    for enrich, orders in [
        (enrich_history, history),
        (enrich_sheet, clean_sheet(sheet)),
    ]:
        enriched_df = enrich(orders, *lookup_tables)
        enriched_df.explain()
        assert re.findall(r"Join \[(\w+)", capsys.readouterr().out) == [
            "employee_id",
            "customer_id",
        ]
        assert enriched_df.columns[: len(orders.columns) + 2] == [
            *orders.columns,
            "employee_name",
            "company_name",
        ]


def test_pagination_uses_top_k_instead_of_global_sort(plan_of):
    plan = plan_of("order_details_page")
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
