"""Test header mapping, required column validation and schema conformance."""

import pytest

from orderloom import schema
from orderloom.errors import MissingColumns
from orderloom.operators import columns
from orderloom.operators.cleaning import with_delivery_status
from tests.builders import at, frame
from tests.comparison import records, to_tuples


def test_column_aliases_are_coalesced_in_priority_order(spark):
    sheet_df = frame(
        spark,
        "a string, b bigint, c string, d string",
        [("by name", 7, "x", "1"), ("by name", None, "y", "2")],
    )
    mapped_df = columns.map_headers(
        sheet_df.toDF("Customer", "Customer ID", "No. of items", "OrderID"),
        schema.SHEET_HEADERS,
    )
    assert mapped_df.columns == ["customer_id", "No. of items", "order_id"]
    assert to_tuples(mapped_df) == [("7", "x", "1"), ("by name", "y", "2")]


def test_headers_match_exactly_and_duplicates_are_coalesced_left_to_right(spark):
    sheet_df = frame(spark, "a string, b string, c string", [(None, "2", "3")]).toDF(
        "Order ID", "Order ID", "order id"
    )
    assert records(columns.map_headers(sheet_df, schema.SHEET_HEADERS)) == [
        {"order_id": "2", "order id": "3"}
    ]


def test_missing_column_error_lists_available_columns(spark):
    with pytest.raises(
        MissingColumns, match=r"\['customer_id'\].*\['order_id', 'Client'\]"
    ):
        columns.require_columns(
            frame(spark, "order_id string, Client string", []),
            ["order_id", "customer_id"],
        )


def test_conform_to_schema_adds_drops_reorders_and_casts_columns(spark):
    df = frame(spark, "extra string, n string", [("x", "12"), ("y", "twelve")])
    target_schema = schema.layout(origin=schema.STRING, n=schema.LONG, day=schema.DATE)
    assert to_tuples(
        columns.conform_to_schema(df, target_schema, {"origin": "here"})
    ) == [("here", 12, None), ("here", None, None)]


def test_fill_nulls_from_is_noop_without_fallback_column(spark):
    df = frame(spark, "name string", [(None,)])
    assert to_tuples(columns.fill_nulls_from(df, "name", "ship_name")) == [(None,)]


def test_delivery_status_accepts_custom_labels(spark):
    df = frame(spark, "shipped_date timestamp_ntz", [(at("2999-01-01"),), (None,)])
    assert to_tuples(with_delivery_status(df, ("sent", "open")).select("status")) == [
        ("sent",),
        ("open",),
    ]
