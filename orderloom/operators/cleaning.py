"""Cleaning rules that parse manually entered worksheet data and prepare orders for reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import normalize_id, null_tokens, parse_timestamp
from orderloom.operators.columns import fill_defaults

ID_COLUMNS = ("order_id", "customer_id", "employee_id")
DATE_COLUMNS = ("order_date", "shipped_date")
DEFAULT_NAMES = {
    "company_name": schema.UNKNOWN_CUSTOMER,
    "employee_name": schema.UNASSIGNED,
}


def clean_cells(sheet: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null and normalize ids to the database key format."""
    normalized_ids = {name: normalize_id(null_tokens(name)) for name in ID_COLUMNS}
    return sheet.withColumns({**normalized_ids, "ship_name": null_tokens("ship_name")})


def parse_dates(df: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse the order and ship date columns that are still strings. Unparseable values become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_timestamp(name, formats)
            for name in DATE_COLUMNS
            if dtypes[name] == "string"
        }
    )


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Select the worksheet columns that jobs use, normalize ids and parse dates."""
    return parse_dates(clean_cells(sheet.select(*schema.SHEET.names)))


def delivery_status(
    labels: tuple[str, str] = (schema.DELIVERED, schema.UNDELIVERED)
) -> Column:
    """Label an order as delivered if it has a ship date, even one in the future or before the order date."""
    delivered, undelivered = labels
    return F.when(F.col("shipped_date").isNotNull(), delivered).otherwise(undelivered)


def with_delivery_status(
    orders: DataFrame, labels: tuple[str, str] = (schema.DELIVERED, schema.UNDELIVERED)
) -> DataFrame:
    """Add a `status` column, using the `labels` for delivered and undelivered."""
    return orders.withColumn("status", delivery_status(labels))


def drop_undated(orders: DataFrame) -> DataFrame:
    """Drop orders with a null order date, since they cannot be assigned to a reporting period."""
    return orders.where(F.col("order_date").isNotNull())


def clean_orders(raw_orders: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Clean raw orders for staging: parse dates, drop undated orders, add a status and fill missing names."""
    return fill_defaults(
        with_delivery_status(drop_undated(parse_dates(raw_orders, formats))),
        DEFAULT_NAMES,
    )
