"""Queries that apply each column function to a full input table, showing input and output values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import functions
from orderloom.operators.skew import lookup
from orderloom.sources.tables import read_table
from orderloom.sql_parts import clean_id_sql, parse_timestamp_sql, nullify_tokens_sql


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized order ID for each worksheet row."""
    return _select_sheet_cells(
        spark,
        data_dir,
        "order_id",
        functions.normalize_id("order_id").alias("clean_id"),
    )


NORMALIZE_ID_SQL = f"SELECT file_name, row_no, order_id, {clean_id_sql('order_id')} AS clean_id FROM sheet_orders"


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worksheet row's ship name before and after replacing missing-value tokens with null."""
    return _select_sheet_cells(
        spark,
        data_dir,
        "ship_name",
        functions.null_tokens("ship_name").alias("kept_name"),
    )


NULL_TOKENS_SQL = f"SELECT file_name, row_no, ship_name, {nullify_tokens_sql('ship_name')} AS kept_name FROM sheet_orders"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order date and parsed timestamp for each worksheet row."""
    return _select_sheet_cells(
        spark,
        data_dir,
        "order_date",
        functions.parse_timestamp("order_date").alias("ordered_at"),
    )


PARSE_TIMESTAMP_SQL = f"SELECT file_name, row_no, order_date, {parse_timestamp_sql('order_date')} AS ordered_at FROM sheet_orders"


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee's full name for each database order."""
    orders = read_table(spark, data_dir, "db_orders")
    employees = read_table(spark, data_dir, "db_employees")
    employee_names = employees.select(
        "employee_id",
        functions.full_name("first_name", "last_name").alias("employee_name"),
    )
    return lookup(
        orders.select("order_id", "employee_id"), employee_names, ["employee_id"]
    )


FULL_NAME_SQL = """
SELECT order_id, employee_id, first_name || ' ' || last_name AS employee_name
FROM db_orders LEFT JOIN db_employees USING (employee_id)"""


def calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date of each raw-stage order."""
    return _select_order_dates(
        spark, data_dir, functions.calendar_day("order_date").alias("order_day")
    )


CALENDAR_DAY_SQL = (
    "SELECT order_id, order_date, order_date::DATE AS order_day FROM stage_orders"
)


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each raw-stage order."""
    return _select_order_dates(
        spark, data_dir, functions.calendar_year("order_date").alias("order_year")
    )


CALENDAR_YEAR_SQL = (
    "SELECT order_id, order_date, year(order_date)::INT AS order_year FROM stage_orders"
)


def month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day of each raw-stage order's reporting month."""
    return _select_order_dates(
        spark, data_dir, functions.month_end("order_date").alias("month_end")
    )


MONTH_END_SQL = (
    "SELECT order_id, order_date, last_day(order_date) AS month_end FROM stage_orders"
)


def format_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each raw-stage order, formatted for reports."""
    return _select_order_dates(
        spark, data_dir, functions.format_day("order_date").alias("day_label")
    )


FORMAT_DAY_SQL = "SELECT order_id, order_date, strftime(order_date, '%d/%m/%Y') AS day_label FROM stage_orders"


def safe_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of dated orders delivered per customer ID, or 0 if it has no dated orders."""
    delivered_count = F.count_if(
        F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull()
    )
    delivered_pct = functions.safe_percent(delivered_count, F.count("order_date"))
    return (
        read_table(spark, data_dir, "stage_orders")
        .groupBy("customer_id")
        .agg(delivered_pct.alias("delivered_pct"))
    )


SAFE_PERCENT_SQL = """
SELECT customer_id,
    coalesce(100 * count(order_date) FILTER (shipped_date IS NOT NULL) / nullif(count(order_date), 0), 0)
        AS delivered_pct
FROM stage_orders GROUP BY customer_id"""


def _select_sheet_cells(
    spark: SparkSession, data_dir: str, input_col: str, output_col: Column
) -> DataFrame:
    return read_table(spark, data_dir, "sheet_orders").select(
        "file_name", "row_no", input_col, output_col
    )


def _select_order_dates(
    spark: SparkSession, data_dir: str, output_col: Column
) -> DataFrame:
    return read_table(spark, data_dir, "stage_orders").select(
        "order_id", "order_date", output_col
    )
