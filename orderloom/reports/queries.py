"""Predefined report queries over a directory of input tables, each paired with its SQL equivalent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom import schema
from orderloom.operators.cleaning import clean_orders
from orderloom.operators.selection import ReportFilter
from orderloom.reports import per_filter, views
from orderloom.reports.dashboard import report
from orderloom.sources.csv_tables import export_csv, read_csv
from orderloom.sources.mart import publish_mart
from orderloom.sources.tables import read_table
from orderloom.sql_parts import DATED, KPI_AGGREGATES
from orderloom.workspace import Workspace, make_scratch_path

_TOP_NAMES_SQL = "SELECT company_name FROM {} GROUP BY 1 ORDER BY count(*) DESC, company_name LIMIT 10"
_PER_FILTER_CTE = f"""{DATED}, per_filter AS (
    SELECT filter_id, o.* FROM report_filters f LEFT JOIN dated o
    ON (start_date IS NULL OR order_date::DATE >= start_date) AND (end_date IS NULL OR order_date::DATE <= end_date)
        AND (f.status IS NULL OR f.status = 'Tous' OR f.status = o.status))"""


def read_staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read `stage_orders` for reporting: drop rows with no order date, fill missing names and add a status."""
    return clean_orders(read_table(spark, folder, "stage_orders"))


STAGED_ORDERS_SQL = f"WITH {DATED} SELECT * FROM dated"


def dashboard_report(
    spark: SparkSession,
    folder: str,
    report_filter: ReportFilter = ReportFilter(date(2021, 3, 15), date(2025, 6, 30)),
) -> DataFrame:
    """Publish a mart, run the report job on it and return the rows of all its charts."""
    workspace = Workspace(spark)
    publish_mart(read_staged_orders(spark, folder), workspace.path("mart"))
    return report(
        spark, workspace.path("mart"), workspace.path("report"), report_filter
    ).chart_rows()


DASHBOARD_REPORT_SQL = f"""
WITH {DATED}, chosen AS (SELECT * FROM dated WHERE order_date::DATE BETWEEN '2021-03-15' AND '2025-06-30')
SELECT view_name, month_end, order_date, company_name, employee_name, status, volume FROM (
    SELECT 'total' AS view_name, count(*) AS volume FROM chosen
    UNION ALL BY NAME SELECT 'status' AS view_name, status, count(*) AS volume FROM chosen GROUP BY status
    UNION ALL BY NAME SELECT 'monthly' AS view_name, last_day(order_date) AS month_end, status, count(*) AS volume
        FROM chosen GROUP BY ALL
    UNION ALL BY NAME SELECT 'top_customers' AS view_name, company_name, status, count(*) AS volume
        FROM chosen WHERE company_name IN ({_TOP_NAMES_SQL.format("chosen")}) GROUP BY ALL
    UNION ALL BY NAME SELECT 'employees' AS view_name, employee_name, status, count(*) AS volume
        FROM chosen GROUP BY ALL
    UNION ALL BY NAME SELECT 'olap' AS view_name, order_date, company_name, employee_name, status, count(*) AS volume
        FROM chosen GROUP BY ALL)"""


def export_filtered_csv(
    spark: SparkSession,
    folder: str,
    report_filter: ReportFilter = ReportFilter(
        date(2022, 1, 1), date(2024, 12, 31), schema.UNDELIVERED
    ),
) -> DataFrame:
    """Export the filtered orders to CSV and read the export back."""
    path = make_scratch_path(spark, "export")
    export_csv(report_filter.apply(read_staged_orders(spark, folder)), path)
    return read_csv(spark, path, schema.MART)


EXPORT_FILTERED_CSV_SQL = f"""
WITH {DATED}
SELECT nullif(COLUMNS('_id$|_name$'), ''), order_date, shipped_date, nullif(source, '') AS source, status
FROM dated WHERE order_date::DATE BETWEEN '2022-01-01' AND '2024-12-31' AND status = 'Non Livré'"""


def filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date range and status options for the dashboard filters."""
    return views.filter_choices(read_staged_orders(spark, folder))


FILTER_CHOICES_SQL = f"""
WITH {DATED}, choices AS (SELECT 'Tous' AS status UNION SELECT status FROM dated)
SELECT status, row_number() OVER (ORDER BY status <> 'Tous', status)::INT AS position,
    (SELECT min(order_date)::DATE FROM dated) AS min_date, (SELECT max(order_date)::DATE FROM dated) AS max_date,
    (SELECT strftime(min(order_date), '%d/%m/%Y') FROM dated) AS min_label,
    (SELECT strftime(max(order_date), '%d/%m/%Y') FROM dated) AS max_label
FROM choices"""


def get_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return views.date_bounds(read_staged_orders(spark, folder))


DATE_BOUNDS_SQL = "SELECT min(order_date)::DATE AS min_date, max(order_date)::DATE AS max_date FROM stage_orders"


def get_distinct_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct order statuses."""
    return views.status_values(read_staged_orders(spark, folder))


STATUS_VALUES_SQL = f"WITH {DATED} SELECT DISTINCT status FROM dated"


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, delivered and undelivered counts, the delivery rate and the latest order year."""
    return views.kpi_summary(read_staged_orders(spark, folder))


KPI_SUMMARY_SQL = f"WITH {DATED} SELECT {KPI_AGGREGATES} FROM dated"


def total_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total order count."""
    return views.total_orders(read_staged_orders(spark, folder))


TOTAL_ORDERS_SQL = f"SELECT total_orders FROM ({KPI_SUMMARY_SQL})"


def count_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered and undelivered orders."""
    return views.delivery_counts(read_staged_orders(spark, folder))


DELIVERY_COUNTS_SQL = f"SELECT delivered, undelivered FROM ({KPI_SUMMARY_SQL})"


def compute_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of orders delivered."""
    return views.delivery_rate(read_staged_orders(spark, folder))


DELIVERY_RATE_SQL = f"SELECT delivered_pct FROM ({KPI_SUMMARY_SQL})"


def get_latest_order_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year of the latest order."""
    return views.last_activity(read_staged_orders(spark, folder))


LAST_ACTIVITY_SQL = f"SELECT last_year FROM ({KPI_SUMMARY_SQL})"


def status_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count and share of the total for each status."""
    return views.status_share(read_staged_orders(spark, folder))


STATUS_SHARE_SQL = f"""
WITH {DATED}
SELECT status, count(*) AS volume, count(*) / (SELECT count(*) FROM dated) AS share FROM dated GROUP BY 1"""


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by month and status for the trend chart."""
    return views.monthly_volume(read_staged_orders(spark, folder))


MONTHLY_VOLUME_SQL = f"""
WITH {DATED} SELECT last_day(order_date) AS month_end, status, count(*) AS volume FROM dated GROUP BY ALL"""


def customer_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by customer name."""
    return views.customer_volume(read_staged_orders(spark, folder))


CUSTOMER_VOLUME_SQL = (
    f"WITH {DATED} SELECT company_name, count(*) AS volume FROM dated GROUP BY ALL"
)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by order count."""
    return views.top_customers(read_staged_orders(spark, folder))


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY volume DESC, company_name)::INT AS position, *
FROM ({CUSTOMER_VOLUME_SQL}) QUALIFY position <= 10"""


def get_top_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders placed by the top ten customers."""
    return views.orders_of_top_customers(read_staged_orders(spark, folder))


ORDERS_OF_TOP_CUSTOMERS_SQL = f"WITH {DATED} SELECT * FROM dated WHERE company_name IN ({_TOP_NAMES_SQL.format('dated')})"


def top_customer_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status for each of the top ten customers."""
    return views.top_customer_status(read_staged_orders(spark, folder))


TOP_CUSTOMER_STATUS_SQL = f"""
SELECT company_name, status, count(*) AS volume FROM ({ORDERS_OF_TOP_CUSTOMERS_SQL}) GROUP BY ALL"""


def count_by_employee_and_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered and undelivered orders for each employee."""
    return views.employee_status(read_staged_orders(spark, folder))


EMPLOYEE_STATUS_SQL = f"WITH {DATED} SELECT employee_name, status, count(*) AS volume FROM dated GROUP BY ALL"


def olap_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by timestamp, customer, employee and status for the OLAP view."""
    return views.olap_volume(read_staged_orders(spark, folder))


OLAP_VOLUME_SQL = f"""
WITH {DATED} SELECT order_date, company_name, employee_name, status, count(*) AS volume FROM dated GROUP BY ALL"""


def olap_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by year, customer and employee, with all subtotals for drill-down."""
    return views.olap_subtotals(read_staged_orders(spark, folder))


OLAP_SUBTOTALS_SQL = f"""
WITH {DATED}
SELECT year(order_date)::INT AS order_year, company_name, employee_name, count(*) AS volume,
    count(shipped_date) AS delivered
FROM dated GROUP BY CUBE (order_year, company_name, employee_name) HAVING count(*) > 0"""


def get_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders with row numbers, newest first."""
    return views.order_details(read_staged_orders(spark, folder))


ORDER_DETAILS_SQL = f"""
WITH {DATED}
SELECT row_number() OVER (ORDER BY order_date DESC, order_id NULLS FIRST, customer_id NULLS FIRST, company_name,
    employee_id NULLS FIRST, employee_name, shipped_date NULLS FIRST, source NULLS FIRST) AS position, *
FROM dated"""


def order_details_page(
    spark: SparkSession, folder: str, page: int = 3, page_size: int = 100
) -> DataFrame:
    """Return one page of the order list; `page` is 1-based."""
    return views.order_details(
        read_staged_orders(spark, folder),
        limit=page_size,
        offset=(page - 1) * page_size,
    )


ORDER_DETAILS_PAGE_SQL = (
    f"SELECT * FROM ({ORDER_DETAILS_SQL}) WHERE position BETWEEN 201 AND 300"
)


def kpis_per_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    return per_filter.kpis_per_filter(
        read_staged_orders(spark, folder), read_table(spark, folder, "report_filters")
    )


KPIS_PER_FILTER_SQL = f"WITH {_PER_FILTER_CTE} SELECT filter_id, {KPI_AGGREGATES} FROM per_filter GROUP BY filter_id"


def top_customers_per_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers for each saved filter."""
    filters = read_table(spark, folder, "report_filters")
    return per_filter.top_customers_per_filter(
        read_staged_orders(spark, folder), filters
    )


TOP_CUSTOMERS_PER_FILTER_SQL = f"""
WITH {_PER_FILTER_CTE}
SELECT filter_id, row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, company_name)::INT AS position,
    company_name, count(*) AS volume, count(shipped_date) AS delivered
FROM per_filter WHERE order_date IS NOT NULL GROUP BY filter_id, company_name QUALIFY position <= 10"""


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers with orders matching each saved filter."""
    filters = read_table(spark, folder, "report_filters")
    return per_filter.estimate_active_customers_per_filter(
        read_staged_orders(spark, folder), filters
    )


EXACT_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_PER_FILTER_CTE}
SELECT filter_id, count(order_date) AS total_orders, count(DISTINCT customer_id) AS customers
FROM per_filter GROUP BY filter_id"""
