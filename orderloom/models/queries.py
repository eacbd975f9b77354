"""Queries that run the models on a folder of input tables.

The predictions have no SQL equivalent, so the SQL next to each query gives its ground truth or baseline.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.queries import dated_history
from orderloom.models import forecast, orders, segments
from orderloom.reports.queries import read_staged_orders
from orderloom.sources.tables import read_table, read_tables
from orderloom.sql_parts import DATED

TRAINING_CUTOFF = date(2024, 1, 1)

_LEAD_DAYS = "CASE WHEN shipped_date::DATE >= order_date::DATE THEN (shipped_date::DATE - order_date::DATE)::INT END"


def predict_non_delivery(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the non-delivery risk of each order placed on or after `cutoff`."""
    return orders.predict_non_delivery(read_table(spark, folder, "db_orders"), cutoff)


DELIVERY_OUTCOMES_SQL = f"""
SELECT order_id, shipped_date IS NULL AS undelivered FROM db_orders WHERE order_date >= '{TRAINING_CUTOFF}'"""


def predict_lead_time(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the lead time in days of each order placed on or after `cutoff`."""
    return orders.predict_lead_time(read_table(spark, folder, "db_orders"), cutoff)


ACTUAL_LEAD_TIMES_SQL = f"""
SELECT order_id, {_LEAD_DAYS} AS actual_days FROM db_orders WHERE order_date >= '{TRAINING_CUTOFF}'"""
PAST_MEDIAN_LEAD_TIME_SQL = (
    f"SELECT median({_LEAD_DAYS}) FROM db_orders WHERE order_date < '{TRAINING_CUTOFF}'"
)


def suggest_employee(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest an employee for each order placed on or after `cutoff`."""
    return orders.suggest_employee(
        *read_tables(spark, folder, "db_orders", "db_employees"), cutoff
    )


ACTUAL_EMPLOYEES_SQL = f"""
SELECT order_id, e.employee_id FROM db_orders o LEFT JOIN db_employees e ON o.employee_id = e.employee_id
WHERE order_date >= '{TRAINING_CUTOFF}'"""


def forecast_monthly_volume(
    spark: SparkSession, folder: str, year: int = 2025
) -> DataFrame:
    """Return each employee's forecast and actual order volume for each month of `year`."""
    return forecast.forecast_monthly_volume(read_staged_orders(spark, folder), year)


ACTUAL_MONTHLY_VOLUME_SQL = f"""
WITH {DATED}, planned AS (
    SELECT DISTINCT employee_name, last_day(make_date(2025, unnest(range(1, 13)), 1)) AS month_end
    FROM dated WHERE year(order_date) < 2025)
SELECT p.employee_name, month_end, count(order_date) AS volume
FROM planned p LEFT JOIN dated o ON o.employee_name = p.employee_name AND last_day(order_date) = month_end
GROUP BY ALL"""
FLAT_FORECAST_SQL = f"""
WITH {DATED} SELECT employee_name, count(*) / 12 AS forecast FROM dated WHERE year(order_date) = 2024 GROUP BY 1"""


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by order volume, recency and delivery rate."""
    return segments.segment_customers(dated_history(spark, folder))


CUSTOMER_PROFILES_SQL = """
SELECT customer_id, count(*) AS volume, count(shipped_date) / count(*) AS delivered_share,
    ((SELECT max(order_date)::DATE FROM db_orders) - max(order_date)::DATE)::INT AS days_idle
FROM db_orders WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id"""
