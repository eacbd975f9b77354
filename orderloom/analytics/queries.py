"""Predefined analytics queries over a directory of input tables, each paired with its reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import customers, employees, estimates, trends
from orderloom.operators.cleaning import drop_undated
from orderloom.reports.queries import CUSTOMER_VOLUME_SQL, read_staged_orders
from orderloom.sources.tables import read_table
from orderloom.sql_parts import DATED, DATED_HISTORY


def dated_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the database orders that have a non-null order date."""
    return drop_undated(read_table(spark, folder, "db_orders"))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly volume with month-on-month and year-on-year growth and a trailing total."""
    return trends.monthly_growth(read_staged_orders(spark, folder))


MONTHLY_GROWTH_SQL = f"""
WITH {DATED}, counted AS (SELECT date_trunc('month', order_date) AS month, count(*) AS volume FROM dated GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM counted),
months AS (SELECT month, coalesce(volume, 0) AS volume FROM calendar LEFT JOIN counted USING (month))
SELECT last_day(month) AS month_end, volume,
    100 * (volume - lag(volume) OVER timeline) / nullif(lag(volume) OVER timeline, 0) AS month_growth_pct,
    100 * (volume - lag(volume, 12) OVER timeline) / nullif(lag(volume, 12) OVER timeline, 0) AS year_growth_pct,
    (sum(volume) OVER (ORDER BY month ROWS 11 PRECEDING))::BIGINT AS trailing_volume
FROM months WINDOW timeline AS (ORDER BY month)"""


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return shipping lead-time statistics per order month."""
    return trends.shipping_lead_times(dated_history(spark, folder))


SHIPPING_LEAD_TIMES_SQL = f"""
WITH {DATED_HISTORY}, leads AS (
    SELECT last_day(order_date) AS month_end, (shipped_date::DATE - order_date::DATE)::INT AS days FROM dated_history),
months AS (
    SELECT month_end, count(*) - count(days) AS undelivered, count(*) FILTER (days < 0) AS negative,
        count(*) FILTER (days >= 0) AS measured, list(days ORDER BY days) FILTER (days >= 0) AS sorted
    FROM leads GROUP BY month_end)
SELECT month_end, undelivered, negative, measured, list_avg(sorted) AS mean_days,
    sorted[(measured + 1) // 2] AS median_days, sorted[(9 * measured + 9) // 10] AS p90_days, sorted[-1] AS max_days
FROM months"""


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, last activity and longest gap between orders."""
    return customers.customer_activity(
        read_table(spark, folder, "db_customers"), dated_history(spark, folder)
    )


CUSTOMER_ACTIVITY_SQL = f"""
WITH {DATED_HISTORY}, spaced AS (
    SELECT *, order_date::DATE - lag(order_date::DATE) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM dated_history)
SELECT customer_id, company_name, count(order_date) AS volume, count(order_date) - count(shipped_date) AS undelivered,
    min(order_date)::DATE AS first_day, max(order_date)::DATE AS last_day,
    ((SELECT max(order_date)::DATE FROM dated_history) - max(order_date)::DATE)::INT AS days_idle,
    nullif(max(gap), 0)::INT AS longest_gap_days
FROM db_customers LEFT JOIN spaced USING (customer_id) GROUP BY customer_id, company_name"""


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first order month."""
    return customers.customer_cohorts(dated_history(spark, folder))


CUSTOMER_COHORTS_SQL = f"""
WITH {DATED_HISTORY}, firsts AS (
    SELECT customer_id, last_day(min(order_date)) AS cohort_month_end FROM dated_history
    WHERE customer_id IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT cohort_month_end, count(*) AS size FROM firsts GROUP BY 1)
SELECT cohort_month_end, date_diff('month', cohort_month_end, order_date::DATE)::INT AS months_since,
    count(DISTINCT customer_id) AS active_customers, 100 * count(DISTINCT customer_id) / min(size) AS retention_pct
FROM dated_history JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month_end) GROUP BY 1, 2"""


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by volume, with their cumulative percentage of orders."""
    return customers.customer_concentration(read_staged_orders(spark, folder))


CUSTOMER_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranking AS position, 100 * sum(volume) OVER ranking / sum(volume) OVER () AS cumulative_pct
FROM ({CUSTOMER_VOLUME_SQL}) WINDOW ranking AS (ORDER BY volume DESC, company_name)"""


def employee_yearly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employees by order volume within each year."""
    return employees.employee_yearly_ranking(read_staged_orders(spark, folder))


EMPLOYEE_YEARLY_RANKING_SQL = f"""
WITH {DATED}, yearly AS (
    SELECT year(order_date)::INT AS order_year, employee_name, count(*) AS volume,
        count(DISTINCT company_name) AS customers, 100 * count(shipped_date) / count(*) AS delivered_pct
    FROM dated GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY order_year ORDER BY volume DESC)::INT AS volume_rank FROM yearly)
SELECT r.*, p.volume_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.employee_name = r.employee_name AND p.order_year = r.order_year - 1"""


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the end-of-day order backlog per employee."""
    return employees.daily_backlog(dated_history(spark, folder))


DAILY_BACKLOG_SQL = f"""
WITH {DATED_HISTORY}, moves AS (
    SELECT employee_id, order_date::DATE AS calendar_day, 1 AS step FROM dated_history
    UNION ALL
    SELECT employee_id, greatest(order_date, shipped_date)::DATE, -1 FROM dated_history WHERE shipped_date IS NOT NULL)
SELECT employee_id, calendar_day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
    (sum(sum(step)) OVER (PARTITION BY employee_id ORDER BY calendar_day))::BIGINT AS backlog
FROM moves GROUP BY employee_id, calendar_day"""


def undelivered_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each employee's undelivered orders by age to show which need follow-up."""
    return employees.undelivered_aging(read_staged_orders(spark, folder))


UNDELIVERED_AGING_SQL = f"""
WITH {DATED}, aged AS (SELECT *, max(order_date::DATE) OVER () - order_date::DATE AS days FROM dated)
SELECT employee_name,
    CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 365 THEN '91-365' ELSE '366+' END
        AS age_band,
    count(*) AS volume, min(order_date) AS oldest
FROM aged WHERE shipped_date IS NULL GROUP BY 1, 2"""


def team_delivery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up employee delivery metrics through the reporting hierarchy."""
    return employees.team_delivery_rollup(
        read_table(spark, folder, "db_employees"), dated_history(spark, folder)
    )


TEAM_DELIVERY_ROLLUP_SQL = f"""
WITH RECURSIVE {DATED_HISTORY}, teams(head, member) AS (
    SELECT employee_id, employee_id FROM db_employees
    UNION SELECT head, employee_id FROM teams JOIN db_employees ON reports_to = member)
SELECT head AS employee_id, count(DISTINCT member) AS team_size, count(order_id) FILTER (head = member) AS own_volume,
    count(order_id) AS team_volume, count(shipped_date) AS team_delivered,
    coalesce(100 * count(shipped_date) / nullif(count(order_id), 0), 0) AS delivered_pct
FROM teams LEFT JOIN dated_history o ON o.employee_id = member GROUP BY head"""


def approx_frequent_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers with at least 0.5% of all orders and estimate their volume."""
    return estimates.frequent_customers(dated_history(spark, folder))


EXACT_CUSTOMER_ORDERS_SQL = f"""
WITH {DATED_HISTORY} SELECT customer_id, count(*) AS volume FROM dated_history WHERE customer_id IS NOT NULL GROUP BY 1
"""


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 shipping lead time per employee."""
    return estimates.lead_time_quantiles(dated_history(spark, folder))


SORTED_LEAD_TIMES_SQL = """
SELECT employee_id, list_sort(list((epoch_us(shipped_date) - epoch_us(order_date)) // 1000000)) AS seconds
FROM db_orders WHERE shipped_date >= order_date GROUP BY employee_id"""


def sample_olap_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of the OLAP view that is small enough to plot."""
    return estimates.sample_olap_points(read_staged_orders(spark, folder))
