"""Data quality queries over a folder of input tables, alongside their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import clean_orders, drop_undated
from orderloom.operators.ordering import top_rows
from orderloom.operators.queries import UNION_SOURCES_SQL, union_sources
from orderloom.quality import dates, duplicates, keys, names, unify
from orderloom.reports.views import (
    TOP_CUSTOMERS,
    customer_sort_order,
    count_deliveries_by,
)
from orderloom.sources.tables import read_table, read_tables
from orderloom.sql_parts import (
    LOOKUPS,
    RAW,
    SHEET,
    clean_id_sql,
    folded,
    parse_timestamp_sql,
    trim_sql,
    nullify_tokens_sql,
)

_ORDER_TABLES = ("db_orders", "sheet_orders")
_LOOKUP_TABLES = ("db_customers", "db_employees")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows ingested from each source."""
    return duplicates.count_rows_by_source(union_sources(spark, folder))


INGEST_COUNTS_SQL = (
    f"SELECT source, count(*) AS rows_in FROM ({UNION_SOURCES_SQL}) GROUP BY source"
)


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each source's rows before and after deduplication."""
    return duplicates.source_counts(*read_tables(spark, folder, *_ORDER_TABLES))


SOURCE_COUNTS_SQL = f"""
WITH {RAW}, received AS (
    SELECT 'SQL_Server' AS source, count(*) AS rows_in FROM db_orders
    UNION ALL SELECT 'Excel_Orders', count(*) FROM sheet_orders)
SELECT received.source, rows_in, count(raw.source) AS rows_kept, rows_in - count(raw.source) AS rows_discarded
FROM received LEFT JOIN raw ON raw.source = received.source GROUP BY 1, 2"""


def discarded_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worksheet row dropped by deduplication, with a reference to the retained row."""
    return duplicates.discarded_duplicates(*read_tables(spark, folder, *_ORDER_TABLES))


DISCARDED_DUPLICATES_SQL = f"""
WITH {RAW}
SELECT DISTINCT s.file_name, s.row_no, s.order_id, w.source AS winner_source, w.file_name AS winner_file,
    w.row_no AS winner_row_no
FROM sheet s JOIN raw w ON s.order_id IS NOT DISTINCT FROM w.order_id
WHERE w.source = 'SQL_Server' OR s.file_name <> w.file_name OR s.row_no <> w.row_no"""


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Flag field mismatches for orders present in both the worksheets and the database."""
    return duplicates.reconcile_sources(*read_tables(spark, folder, *_ORDER_TABLES))


RECONCILE_SOURCES_SQL = f"""
WITH {SHEET}
SELECT o.order_id, file_name, row_no, s.customer_id IS DISTINCT FROM {clean_id_sql("o.customer_id")} AS customer_differs,
    s.employee_id IS DISTINCT FROM o.employee_id::VARCHAR AS employee_differs,
    s.order_date::DATE IS DISTINCT FROM o.order_date::DATE AS order_day_differs,
    s.shipped_date::DATE IS DISTINCT FROM o.shipped_date::DATE AS shipped_day_differs
FROM db_orders o JOIN sheet s ON s.order_id = o.order_id::VARCHAR
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY file_name, row_no) = 1"""


def orders_lost_to_undated_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders missing from the mart because deduplication kept an undated row over a dated one."""
    return duplicates.find_orders_lost_in_dedup(
        *read_tables(spark, folder, *_ORDER_TABLES)
    )


ORDERS_LOST_TO_UNDATED_WINNER_SQL = f"""
WITH {RAW}, dated_sheet AS (
    SELECT DISTINCT order_id, file_name, row_no, order_date FROM sheet WHERE order_date IS NOT NULL)
SELECT order_id, source AS winner_source, count(*) OVER (PARTITION BY order_id) AS dated_rows,
    s.file_name, s.row_no, s.order_date
FROM raw JOIN dated_sheet s USING (order_id) WHERE raw.order_date IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.file_name, s.row_no) = 1"""


def id_cleaning_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find worksheet order ids corrupted by cleaning, and flag those that collide with another order."""
    return duplicates.find_id_cleaning_collisions(
        *read_tables(spark, folder, *_ORDER_TABLES)
    )


ID_CLEANING_COLLISIONS_SQL = rf"""
WITH ids AS (
    SELECT {clean_id_sql(nullify_tokens_sql("s.order_id"))} AS order_id,
        regexp_replace({trim_sql("s.order_id")}, '^([+-]?\d+)\.0+$', '\1') AS careful_id
    FROM sheet_orders s)
SELECT order_id, careful_id, count(*) AS row_count,
    order_id IN (SELECT order_id::VARCHAR FROM db_orders)
        OR EXISTS (SELECT 1 FROM ids o WHERE o.order_id = ids.order_id AND o.careful_id <> ids.careful_id) AS collides
FROM ids WHERE order_id <> careful_id GROUP BY order_id, careful_id"""


def suspected_double_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find probable duplicate orders entered under different ids."""
    return duplicates.find_suspected_duplicates(read_table(spark, folder, "db_orders"))


SUSPECTED_DOUBLE_ENTRIES_SQL = """
WITH spaced AS (
    SELECT *, lag(order_id) OVER run AS previous_order_id,
        epoch_us(order_date) - lag(epoch_us(order_date)) OVER run AS gap
    FROM db_orders WHERE customer_id IS NOT NULL AND employee_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW run AS (PARTITION BY customer_id, employee_id ORDER BY order_date, order_id))
SELECT order_id, previous_order_id, customer_id, employee_id, gap // 1000000 AS gap_seconds
FROM spaced WHERE gap <= 600000000"""


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer and employee keys missing from the lookup tables, with their row counts."""
    return keys.find_unmatched_keys(
        *read_tables(spark, folder, *_ORDER_TABLES, *_LOOKUP_TABLES)
    )


UNMATCHED_KEYS_SQL = f"""
WITH {SHEET}, {LOOKUPS}, used AS (
    SELECT 'SQL_Server' AS source, 'customer' AS kind, customer_id AS key_value FROM db_orders
    UNION ALL SELECT 'SQL_Server', 'employee', employee_id::VARCHAR FROM db_orders
    UNION ALL SELECT 'Excel_Orders', 'customer', customer_id FROM sheet
    UNION ALL SELECT 'Excel_Orders', 'employee', employee_id FROM sheet),
known AS (
    SELECT 'SQL_Server' AS source, kind, stored_id AS key_value FROM lists
    UNION ALL SELECT 'Excel_Orders', kind, clean_id FROM lists)
SELECT source, kind, key_value, count(*) AS row_count
FROM used ANTI JOIN known USING (source, kind, key_value) GROUP BY ALL"""


def resolve_names_in_id_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve names entered in worksheet id cells to their ids."""
    return keys.resolve_names_in_id_cells(
        *read_tables(spark, folder, "sheet_orders", *_LOOKUP_TABLES)
    )


RESOLVE_NAMES_IN_ID_CELLS_SQL = f"""
WITH unmatched AS ({UNMATCHED_KEYS_SQL}), {LOOKUPS}
SELECT u.kind, key_value, row_count, count(stored_id) AS candidates,
    CASE WHEN count(stored_id) = 1 THEN min(stored_id) END AS resolved_id
FROM unmatched u LEFT JOIN lists l ON l.kind = u.kind AND {folded("name")} = {folded("key_value")}
WHERE source = 'Excel_Orders' AND key_value IS NOT NULL GROUP BY 1, 2, 3"""


def sheet_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count each workbook's missing ids, failed lookups, unparseable dates and rows in the mart."""
    return keys.profile_sheet_quality(
        *read_tables(spark, folder, *_ORDER_TABLES, *_LOOKUP_TABLES)
    )


SHEET_QUALITY_BY_FILE_SQL = f"""
WITH {RAW}
SELECT file_name, count(*) AS row_count, count(*) - count(s.order_id) AS no_order_id,
    count(*) - count(s.company_name) AS no_company_name, count(*) - count(s.employee_name) AS no_employee_name,
    count(*) FILTER (s.name_from = 'ship_name') AS ship_name_used, count(*) - count(s.order_date) AS undated,
    count(raw.order_date) AS in_mart
FROM (SELECT DISTINCT * FROM named_sheet) s LEFT JOIN raw USING (file_name, row_no) GROUP BY file_name"""


def order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of a week or more in each source's orders."""
    return dates.find_order_gaps(read_table(spark, folder, "stage_orders"))


ORDER_GAPS_SQL = """
WITH busy AS (SELECT DISTINCT source, order_date::DATE AS day FROM stage_orders)
SELECT a.source, a.day + 1 AS first_day, min(b.day) - 1 AS last_day, (min(b.day) - a.day - 1)::INT AS days
FROM busy a JOIN busy b ON a.source = b.source AND b.day > a.day GROUP BY a.source, a.day HAVING days >= 7"""


def date_forms_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each workbook's date formats and count dates that probably had day and month swapped."""
    return dates.profile_date_formats(read_table(spark, folder, "sheet_orders"))


DATE_FORMS_BY_FILE_SQL = rf"""
WITH cells AS (
    SELECT file_name, unnest([order_date, shipped_date]) AS cell
    FROM (SELECT DISTINCT file_name, row_no, order_date, shipped_date FROM sheet_orders)),
readings AS (
    SELECT file_name, {trim_sql(nullify_tokens_sql("cell"))} AS text, {parse_timestamp_sql("cell")} AS as_read,
        CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}}') AND right(text, 4) BETWEEN '1678' AND '2261'
            THEN try_strptime(text, '%d/%m/%Y') END AS as_day_first
    FROM cells)
SELECT file_name, count(as_read) FILTER (text NOT LIKE '%/%') AS iso,
    count(as_read) FILTER (text LIKE '%/%') AS month_first, count(as_day_first) FILTER (as_read IS NULL) AS day_first,
    count(*) - iso - month_first - day_first AS unreadable,
    CASE WHEN day_first > 0 THEN count(*) FILTER (as_read <> as_day_first) ELSE 0 END AS at_risk
FROM readings WHERE text <> '' GROUP BY file_name"""


def company_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer id's company names with their validity periods."""
    return names.build_company_name_history(read_table(spark, folder, "stage_orders"))


COMPANY_NAME_HISTORY_SQL = """
WITH daily AS (
    SELECT customer_id, order_date::DATE AS valid_from, company_name FROM stage_orders
    WHERE customer_id IS NOT NULL AND company_name IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY count(*) DESC, company_name) = 1),
starts AS (
    SELECT * FROM daily
    QUALIFY company_name IS DISTINCT FROM lag(company_name) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT *, (row_number() OVER later)::INT AS version_no, lead(valid_from) OVER later AS valid_to
FROM starts WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from)"""


def shared_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find company names under which reports merge the orders of multiple customer ids."""
    return names.find_shared_company_names(
        drop_undated(read_table(spark, folder, "stage_orders"))
    )


SHARED_COMPANY_NAMES_SQL = """
SELECT company_name, customer_id, count(*) AS volume, count(*) OVER same_name AS id_count,
    count(*) / sum(count(*)) OVER same_name AS share
FROM stage_orders WHERE order_date IS NOT NULL AND company_name IS NOT NULL AND customer_id IS NOT NULL
GROUP BY company_name, customer_id WINDOW same_name AS (PARTITION BY company_name) QUALIFY id_count > 1"""


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer ids linked by shared current or former names."""
    return names.customer_identity_groups(read_table(spark, folder, "stage_orders"))


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE ids AS (
    SELECT customer_id AS member, count(*) AS volume FROM stage_orders WHERE customer_id IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT customer_id, company_name FROM stage_orders WHERE company_name <> ''),
links AS (SELECT a.customer_id AS member, b.customer_id AS other FROM named a JOIN named b USING (company_name)),
reach(customer_id, member) AS (
    SELECT member, member FROM ids UNION SELECT customer_id, other FROM reach JOIN links USING (member))
SELECT customer_id, min(member) AS group_id, count(*) AS group_size, sum(volume)::BIGINT AS group_rows
FROM reach JOIN ids USING (member) GROUP BY customer_id"""


def match_ship_names(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy match ship names to the nearest customer."""
    return names.match_ship_names(
        *read_tables(spark, folder, "sheet_orders", "db_customers")
    )


def resolve_customer_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each distinct pair of customer id and name to its canonical company."""
    return unify.customer_aliases(
        *read_tables(spark, folder, "db_customers", "sheet_orders", "stage_orders")
    )


def unify_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Build one record per company, consolidating its ids, former names and misspelled ship names."""
    return unify.build_company_records(resolve_customer_aliases(spark, folder))


def top_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten canonical companies, counting a renamed customer's orders together across names."""
    orders = unify.with_canonical_company(
        read_table(spark, folder, "stage_orders"),
        resolve_customer_aliases(spark, folder),
    )
    volumes = count_deliveries_by(
        clean_orders(orders.dropna(subset="customer_id")), "customer_id", "company_name"
    )
    return top_rows(volumes, [*customer_sort_order(), "customer_id"], TOP_CUSTOMERS)
