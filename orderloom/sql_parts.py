"""Reference implementation of the business rules as common table expressions (DuckDB dialect).

Each query's `*_SQL` constant is built from these, and the tests compare the Spark output against it.
They favour clarity over performance and share no code with the jobs.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def folded(expr: str) -> str:
    """Return SQL that trims and lowercases a name for matching. Blank names become null."""
    return f"nullif(lower({trim_sql(expr)}), '')"


def nullify_tokens_sql(expr: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {expr} NOT IN ({_NULL_TOKENS}) THEN {expr} END"


def clean_id_sql(expr: str) -> str:
    """Return SQL that normalizes an ID by removing every '.0' and trimming. Blank IDs become null."""
    without_fraction = f"replace(CAST({expr} AS VARCHAR), '.0', '')"
    return f"nullif({trim_sql(without_fraction)}, '')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a manually entered date as a timestamp, or null if it is invalid."""
    expr = trim_sql(expr)
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
            AND left({expr}, 4) BETWEEN '1678' AND '2261' THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}')
            AND right({expr}, 4) BETWEEN '1678' AND '2261' THEN try_strptime({expr}, '%m/%d/%Y') END"""


STATUS = "CASE WHEN shipped_date IS NULL THEN 'Non Livré' ELSE 'Livré' END"
RAW_COLUMNS = "order_id, customer_id, company_name, employee_id, employee_name, order_date, shipped_date, source"

KPI_AGGREGATES = """count(order_date) AS total_orders, count(shipped_date) AS delivered,
    count(order_date) - count(shipped_date) AS undelivered,
    coalesce(100.0::DOUBLE * count(shipped_date) / nullif(count(order_date), 0), 0) AS delivered_pct,
    year(max(order_date))::INT AS last_year"""


def stage_orders_sql(raw_table: str) -> str:
    """Return a query that drops undated rows from `raw_table`, fills default names and adds delivery status."""
    return f"""SELECT order_id, customer_id, coalesce(company_name, 'Client Inconnu') AS company_name,
        employee_id, coalesce(employee_name, 'Non Assigné') AS employee_name, order_date, shipped_date, source,
        {STATUS} AS status
    FROM {raw_table} WHERE order_date IS NOT NULL"""


def extracted(history_table: str) -> str:
    """Return a query that unions `history_table` with `ENRICHED_SHEET` and deduplicates by order ID."""
    return f"""SELECT * FROM (
        SELECT o.order_id::VARCHAR AS order_id, o.customer_id, company_name, o.employee_id::VARCHAR AS employee_id,
            first_name || ' ' || last_name AS employee_name, order_date, shipped_date, 'SQL_Server' AS source
        FROM {history_table} o
        LEFT JOIN db_customers c ON o.customer_id = c.customer_id
        LEFT JOIN db_employees e ON o.employee_id = e.employee_id
        UNION ALL BY NAME SELECT *, 'Excel_Orders' AS source FROM named_sheet)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source DESC, file_name, row_no) = 1"""


DATED = f"dated AS ({stage_orders_sql('stage_orders')})"
DATED_HISTORY = (
    "dated_history AS (SELECT * FROM db_orders WHERE order_date IS NOT NULL)"
)

SHEET = f"""sheet AS (
    SELECT file_name, row_no, saved_at, {clean_id_sql(nullify_tokens_sql("order_id"))} AS order_id,
        {clean_id_sql(nullify_tokens_sql("customer_id"))} AS customer_id, {clean_id_sql(nullify_tokens_sql("employee_id"))} AS employee_id,
        {parse_timestamp_sql("order_date")} AS order_date, {parse_timestamp_sql("shipped_date")} AS shipped_date,
        {nullify_tokens_sql("ship_name")} AS ship_name
    FROM sheet_orders)"""

LOOKUPS = f"""lists AS (
    SELECT 'customer' AS kind, customer_id AS stored_id, {clean_id_sql("customer_id")} AS clean_id, company_name AS name
    FROM db_customers
    UNION ALL
    SELECT 'employee', employee_id::VARCHAR, {clean_id_sql("employee_id")}, first_name || ' ' || last_name
    FROM db_employees),
first_entries AS (SELECT * FROM lists QUALIFY row_number() OVER (PARTITION BY kind, clean_id ORDER BY stored_id) = 1)"""

ENRICHED_SHEET = f"""{SHEET}, {LOOKUPS}, named_sheet AS (
    SELECT s.*, c.name AS listed_name, coalesce(c.name, ship_name) AS company_name, e.name AS employee_name,
        CASE WHEN c.name IS NOT NULL THEN 'lookup' WHEN ship_name IS NOT NULL THEN 'ship_name' ELSE 'none' END
            AS name_from
    FROM sheet s
    LEFT JOIN first_entries c ON c.kind = 'customer' AND c.clean_id = s.customer_id
    LEFT JOIN first_entries e ON e.kind = 'employee' AND e.clean_id = s.employee_id)"""

RAW = f"{ENRICHED_SHEET}, raw AS ({extracted('db_orders')})"
MART = f"{RAW}, mart AS ({stage_orders_sql('raw')})"

CHANGED_HISTORY = """changed_history AS (
    SELECT order_id, customer_id, employee_id, order_date, shipped_date, change_id AS last_change_id
    FROM (SELECT * FROM db_orders UNION ALL BY NAME SELECT * FROM db_order_changes)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1
        AND change_kind IS DISTINCT FROM 'delete')"""

_CSV_CELLS = ", ".join(
    f"{nullify_tokens_sql(f'fields[{index}]')} AS {name}"
    for index, name in enumerate(RAW_COLUMNS.split(", "), start=1)
)
CSV_RECORDS = rf"""csv_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS lines FROM stage_files)),
csv_fields AS (
    SELECT file_name, record_no, line, [
        CASE WHEN cell LIKE '"%' THEN replace(substr(cell, 2, length(cell) - 2), '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM csv_lines),
headed_files AS (
    SELECT file_name FROM csv_fields
    WHERE record_no = 0 AND fields = ['OrderID', 'CustomerID', 'CompanyName', 'EmployeeID', 'EmployeeName',
        'OrderDate', 'ShippedDate', 'Source']),
csv_records AS (
    SELECT file_name, record_no, len(fields) > 8 AS overlong, {_CSV_CELLS}
    FROM csv_fields JOIN headed_files USING (file_name) WHERE record_no > 0)"""
