"""Run individual pipeline steps on a folder of input tables to inspect their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom import schema
from orderloom.operators import cleaning, columns, dedup, enrich, ordering, selection
from orderloom.sources.tables import read_table, read_tables, table_path
from orderloom.sql_parts import (
    DATED,
    LOOKUPS,
    ENRICHED_SHEET,
    RAW,
    RAW_COLUMNS,
    SHEET,
    STATUS,
    clean_id_sql,
)

_SHEET_ROW_KEY = dedup.SHEET_PRIORITY


def clean_sheet_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return worksheet rows with placeholder tokens set to null and ids normalized to the database key format."""
    return _read_clean_sheet(spark, folder).select(
        *_SHEET_ROW_KEY, *cleaning.ID_COLUMNS, "ship_name"
    )


CLEAN_SHEET_CELLS_SQL = f"""
WITH {SHEET} SELECT file_name, row_no, order_id, customer_id, employee_id, ship_name FROM sheet"""


def parse_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the order and ship dates of worksheet rows; unparseable dates become null."""
    return _read_clean_sheet(spark, folder).select(
        *_SHEET_ROW_KEY, *cleaning.DATE_COLUMNS
    )


PARSE_SHEET_DATES_SQL = (
    f"WITH {SHEET} SELECT file_name, row_no, order_date, shipped_date FROM sheet"
)


def enrich_sheet_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Add customer and employee names to every worksheet row, before deduplication."""
    enriched = enrich.enrich_sheet(
        _read_clean_sheet(spark, folder), *_read_lookup_tables(spark, folder)
    )
    return enriched.select(
        *_SHEET_ROW_KEY,
        "order_id",
        "customer_id",
        "company_name",
        "name_from",
        "employee_id",
        "employee_name",
    )


ENRICH_SHEET_ORDERS_SQL = f"""
WITH {ENRICHED_SHEET}
SELECT file_name, row_no, order_id, customer_id, company_name, name_from, employee_id, employee_name FROM named_sheet"""


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each worksheet row's customer name in the database, without the ship-name fallback."""
    keys = _read_clean_sheet(spark, folder).select(*_SHEET_ROW_KEY, "customer_id")
    return enrich.lookup_customer(keys, read_table(spark, folder, "db_customers"))


LOOKUP_CUSTOMER_SQL = f"""
WITH {ENRICHED_SHEET} SELECT file_name, row_no, customer_id, listed_name AS company_name FROM named_sheet"""


def lookup_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each worksheet row's employee name in the database."""
    keys = _read_clean_sheet(spark, folder).select(*_SHEET_ROW_KEY, "employee_id")
    return enrich.lookup_employee(keys, read_table(spark, folder, "db_employees"))


LOOKUP_EMPLOYEE_SQL = f"WITH {ENRICHED_SHEET} SELECT file_name, row_no, employee_id, employee_name FROM named_sheet"


def lookup_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worksheet row's customer name and ship name, falling back to the latter if the lookup fails."""
    sheet = _read_clean_sheet(spark, folder).select(
        *_SHEET_ROW_KEY, "customer_id", "ship_name"
    )
    enriched = enrich.lookup_customer(sheet, read_table(spark, folder, "db_customers"))
    return columns.fill_nulls_from(enriched, "company_name", "ship_name")


FILL_FROM_SQL = f"WITH {ENRICHED_SHEET} SELECT file_name, row_no, customer_id, ship_name, company_name FROM named_sheet"


def enrich_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add customer and employee names to database orders."""
    return enrich.enrich_history(
        read_table(spark, folder, "db_orders"), *_read_lookup_tables(spark, folder)
    )


ENRICH_HISTORY_SQL = """
SELECT db_orders.*, company_name, first_name || ' ' || last_name AS employee_name
FROM db_orders LEFT JOIN db_customers USING (customer_id) LEFT JOIN db_employees USING (employee_id)"""


def refresh_stale_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored orders with their current customer and employee names."""
    return enrich.refresh_names(
        _read_stage_orders(spark, folder), *_read_lookup_tables(spark, folder)
    )


REFRESH_STALE_NAMES_SQL = f"""
WITH {LOOKUPS}
SELECT o.* REPLACE (coalesce(c.name, o.company_name) AS company_name,
        coalesce(e.name, o.employee_name) AS employee_name),
    coalesce(c.name, o.company_name) IS DISTINCT FROM o.company_name
        OR coalesce(e.name, o.employee_name) IS DISTINCT FROM o.employee_name AS renamed
FROM stage_orders o
LEFT JOIN first_entries c ON c.kind = 'customer' AND c.clean_id = {clean_id_sql("o.customer_id")}
LEFT JOIN first_entries e ON e.kind = 'employee' AND e.clean_id = {clean_id_sql("o.employee_id")}"""


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Conform database orders to the raw stage schema, casting ids to strings and adding missing columns."""
    return columns.conform_to_schema(
        read_table(spark, folder, "db_orders"),
        schema.RAW_STAGE,
        {"source": schema.DATABASE_SOURCE},
    )


CONFORM_SQL = """
SELECT order_id::VARCHAR AS order_id, customer_id, NULL::VARCHAR AS company_name, employee_id::VARCHAR AS employee_id,
    NULL::VARCHAR AS employee_name, order_date, shipped_date, 'SQL_Server' AS source
FROM db_orders"""


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the worksheet's key columns; if any is missing, raise an error listing the available columns."""
    required = [*_SHEET_ROW_KEY, "order_id", "customer_id"]
    return columns.require_columns(
        spark.read.parquet(table_path(folder, "sheet_orders")), required
    ).select(*required)


REQUIRE_COLUMNS_SQL = (
    "SELECT file_name, row_no, order_id, customer_id FROM sheet_orders"
)


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    """Tag database orders with their source and its deduplication priority."""
    return columns.tag_source(
        read_table(spark, folder, "db_orders"), schema.DATABASE_SOURCE, priority=1
    )


TAG_SOURCE_SQL = "SELECT *, 'SQL_Server' AS source, 1 AS priority FROM db_orders"


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Union database and worksheet orders, before deduplication."""
    history = tag_source(spark, folder)
    with_string_ids = history.withColumns(
        {name: history[name].cast("string") for name in cleaning.ID_COLUMNS}
    )
    return columns.union_sources(
        [
            with_string_ids,
            columns.tag_source(
                _read_clean_sheet(spark, folder), schema.SHEET_SOURCE, 2
            ),
        ]
    )


UNION_SOURCES_SQL = f"""
WITH {SHEET}
SELECT * REPLACE (order_id::VARCHAR AS order_id, employee_id::VARCHAR AS employee_id) FROM ({TAG_SOURCE_SQL})
UNION ALL BY NAME SELECT * EXCLUDE (saved_at), 'Excel_Orders' AS source, 2 AS priority FROM sheet"""


def dedup_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-priority row for each order id, with its source and worksheet lineage."""
    return dedup.dedup_by_priority(
        union_sources(spark, folder), ["order_id"], ["priority", *_SHEET_ROW_KEY]
    )


DEDUP_BY_PRIORITY_SQL = f"""
SELECT * FROM ({UNION_SOURCES_SQL})
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY priority, file_name, row_no) = 1"""


def consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Build the extract job's raw stage without writing it."""
    return dedup.consolidate(
        *read_tables(spark, folder, "db_orders", "sheet_orders"),
        *_read_lookup_tables(spark, folder),
    )


CONSOLIDATE_SQL = f"WITH {RAW} SELECT {RAW_COLUMNS} FROM raw"


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing names in raw-stage rows with default labels."""
    return columns.fill_defaults(
        _read_stage_orders(spark, folder), cleaning.DEFAULT_NAMES
    )


FILL_DEFAULTS_SQL = """
SELECT * REPLACE (coalesce(company_name, 'Client Inconnu') AS company_name,
    coalesce(employee_name, 'Non Assigné') AS employee_name)
FROM stage_orders"""


def with_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Add the delivery status to raw-stage rows."""
    return cleaning.with_delivery_status(_read_stage_orders(spark, folder))


WITH_DELIVERY_STATUS_SQL = f"SELECT *, {STATUS} AS status FROM stage_orders"


def drop_undated(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw-stage rows with a null order date."""
    return cleaning.drop_undated(_read_stage_orders(spark, folder))


DROP_UNDATED_SQL = "SELECT * FROM stage_orders WHERE order_date IS NOT NULL"


def filter_period(
    spark: SparkSession,
    folder: str,
    start: date | None = date(2021, 3, 15),
    end: date | None = date(2025, 6, 30),
) -> DataFrame:
    """Return orders dated from `start` to `end`, inclusive."""
    return selection.filter_period(
        cleaning.clean_orders(_read_stage_orders(spark, folder)), start, end
    )


FILTER_PERIOD_SQL = f"WITH {DATED} SELECT * FROM dated WHERE order_date::DATE BETWEEN '2021-03-15' AND '2025-06-30'"


def filter_status(
    spark: SparkSession, folder: str, status: str | None = schema.UNDELIVERED
) -> DataFrame:
    """Return orders with the given delivery status."""
    return selection.filter_status(
        cleaning.clean_orders(_read_stage_orders(spark, folder)), status
    )


FILTER_STATUS_SQL = f"WITH {DATED} SELECT * FROM dated WHERE status = 'Non Livré'"


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders in the mart's sort order, newest first."""
    return ordering.sort_newest_first(
        cleaning.clean_orders(_read_stage_orders(spark, folder))
    )


NEWEST_FIRST_SQL = (
    f"WITH {DATED} SELECT * FROM dated ORDER BY order_date DESC, order_id NULLS FIRST"
)


def _read_stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_orders")


def _read_clean_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sheet(read_table(spark, folder, "sheet_orders"))


def _read_lookup_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "db_customers", "db_employees")
