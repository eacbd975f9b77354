"""Input tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem, schema
from orderloom.sources.availability import opening

TABLE_SCHEMAS = {
    "db_customers": schema.CUSTOMERS,
    "db_employees": schema.layout(schema.EMPLOYEES, reports_to=schema.LONG),
    "db_orders": schema.HISTORY,
    "db_order_changes": schema.CHANGES,
    "sheet_orders": schema.layout(schema.SHEET, saved_at=schema.TIMESTAMP),
    "workbook_files": schema.WORKBOOK_FILES,
    "stage_files": schema.TEXT_FILES,
    "stage_orders": schema.RAW_STAGE,
    "report_filters": schema.REPORT_FILTERS,
}


def table_path(input_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of them."""
    return filesystem.join(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises `SourceUnavailable` if it is missing."""
    with opening():
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            table_path(input_dir, name)
        )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the requested order."""
    return [read_table(spark, input_dir, name) for name in names]
