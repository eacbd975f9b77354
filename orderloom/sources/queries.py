"""Predefined queries that run the readers and writers against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.operators.cleaning import clean_orders
from orderloom.sources import mart, stage_files, stages, workbooks
from orderloom.sources.tables import read_table
from orderloom.sql_parts import CSV_RECORDS, DATED, RAW_COLUMNS, parse_timestamp_sql
from orderloom.workspace import Workspace, make_scratch_path


def read_workbook_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cells of every workbook regardless of its headers, and report unreadable files."""
    workspace = Workspace(spark)
    files = read_table(spark, input_dir, "workbook_files")
    decoded = workspace.materialize(workbooks.decode_workbooks(files, with_cells=True))
    unreadable = workbooks.get_validation_results(decoded).where(
        F.col("error").isNotNull()
    )
    stages.set_aside(unreadable, workspace.path("unreadable"), "unreadable workbooks")
    return workbooks.get_workbook_cells(decoded)


def validate_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each workbook for the required columns, and return the result with its actual headers."""
    decoded = workbooks.decode_workbooks(read_table(spark, input_dir, "workbook_files"))
    return workbooks.get_validation_results(decoded).select(
        "file_name", "verdict", "headers", "data_rows"
    )


def conform_workbook_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform the rows of all valid workbooks to a common schema, and report rejected workbooks."""
    return workbooks.load_workbooks(
        read_table(spark, input_dir, "workbook_files"),
        make_scratch_path(spark, "rejected"),
    )


def read_stage_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read raw-stage CSV records, quarantining files with unexpected headers and records with too many fields."""
    records = stage_files.split_records(read_table(spark, input_dir, "stage_files"))
    return stage_files.load_records(records, make_scratch_path(spark, "rejected"))


READ_STAGE_FILES_SQL = f"WITH {CSV_RECORDS} SELECT * EXCLUDE (overlong) FROM csv_records WHERE NOT overlong"


def read_rejected_stage_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw records that `read_stage_files` rejects, with the reason, so the sender can fix them."""
    return stage_files.get_rejected_records(
        stage_files.split_records(read_table(spark, input_dir, "stage_files"))
    )


REJECTED_STAGE_RECORDS_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_name, record_no, 'too_many_fields' AS reason, line AS record
FROM csv_records JOIN csv_lines USING (file_name, record_no) WHERE overlong
UNION ALL
SELECT file_name, 0, 'foreign_header', line
FROM stage_files ANTI JOIN headed_files USING (file_name)
LEFT JOIN (SELECT * FROM csv_lines WHERE record_no = 0) USING (file_name)"""


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rejected, dropped and retained raw-stage records per file."""
    return stage_files.audit_files(
        stage_files.split_records(read_table(spark, input_dir, "stage_files"))
    )


CLEANING_AUDIT_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_name, file_name IN (SELECT file_name FROM headed_files) AS header_ok,
    count(*) FILTER (overlong) AS set_aside, count(*) FILTER (NOT overlong) AS rows_in,
    count({parse_timestamp_sql("order_date")}) FILTER (NOT overlong) AS rows_kept, rows_in - rows_kept AS rows_dropped
FROM stage_files LEFT JOIN csv_records USING (file_name) GROUP BY file_name"""


def write_stage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the raw stage as Parquet and read it back as the downstream job would."""
    path = make_scratch_path(spark, "raw")
    stages.write_stage(read_table(spark, input_dir, "stage_orders"), path)
    return stages.read_stage(spark, path, schema.RAW_STAGE, "extract")


WRITE_STAGE_SQL = f"SELECT {RAW_COLUMNS} FROM stage_orders"


def write_stage_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the raw stage as CSV, replacing any previous output, and read it back as the downstream job would."""
    path = make_scratch_path(spark, "raw")
    stages.write_stage(read_table(spark, input_dir, "stage_orders"), path, "csv")
    return stages.read_stage(spark, path, schema.RAW_STAGE, "extract")


WRITE_STAGE_CSV_SQL = """
SELECT nullif(COLUMNS('_id$|_name$'), ''), order_date, shipped_date, nullif(source, '') AS source FROM stage_orders"""


def open_mart(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the mart partitioned by year and read it back as reports would."""
    path = make_scratch_path(spark, "mart")
    mart.publish_mart(clean_orders(read_table(spark, input_dir, "stage_orders")), path)
    return mart.open_mart(spark, path)


OPEN_MART_SQL = f"WITH {DATED} SELECT *, year(order_date)::INT AS order_year FROM dated"


def publish_mart_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the mart partitioned by year and summarize each partition."""
    return mart.summarize_year_partitions(open_mart(spark, input_dir))


PUBLISH_MART_BY_YEAR_SQL = f"""
SELECT order_year, count(*) AS volume, count(shipped_date) AS delivered,
    count(*) FILTER (company_name = 'Client Inconnu') AS unknown_customers,
    count(*) FILTER (employee_name = 'Non Assigné') AS unassigned, min(order_date) AS oldest, max(order_date) AS newest
FROM ({OPEN_MART_SQL}) GROUP BY order_year"""
