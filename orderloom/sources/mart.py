"""The published mart: Parquet partitioned by order year and sorted newest first within each partition.

Reports on a date range benefit from partition pruning, and because the files are
sorted, Parquet statistics skip most of the remaining data outside the range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom import filesystem, schema
from orderloom.errors import OrderloomError
from orderloom.functions import calendar_year
from orderloom.operators.cleaning import drop_undated, parse_dates
from orderloom.operators.columns import union_sources
from orderloom.operators.ordering import (
    repartition_by_date_range,
    sort_newest_first,
    newest_first_sort_keys,
)
from orderloom.operators.skew import lookup
from orderloom.sources.csv_tables import read_csv
from orderloom.sources.stages import (
    ROWS_TABLE,
    FileFormat,
    open_stage,
    read_stage,
    write_stage,
)
from orderloom.sources.store import TableStore
from orderloom.workspace import Workspace, materialize

YEAR_COLUMN = "order_year"
STORED_MART_SCHEMA = schema.layout(schema.MART, order_year=schema.INT)

# Each rebuilt year is a separate table in the mart's store, named with this prefix plus the year.
_REBUILT_PREFIX = "rebuilt_"


def publish_mart(
    orders: DataFrame, path: str, file_format: FileFormat = "parquet"
) -> int:
    """Overwrite the entire mart, including years absent from `orders`, and return the row count.

    CSV output is a single sequence of files, sorted newest first and not partitioned by year.
    """
    df = orders.select(*schema.MART.names)
    if file_format == "csv":
        return write_stage(sort_newest_first(df), path, "csv")
    return write_stage(_sort_by_year(df), path, folders_by=[YEAR_COLUMN])


def replace_year(orders: DataFrame, path: str, year: int) -> None:
    """Atomically overwrite the `year` partition with that year's `orders`, leaving other years unchanged."""
    store = _open_partitioned_store(orders.sparkSession, path)
    with Workspace(store.spark) as workspace:
        # Materialize first: sorting scans its input twice, and `orders` may be a full extract.
        df = workspace.materialize(
            orders.where(calendar_year("order_date") == year).select(*schema.MART.names)
        )
        _sort_by_year(df).write.partitionBy(YEAR_COLUMN).parquet(
            store.new_segment(f"{_REBUILT_PREFIX}{year}")
        )
    store.commit()


def open_mart(spark: SparkSession, path: str, cache: bool = False) -> DataFrame:
    """Read the dated orders from a published mart or from a single CSV file with the mart's columns.

    A partitioned mart also includes `order_year`. Set `cache` to keep the rows in memory for
    interactive use.
    """
    if filesystem.is_file(spark, path):
        string_schema = schema.layout(**dict.fromkeys(schema.MART.names, schema.STRING))
        df = parse_dates(read_csv(spark, path, string_schema, line_end=None))
    elif (store := open_stage(spark, path, "load")).notes["file_format"] == "csv":
        df = read_stage(spark, path, schema.MART, "load")
    else:
        df = _read_all_years(store)
    mart = drop_undated(df)
    return mart.cache() if cache else mart


def read_mart_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read the mart, adding each row's 1-based `position` in storage order."""
    # Spark names its files part-<task>-<id>.c<count>. Both numbers can exceed their zero padding, so sort numerically.
    file_numbers = (
        F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long").alias(name)
        for name, pattern in (("task", r"^part-(\d+)"), ("file", r"\.c(\d+)\."))
    )
    df = _read_all_years(
        _open_partitioned_store(spark, path),
        *file_numbers,
        F.col("_metadata.row_index").alias("place"),
    )
    return with_stored_position(
        df.withColumn("age", -F.col(YEAR_COLUMN)), ["age", "task", "file"]
    )


def with_stored_position(df: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Add a 1-based `position` to mart rows, using the `file_order` columns and a consecutive per-file `place`.

    The position is the row's index within its file plus the row count of all preceding files,
    so only one row per file needs to be sorted.
    """
    file_stats = df.groupBy(*file_order).agg(
        F.count("*").alias("count"), F.max("place").alias("last_place")
    )
    running_count = F.sum("count").over(
        Window.orderBy(*file_order).rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = materialize(
        file_stats.select(
            *file_order, (running_count - F.col("last_place")).alias("offset")
        )
    )
    position = (F.col("offset") + F.col("place")).alias("position")
    return lookup(df, offsets, file_order).select(position, *schema.MART.names)


def summarize_year_partitions(mart: DataFrame) -> DataFrame:
    """Return order counts and the date range for each year partition."""
    return mart.groupBy(YEAR_COLUMN).agg(
        F.count("*").alias("volume"),
        F.count_if(F.col("status") == schema.DELIVERED).alias("delivered"),
        F.count_if(F.col("company_name") == schema.UNKNOWN_CUSTOMER).alias(
            "unknown_customers"
        ),
        F.count_if(F.col("employee_name") == schema.UNASSIGNED).alias("unassigned"),
        F.min("order_date").alias("oldest"),
        F.max("order_date").alias("newest"),
    )


def _sort_by_year(df: DataFrame) -> DataFrame:
    # Sort by the partition column first so the writer skips its own sort and preserves this order.
    partitioned = repartition_by_date_range(df).withColumn(
        YEAR_COLUMN, calendar_year("order_date")
    )
    return partitioned.sortWithinPartitions(YEAR_COLUMN, *newest_first_sort_keys())


def _open_partitioned_store(spark: SparkSession, path: str) -> TableStore:
    store = open_stage(spark, path, "load")
    if store.notes["file_format"] == "csv":
        raise OrderloomError(
            f"the mart at {path} was published as CSV and has no year folders"
        )
    return store


def _read_all_years(store: TableStore, *extra_columns: Column) -> DataFrame:
    rebuilt = {
        int(table.removeprefix(_REBUILT_PREFIX)): table
        for table in store.tables()
        if table != ROWS_TABLE
    }
    published = store.read(ROWS_TABLE, STORED_MART_SCHEMA).where(
        ~F.col(YEAR_COLUMN).isin(list(rebuilt))
    )
    dfs = [
        published,
        *(store.read(table, STORED_MART_SCHEMA) for table in rebuilt.values()),
    ]
    return union_sources(df.select("*", *extra_columns) for df in dfs)
