"""Streaming file sources that read folders recursively with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderloom.sources.workbooks import WORKBOOK_GLOB, as_workbook_files

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files in `folder`, up to `max_files` files per batch."""
    return _file_reader(spark, max_files).schema(schema).parquet(folder)


def read_workbook_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the XLSX files in `folder` as relative `file_name`, `saved_at` and `content`."""
    reader = (
        _file_reader(spark, max_files).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    )
    return as_workbook_files(
        reader.option("pathGlobFilter", WORKBOOK_GLOB).load(folder), folder
    )


def _file_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d").option(
        "recursiveFileLookup", True
    )
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )
