"""Read and write tables as spreadsheet-compatible CSV (RFC 4180).

Round trips are lossless, except that nulls and empty strings are both written as empty fields and read as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderloom.operators.ordering import sort_newest_first, newest_first_sort_keys
from orderloom.schema import CSV_HEADERS, MART

# Spark's defaults would escape with backslashes, trim whitespace and rewrite line endings.
_COMMON_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_READ_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to the new directory `path` as one or more CSV files, each with a header."""
    df.withColumnsRenamed(CSV_HEADERS).write.options(
        **_COMMON_OPTIONS, **_WRITE_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = "\n"
) -> DataFrame:
    """Read files written by `write_csv`, failing on a mismatched header or a malformed record.

    For files from other tools, pass `line_end=None` to auto-detect each file's line ending.
    """
    csv_schema = StructType(
        [
            StructField(CSV_HEADERS.get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    return (
        spark.read.schema(csv_schema)
        .options(**_COMMON_OPTIONS, **_READ_OPTIONS)
        .csv(path, lineSep=line_end)
        .toDF(*schema.names)
    )


def export_csv(orders: DataFrame, path: str, single_file: bool = False) -> None:
    """Export mart rows to a new directory, newest first, with part file names following the sort order.

    `single_file` moves all rows to one partition, so use it only for small exports.
    """
    df = orders.select(*MART.names)
    if single_file:
        write_csv(
            df.repartition(1).sortWithinPartitions(*newest_first_sort_keys()), path
        )
    else:
        write_csv(sort_newest_first(df), path)
