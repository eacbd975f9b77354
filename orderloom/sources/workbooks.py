"""Read orders from manually maintained XLSX workbooks whose headers vary from file to file.

`decode_workbooks` parses each file once. Validation results, cells and order rows are all
projections of its output, so none of them needs a shuffle or a join.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from orderloom import filesystem, schema
from orderloom.errors import SourceUnavailable
from orderloom.operators.columns import conform_to_schema, union_sources
from orderloom.operators.skew import repartition_if_small
from orderloom.sources import sheet_rows, xlsx
from orderloom.sources.availability import Source, opening
from orderloom.sources.folders import (
    IGNORED_FILES_PATTERN,
    InputFiles,
    relative_file_name,
)
from orderloom.sources.sheet_rows import ACCEPTED, iter_decoded_rows
from orderloom.sources.stages import set_aside
from orderloom.workspace import materialize

# Pickle the decoder modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sheet_rows)

WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"

DECODED_SCHEMA = schema.layout(
    schema.SHEET,
    saved_at=schema.TIMESTAMP,
    verdict=schema.STRING,
    data_rows=schema.LONG,
    error=schema.STRING,
    header_row=ArrayType(schema.STRING),
    cells=ArrayType(schema.STRING),
)

_FILES_SCHEMA = schema.layout(schema.WORKBOOK_FILES, error=schema.STRING)
_ROWS_PER_BATCH = 10_000


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` recursively and return each file's `content` or `error`, ignoring lock and marker files."""
    with opening():
        if not filesystem.exists(spark, path):
            raise SourceUnavailable(f"there are no workbooks at {path}")
        binary_files = spark.read.load(
            path, "binaryFile", pathGlobFilter=WORKBOOK_GLOB, recursiveFileLookup=True
        )
        return union_sources(
            [as_workbook_files(binary_files, path), list_skipped_files(spark, path)]
        )


def as_workbook_files(binary_files: DataFrame, path: str) -> DataFrame:
    """Project `binaryFile` rows to `file_name` (relative to `path`), `saved_at` and `content`."""
    files = binary_files.select(
        relative_file_name(binary_files.sparkSession, path, F.col("path")).alias(
            "file_name"
        ),
        F.col("modificationTime").cast(schema.TIMESTAMP).alias("saved_at"),
        "content",
    )
    return files.where(~F.col("file_name").rlike(IGNORED_FILES_PATTERN))


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_name` and `error` for the non-XLSX, empty and hidden files that Spark skips under `path`."""
    files = InputFiles.at(spark, path)
    errors = {
        name: "not an XLSX file"
        for name in files.readable
        if not name.lower().endswith((".xlsx", ".xlsm"))
    }
    errors |= dict.fromkeys(files.empty, "the file is empty")
    errors |= dict.fromkeys(
        files.hidden, "a name that starts with '_' or '.' hides the file; rename it"
    )
    columns = {
        "file_name": pa.array(errors, pa.string()),
        "error": pa.array(errors.values(), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def decode_workbooks(files: DataFrame, with_cells: bool = False) -> DataFrame:
    """Decode workbooks into one summary row per file plus the non-empty data rows of accepted files.

    A summary row has a null `row_no` and holds the file's `verdict` and `data_rows`, or the `error` that
    made it unreadable. `with_cells` returns the rows of all readable files, including every cell and header.
    """
    arrow_schema = to_arrow_schema(DECODED_SCHEMA)
    header_aliases = schema.SHEET_HEADERS

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (file for batch in batches for file in batch.to_pylist())
        rows = (
            row
            for file in file_records
            for row in iter_decoded_rows(file, header_aliases, with_cells)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return repartition_if_small(
        conform_to_schema(files, _FILES_SCHEMA), "file_name"
    ).mapInArrow(decode_partition, DECODED_SCHEMA)


def get_validation_results(decoded: DataFrame) -> DataFrame:
    """Return each file's validation status, headers and data row count."""
    return decoded.where(F.col("row_no").isNull()).select(
        "file_name",
        "saved_at",
        "verdict",
        F.array_join("header_row", "|").alias("headers"),
        "data_rows",
        "error",
    )


def rejected_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the validation results for files that cannot be loaded."""
    return get_validation_results(decoded).where(F.col("verdict") != ACCEPTED)


def get_workbook_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell of files decoded `with_cells`, including rejected files."""
    cells = decoded.select(
        "file_name",
        "row_no",
        "header_row",
        F.posexplode("cells").alias("place", "value"),
    )
    return cells.where(F.col("value").isNotNull()).select(
        "file_name",
        "row_no",
        (F.col("place") + 1).alias("col_no"),
        F.get("header_row", "place").alias("header"),
        "value",
    )


def get_workbook_orders(decoded: DataFrame) -> DataFrame:
    """Return the uncleaned rows of accepted workbooks in the worksheet schema."""
    return decoded.where(
        F.col("row_no").isNotNull() & (F.col("verdict") == ACCEPTED)
    ).select(*schema.SHEET.names)


def load_workbooks(files: DataFrame, rejects_path: str) -> DataFrame:
    """Decode `files` once, report rejected files at `rejects_path` and return the orders."""
    decoded = materialize(decode_workbooks(files))
    set_aside(rejected_workbooks(decoded), rejects_path, "workbooks")
    return get_workbook_orders(decoded)


def read_workbooks(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Read orders from an XLSX file or a folder of them using `load_workbooks`."""
    return load_workbooks(read_workbook_files(spark, path), rejects_path)


def workbook_source(path: str, rejects_path: str) -> Source:
    """Wrap `read_workbooks` as a job's worksheet source."""
    return lambda spark: read_workbooks(spark, path, rejects_path)
