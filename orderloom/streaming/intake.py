"""Workbook ingestion: each incoming file is validated and then loaded or rejected exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom import schema
from orderloom.functions import calendar_day
from orderloom.operators.columns import conform_to_schema
from orderloom.sources.sheet_rows import ACCEPTED
from orderloom.sources.store import TableStore
from orderloom.sources.workbooks import (
    decode_workbooks,
    list_skipped_files,
    rejected_workbooks,
    get_workbook_orders,
    get_validation_results,
)
from orderloom.streaming.feeds import read_workbook_stream
from orderloom.streaming.sink import stream_into_store
from orderloom.workspace import Workspace

_VERDICTS_SCHEMA = schema.layout(
    file_name=schema.STRING,
    saved_at=schema.TIMESTAMP,
    verdict=schema.STRING,
    headers=schema.STRING,
    data_rows=schema.LONG,
    error=schema.STRING,
)
_LEDGER_SCHEMA = schema.layout(
    saved_day=schema.DATE,
    verdict=schema.STRING,
    files=schema.LONG,
    rows_loaded=schema.LONG,
)


def ingest_workbooks(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append accepted rows, record rejected files and update the ledger, in one commit per batch."""
    return stream_into_store(files, folder, _ingest_batch, every)


def watch_inbox(
    spark: SparkSession,
    inbox: str,
    folder: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest files arriving in `inbox` and its subfolders, as `ingest_workbooks` does.

    Empty, hidden and non-XLSX files never enter the stream. They are listed at startup and on
    every batch, and `read_rejected_files` reports them for as long as they are skipped.
    """

    def refresh_skipped_files(store: TableStore) -> None:
        store.replace(
            "passed_over",
            conform_to_schema(
                list_skipped_files(spark, inbox),
                _VERDICTS_SCHEMA,
                {"verdict": "unreadable"},
            ),
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        _ingest_batch(store, batch)
        refresh_skipped_files(store)

    initial_store = TableStore(spark, folder)
    refresh_skipped_files(initial_store)
    initial_store.commit()
    return stream_into_store(
        read_workbook_stream(spark, inbox, max_files), folder, process_batch, every
    )


def read_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the worksheet rows ingested so far, ready for the extract job."""
    return TableStore(spark, folder).read("rows", schema.SHEET)


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected and skipped files, with their rejection reasons and headers."""
    store = TableStore(spark, folder)
    return store.read("rejected", _VERDICTS_SCHEMA).union(
        store.read("passed_over", _VERDICTS_SCHEMA)
    )


def read_intake_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts of files and loaded rows by arrival date and validation status."""
    return TableStore(spark, folder).read("ledger", _LEDGER_SCHEMA)


def _ingest_batch(store: TableStore, batch: DataFrame) -> None:
    with Workspace(store.spark) as workspace:
        decoded = workspace.materialize(decode_workbooks(batch))
        store.append("rows", get_workbook_orders(decoded))
        store.append("rejected", rejected_workbooks(decoded))
        store.replace(
            "ledger",
            _update_ledger(
                store.read("ledger", _LEDGER_SCHEMA), get_validation_results(decoded)
            ),
        )


def _update_ledger(ledger: DataFrame, validation_results: DataFrame) -> DataFrame:
    new_entries = validation_results.select(
        calendar_day("saved_at").alias("saved_day"),
        "verdict",
        F.lit(1).alias("files"),
        F.when(F.col("verdict") == ACCEPTED, F.col("data_rows"))
        .otherwise(0)
        .alias("rows_loaded"),
    )
    totals = (F.sum(name).alias(name) for name in ("files", "rows_loaded"))
    return ledger.unionByName(new_entries).groupBy("saved_day", "verdict").agg(*totals)
