"""Incrementally merge new workbooks into a persisted raw stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.errors import SourceUnavailable
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    LINEAGE_STAGE,
    consolidate_with_lineage,
)
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import TableStore

_MERGED_STAGE_SCHEMA = schema.layout(LINEAGE_STAGE, batch_no=schema.INT)


class MergedStage:
    """The raw stage under `path`, always equivalent to a full extract of the rows merged so far.

    A merge reads only its own batch and the stored stage. Merges are idempotent and atomic:
    an interrupted merge leaves the stage unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self,
        history: DataFrame,
        sheet: DataFrame,
        customers: DataFrame,
        employees: DataFrame,
    ) -> None:
        """Initialize the stage with the database orders and the first worksheet batch (batch 1)."""
        table = self._table()
        table.reset(
            _with_batch_no(
                consolidate_with_lineage(history, sheet, customers, employees), 1
            )
        )
        table.store.commit()

    def merge(
        self,
        sheet: DataFrame,
        customers: DataFrame,
        employees: DataFrame,
        batch_no: int,
    ) -> None:
        """Upsert a batch, inserting new orders and replacing stored rows that came from later workbooks."""
        table = self._table()
        if not table.is_started():
            raise SourceUnavailable(
                f"there is no stage at {self.path} to merge into; start it first"
            )
        table.merge(
            _with_batch_no(
                consolidate_with_lineage(None, sheet, customers, employees), batch_no
            ),
            distinct_keys=True,
        )
        table.store.commit()

    def read(self) -> DataFrame:
        """Read the raw stage with each row's source `batch_no` (0 for database rows)."""
        return self._table().read().select(*schema.RAW_STAGE.names, "batch_no")

    def _table(self) -> KeyedTable:
        priority = [F.col("source") != schema.DATABASE_SOURCE, *SHEET_PRIORITY]
        return KeyedTable(
            TableStore(self.spark, self.path),
            "orders",
            _MERGED_STAGE_SCHEMA,
            "order_id",
            priority,
        )


def _with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
    return df.withColumn(
        "batch_no",
        F.when(F.col("source") == schema.DATABASE_SOURCE, 0).otherwise(batch_no),
    )
