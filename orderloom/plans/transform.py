"""The transform job: clean the raw stage into staging, keeping dated orders and adding a status."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.operators.cleaning import clean_orders, parse_dates
from orderloom.sources.stage_files import load_records, read_records
from orderloom.sources.stages import read_stage, write_stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Input and output row counts for a transform run."""

    rows_in: int
    rows_kept: int

    @property
    def rows_dropped(self) -> int:
        """The number of rows dropped for a missing or unparseable order date."""
        return self.rows_in - self.rows_kept


def transform(raw: DataFrame, staging_path: str) -> TransformReport:
    """Overwrite staging with the cleaned `raw` rows. Input dates may be typed or strings."""
    input_metrics = Observation()
    parsed = parse_dates(raw.select(*schema.RAW_STAGE.names)).observe(
        input_metrics, F.count("*").alias("rows")
    )
    rows_kept = write_stage(clean_orders(parsed), staging_path)
    report = TransformReport(input_metrics.get["rows"], rows_kept)
    log.info(
        "transformed: %d rows received, %d dropped, %d kept",
        report.rows_in,
        report.rows_dropped,
        rows_kept,
    )
    return report


def transform_files(
    spark: SparkSession, csv_path: str, staging_path: str, rejects_path: str
) -> TransformReport:
    """Run `transform` on raw-stage CSV files, writing malformed records to `rejects_path`."""
    return transform(
        load_records(read_records(spark, csv_path), rejects_path), staging_path
    )


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read the staging table written by `transform`."""
    return read_stage(spark, staging_path, schema.MART, "transform")
