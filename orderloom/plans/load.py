"""Load staging data into the published mart."""

import logging

from pyspark.sql import SparkSession

from orderloom.plans.transform import read_staging
from orderloom.sources.final_csv import publish_final_csv
from orderloom.sources.mart import publish_mart
from orderloom.sources.stages import FileFormat, get_current_folder

log = logging.getLogger(__name__)


def load(
    spark: SparkSession,
    staging_path: str,
    mart_path: str,
    file_format: FileFormat = "parquet",
) -> int:
    """Overwrite the mart with the staging data, sorted newest first, and return the row count."""
    row_count = publish_mart(read_staging(spark, staging_path), mart_path, file_format)
    log.info(
        "published %d orders as %s; the files are in %s",
        row_count,
        mart_path,
        get_current_folder(spark, mart_path),
    )
    return row_count


def load_final_csv(spark: SparkSession, staging_path: str, csv_path: str) -> None:
    """Publish the staging data as plain CSV in the folder `csv_path`, a path that is stable across runs."""
    publish_final_csv(read_staging(spark, staging_path), csv_path)
    log.info("the final table lies in %s", csv_path)
