"""Stage outputs that each run fully overwrites. Readers see the latest completed run."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.errors import SourceUnavailable
from orderloom.sources.csv_tables import read_csv, write_csv
from orderloom.sources.store import TableStore

log = logging.getLogger(__name__)

FileFormat = Literal["parquet", "csv"]

# Name of the table that holds a stage's rows within its store.
ROWS_TABLE = "rows"


def write_stage(
    df: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    folders_by: Sequence[str] = (),
) -> int:
    """Atomically overwrite the stage at `path` and return the number of rows written."""
    store = TableStore(df.sparkSession, path)
    store.start_over()
    observation = Observation()
    observed = df.observe(observation, F.count("*").alias("rows"))
    if file_format == "csv":
        write_csv(observed, store.new_segment(ROWS_TABLE))
    else:
        observed.write.partitionBy(*folders_by).parquet(store.new_segment(ROWS_TABLE))
    store.commit(file_format=file_format)
    return observation.get["rows"]


def get_current_folder(spark: SparkSession, path: str) -> str | None:
    """Return the current data directory of the stage at `path`, or None if no run has completed."""
    return next(iter(TableStore(spark, path).segments(ROWS_TABLE)), None)


def open_stage(spark: SparkSession, path: str, producer: str) -> TableStore:
    """Open the store of a committed stage, or raise `SourceUnavailable` naming the upstream job to run."""
    store = TableStore(spark, path)
    if not store.segments(ROWS_TABLE):
        raise SourceUnavailable(
            f"{path} is missing or half written; run the {producer} job first"
        )
    return store


def read_stage(
    spark: SparkSession, path: str, schema: StructType, producer: str
) -> DataFrame:
    """Read the stage that the `producer` job wrote to `path`, using its declared schema."""
    store = open_stage(spark, path, producer)
    if store.notes["file_format"] == "csv":
        return read_csv(spark, store.segments(ROWS_TABLE)[0], schema)
    return store.read(ROWS_TABLE, schema)


def set_aside(rejects: DataFrame, path: str, description: str) -> int:
    """Quarantine `rejects` and their reasons at `path`, log a warning if there are any, and return the count."""
    count = write_stage(rejects, path)
    if count:
        log.warning(
            "%d %s set aside; the reasons are in %s",
            count,
            description,
            get_current_folder(rejects.sparkSession, path),
        )
    return count
