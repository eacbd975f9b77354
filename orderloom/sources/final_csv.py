"""Publish the final table as plain CSV files in a fixed directory, for use by external tools.

The files are numbered, and each run overwrites those of the previous run. No files are deleted:
if an earlier run wrote more files, the extra ones are truncated to the header. Writes are atomic
per file but not across files, so readers should wait for a run to finish.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem, schema
from orderloom.errors import OrderloomError
from orderloom.sources.csv_tables import export_csv, read_csv
from orderloom.sources.mart import with_stored_position
from orderloom.workspace import Workspace, materialize

_HEADER = (
    ",".join(schema.CSV_HEADERS[name] for name in schema.MART.names) + "\n"
).encode()
_FILE_NAME = "orders-{:07d}.csv"
_FILE_GLOB = "orders-" + "[0-9]" * 7 + ".csv"


def publish_final_csv(orders: DataFrame, path: str) -> None:
    """Overwrite the final table at `path` with `orders`, newest first when read in file name order.

    All rows are staged before any published file changes, so a failed write leaves the table intact.
    Files outside the naming pattern are never touched; a matching file with an unexpected header fails the job.
    """
    spark = orders.sparkSession
    if filesystem.is_file(spark, path):
        raise OrderloomError(f"{path} is a file; the final table needs a folder")
    existing_names = filesystem.list_matching_names(spark, path, _FILE_GLOB)
    for name in existing_names:
        if (
            filesystem.read_bytes(spark, filesystem.join(path, name), len(_HEADER))
            != _HEADER
        ):
            raise OrderloomError(
                f"{filesystem.join(path, name)} is not part of a final table"
            )

    # Stage the files on the target file system so that renaming them copies no data.
    with Workspace(spark, inside=path) as staging:
        export_csv(orders, staging.path("rows"))
        parts = sorted(
            filesystem.list_matching_names(spark, staging.path("rows"), "part-*.csv"),
            key=_part_file_sort_key,
        )
        staged_paths = {
            _FILE_NAME.format(index): staging.path(f"rows/{part}")
            for index, part in enumerate(parts)
        }
        for name in set(existing_names) - set(staged_paths):
            staged_paths[name] = staging.path(name)
            filesystem.create_file(spark, staged_paths[name], _HEADER)
        for name, staged_path in staged_paths.items():
            filesystem.commit_file(spark, staged_path, filesystem.join(path, name))


def read_final_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in the directory, adding each record's 1-based `position` in storage order."""
    # A multiline CSV file is read by a single task, so its generated IDs are consecutive.
    location_columns = {
        "file": F.input_file_name(),
        "place": F.monotonically_increasing_id(),
    }
    return with_stored_position(
        materialize(read_csv(spark, path, schema.MART).withColumns(location_columns)),
        ["file"],
    )


def _part_file_sort_key(part: str) -> tuple[int, int]:
    """Parse part-<task>-<id>-c<count>.csv into a numeric sort key, as both numbers can exceed their zero padding."""
    _, task, *_, count = part.removesuffix(".csv").split("-")
    return int(task), int(count.removeprefix("c"))
