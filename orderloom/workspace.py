"""Intermediate tables written to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.errors import OrderloomError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise OrderloomError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


class Workspace:
    """A uniquely named temporary folder, created in the shared folder or as a hidden subfolder of `inside`.

    It is deleted when its `with` block ends, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, inside: str | None = None):
        name = f"orderloom-{uuid.uuid4().hex}"
        self._root = (
            filesystem.join(inside, f"_{name}")
            if inside
            else filesystem.join(get_shared_folder(spark), name)
        )
        self._system, self._location = filesystem.resolve_hadoop_path(spark, self._root)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def path(self, name: str) -> str:
        """Return the path for an output called `name` in this workspace."""
        return filesystem.join(self._root, name)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back to truncate its lineage and give Spark size statistics."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a temporary table that is deleted when the application exits."""
    return Workspace(df.sparkSession).materialize(df)


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique temporary output path that is deleted when the application exits."""
    return Workspace(spark).path(name)
