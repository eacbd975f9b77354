"""Output tables that a job overwrites or appends to in a single atomic commit.

Data is only ever written to new segment directories. A small versioned commit file then lists
the segments of each table, so a job that fails midway leaves the previous snapshot readable
and running reports keep their files. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import filesystem
from orderloom.operators.columns import conform_to_schema

# Segment directories created by this run, which are the only ones it may delete.
_MADE_IN_THIS_RUN: set[str] = set()


class TableStore:
    """The tables under `path` as of the latest commit, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, path: str, max_segments: int = 16):
        self.spark = spark
        self.path = path
        self.max_segments = max_segments
        commits = filesystem.list_matching_names(
            spark, filesystem.join(path, "_commits"), "*.json"
        )
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0
        state = (
            filesystem.read_json(spark, self._commit_path())
            if commits
            else {"tables": {}, "notes": {}}
        )
        self._tables: dict[str, list[str]] = state["tables"]
        self.notes: dict[str, Any] = state["notes"]

    def tables(self) -> list[str]:
        """Return the names of the existing tables."""
        return [table for table, segments in self._tables.items() if segments]

    def segments(self, table: str) -> list[str]:
        """Return the paths of the table's segment directories, oldest first."""
        return [
            filesystem.join(self.path, table, name)
            for name in self._tables.get(table, [])
        ]

    def read(
        self, table: str, schema: StructType, part: slice = slice(None)
    ) -> DataFrame:
        """Read the Parquet table, or the slice `part` of its segments. The result is empty if nothing was written."""
        paths = self.segments(table)[part]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def new_segment(self, table: str, keep: int = 0) -> str:
        """Register a new segment that replaces all but the table's first `keep` segments, and return its path."""
        name = f"{self._version + 1:010d}-{uuid.uuid4().hex[:12]}"
        self._tables[table] = [*self._tables.get(table, [])[:keep], name]
        _MADE_IN_THIS_RUN.add(segment_path := self.segments(table)[-1])
        return segment_path

    def replace(self, table: str, df: DataFrame, keep: int = 0) -> DataFrame:
        """Write `df` to a `new_segment` and return the stored rows."""
        df.write.parquet(self.new_segment(table, keep))
        return self.read(table, df.schema, slice(-1, None))

    def append(
        self,
        table: str,
        df: DataFrame,
        fold: Callable[[int], DataFrame] | None = None,
        sorted_by: str | None = None,
    ) -> DataFrame:
        """Append `df` to the table, sorting each file by `sorted_by` if given, and return the stored rows.

        When the table exceeds `max_segments`, the newest segments are compacted into one. It contains
        all their rows or, if `fold` is given, its result for the index of the first segment to compact.
        """

        def write_segment(segment_df: DataFrame, keep: int) -> DataFrame:
            return self.replace(
                table,
                segment_df.sortWithinPartitions(sorted_by) if sorted_by else segment_df,
                keep,
            )

        appended = write_segment(df, keep=len(self.segments(table)))
        if len(self.segments(table)) > self.max_segments:
            start = self._first_to_fold(table)
            write_segment(
                (
                    fold(start)
                    if fold
                    else self.read(table, df.schema, slice(start, None))
                ),
                keep=start,
            )
        return appended

    def start_over(self) -> None:
        """Exclude all existing tables and metadata from the next commit."""
        self._tables = {table: [] for table in self._tables}
        self.notes = {}

    def commit(self, **notes: Any) -> None:
        """Publish all changes since the last commit, along with the JSON-serializable metadata in `notes`."""
        self._version += 1
        self.notes |= notes
        filesystem.create_json(
            self.spark,
            self._commit_path(),
            {"tables": self._tables, "notes": self.notes},
        )

    def obsolete_folders(self) -> list[str]:
        """List the segment directories not referenced by this or later commits, for a retention job to delete."""
        return [
            filesystem.join(self.path, table, name)
            for table, active_segments in self._tables.items()
            for name in filesystem.list_matching_names(
                self.spark, filesystem.join(self.path, table), "[0-9]" * 10 + "-*"
            )
            if name not in active_segments
            and int(name.partition("-")[0]) <= self._version
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete the `obsolete_folders` written by this run. Call only once no reader needs them.

        Directories written by other runs or tools are left untouched.
        """
        for segment_path in _MADE_IN_THIS_RUN.intersection(self.obsolete_folders()):
            fs, hadoop_path = filesystem.resolve_hadoop_path(self.spark, segment_path)
            fs.delete(hadoop_path, True)
            _MADE_IN_THIS_RUN.remove(segment_path)

    def _first_to_fold(self, table: str) -> int:
        """Return the index of the first segment to compact.

        A large segment is rewritten only once the later ones together reach its size, which is rare.
        """
        sizes = [
            filesystem.size_in_bytes(self.spark, path) for path in self.segments(table)
        ]
        candidates = (
            index
            for index, size in enumerate(sizes[:-1])
            if size <= sum(sizes[index + 1 :])
        )
        return next(candidates, len(sizes) - 2)

    def _commit_path(self) -> str:
        return filesystem.join(self.path, "_commits", f"{self._version:010d}.json")

    def _empty(self, schema: StructType) -> DataFrame:
        # limit(0) lets the optimizer detect the empty relation and eliminate joins against it.
        return conform_to_schema(self.spark.range(0).drop("id"), schema).limit(0)
