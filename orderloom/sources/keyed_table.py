"""Upserts into a stored table, at a cost that scales with batch size rather than table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.dedup import dedup_by_priority
from orderloom.operators.skew import with_join_hint, join_on
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.store import TableStore
from orderloom.workspace import Workspace


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps, for each `key`, the row with the lowest `priority` value ever merged.

    Merges are therefore idempotent and independent of how rows are batched. Each merge appends
    a segment with only the inserted and updated rows, and later segments override the base
    segment on read. All files are sorted by key, so a batch scans only its own key ranges.
    Changes are not visible to other readers until the store commits.
    """

    store: TableStore
    name: str
    schema: StructType
    key: str
    priority: Sequence[Column | str]

    def is_started(self) -> bool:
        """Return whether the table has been initialized, even if it is empty."""
        return bool(self.store.segments(self.name))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._read_from(0)

    def rows_for(self, batch: KeyedBatch) -> DataFrame:
        """Return the current rows for the keys in `batch`."""
        return self._first_per_key(
            batch.matches_in(self.store.read(self.name, self.schema))
        )

    def reset(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, whose keys must be unique, and return the stored rows."""
        return self.store.replace(
            self.name, df.select(*self.schema.names).sortWithinPartitions(self.key)
        )

    def merge(
        self,
        batch: DataFrame,
        remember: Sequence[str] = (),
        distinct_keys: bool = False,
    ) -> DataFrame:
        """Upsert and return the rows of `batch` that are new or take precedence over the stored ones.

        Each row has a `replaced` struct with the previous values of the `remember` columns, or
        null for a new key. Only those columns, the key and the priority are read from the table.
        Set `distinct_keys` to skip the deduplication shuffle when the batch's keys are known to be unique.
        """
        rank = F.struct(*self.priority)
        df = batch.select(*self.schema.names)
        with Workspace(self.store.spark) as workspace:
            incoming = KeyedBatch.store(
                df if distinct_keys else self._first_per_key(df), self.key, workspace
            )
            matched = incoming.matches_in(self.store.read(self.name, self.schema))
            existing = matched.groupBy(self.key).agg(
                F.min(F.struct(rank.alias("rank"), *remember)).alias("replaced")
            )
            # Materialize the existing rows so their size is known; if it is small, the batch avoids another shuffle.
            existing = with_join_hint(workspace.materialize(existing))
            joined = join_on(
                incoming.rows, existing, [self.key], "left", match_nulls=True
            )
            upserts = joined.where(
                F.col("replaced").isNull() | (rank < F.col("replaced.rank"))
            )
            return self.store.append(
                self.name, upserts, fold=self._read_from, sorted_by=self.key
            )

    def supersede(self, batch: DataFrame) -> None:
        """Upsert without a table lookup. `batch` must take precedence over all stored rows, e.g. a newer revision."""
        upserts = self._first_per_key(batch.select(*self.schema.names))
        self.store.append(self.name, upserts, fold=self._read_from, sorted_by=self.key)

    def _read_from(self, start: int) -> DataFrame:
        base = self.store.read(self.name, self.schema, slice(start, start + 1))
        if len(self.store.segments(self.name)) <= start + 1:
            return base
        deltas = self.store.read(self.name, self.schema, slice(start + 1, None))
        return (
            KeyedBatch(deltas, self.key)
            .others_in(base)
            .unionByName(self._first_per_key(deltas))
        )

    def _first_per_key(self, df: DataFrame) -> DataFrame:
        return dedup_by_priority(df, [self.key], self.priority)
