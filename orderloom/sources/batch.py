"""Key-range pruning for matching a small batch against a large table."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.operators.skew import with_join_hint, fits_in_memory, join_on
from orderloom.workspace import Workspace

# Roughly how many key ranges can be pushed down to Parquet cheaply. Larger batches get wider ranges, not more.
_MAX_RANGES = 100
_LEVELS = 22

# Spark re-evaluates each range on every row the Parquet scan returns. Beyond a few ranges
# this costs more than it saves in the join, and the JVM no longer compiles the predicate.
_RANGES_PER_ROW = 8


@dataclass(frozen=True)
class KeyedBatch:
    """A materialized batch and the value ranges that cover its `key` column.

    When a table's files are sorted by that key, Parquet statistics allow skipping data outside
    the ranges, so one old order in a batch adds one range instead of a scan of the years in between.
    """

    rows: DataFrame
    key: str

    @classmethod
    def store(cls, df: DataFrame, key: str, workspace: Workspace) -> Self:
        """Materialize `df` in the workspace, since it is read several times."""
        return cls(workspace.materialize(df), key)

    @cached_property
    def in_ranges(self) -> Column:
        """A predicate that matches all batch keys with few false positives and never evaluates to null."""
        key_col = F.col(self.key)
        keys_df = self.rows.select(self.key)
        ranges = [
            (value, value) for (value,) in keys_df.distinct().take(_MAX_RANGES + 1)
        ]
        if len(ranges) > _MAX_RANGES:
            keys_by_level = keys_df.withColumn(
                "level", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1)))
            )
            prefix_counts = keys_by_level.groupBy("level").agg(
                F.approx_count_distinct(self._beginning(F.col("level")), 0.1)
            )
            finest_level = max(
                level
                for level, count in prefix_counts.collect()
                if count <= _MAX_RANGES
            )
            prefix_bounds = keys_df.groupBy(self._beginning(F.lit(finest_level))).agg(
                F.min(key_col), F.max(key_col)
            )
            ranges = [(lower, upper) for _, lower, upper in prefix_bounds.collect()]
        predicate = _build_range_predicate(
            key_col, sorted(set(ranges) - {(None, None)})
        )
        return (
            predicate | key_col.isNull()
            if (None, None) in ranges
            else predicate & key_col.isNotNull()
        )

    def matches_in(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is in the batch, using a null-safe semi join."""
        return self._join(
            table if fits_in_memory(table) else table.where(self.in_ranges), "left_semi"
        )

    def others_in(self, table: DataFrame) -> DataFrame:
        """Anti-join `table` to the batch keys. If they are too large to broadcast, shuffle only in-range rows."""
        if fits_in_memory(self.rows.select(self.key)):
            return self._join(table, "left_anti")
        return table.where(~self.in_ranges).unionByName(
            self._join(table.where(self.in_ranges), "left_anti")
        )

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        return join_on(
            table,
            with_join_hint(self.rows.select(self.key).distinct()),
            [self.key],
            how,
            match_nulls=True,
        )

    def _beginning(self, level: Column) -> Column:
        """Return the key's bit or character prefix; a higher `level` gives a longer prefix."""
        if isinstance(self.rows.schema[self.key].dataType, IntegralType):
            return F.call_function(
                "shiftright", F.col(self.key).cast("long"), 3 * (_LEVELS - 1 - level)
            )
        return F.left(F.col(self.key).cast("string"), level)


def _build_range_predicate(key: Column, ranges: list[tuple[Any, Any]]) -> Column:
    """Build a compact predicate that covers all of the sorted `ranges`.

    If there are too many, single-key ranges become one IN list and the rest are merged across all but the widest gaps.
    """
    if len(ranges) <= _RANGES_PER_ROW:
        return _any_of([key.between(*bounds) for bounds in ranges])
    point_keys = [lower for lower, upper in ranges if lower == upper]
    intervals = [(lower, upper) for lower, upper in ranges if lower != upper]
    ranked_gap_indices = sorted(
        range(1, len(intervals)),
        key=lambda i: -_key_distance(intervals[i - 1][1], intervals[i][0]),
    )
    split_indices = sorted(
        {0, *ranked_gap_indices[: _RANGES_PER_ROW - 1], len(intervals)}
    )
    predicates = [
        key.between(
            intervals[start][0], max(upper for _, upper in intervals[start:end])
        )
        for start, end in pairwise(split_indices)
    ]
    return _any_of([*predicates, key.isin(point_keys)] if point_keys else predicates)


def _key_distance(lower: Any, upper: Any) -> int:
    """Return the difference between integer keys, or the negated common prefix length for other keys."""
    return (
        upper - lower
        if isinstance(lower, int)
        else -len(commonprefix([str(lower), str(upper)]))
    )


def _any_of(predicates: list[Column]) -> Column:
    """Combine `predicates` with OR in a balanced tree, since Spark traverses expressions recursively."""
    if len(predicates) < 2:
        return predicates[0] if predicates else F.lit(False)
    return _any_of(predicates[: len(predicates) // 2]) | _any_of(
        predicates[len(predicates) // 2 :]
    )
