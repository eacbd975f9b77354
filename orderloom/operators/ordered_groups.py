"""Skew-tolerant window functions over groups of any size.

A standard window processes each group in a single task. Here, groups with hot keys are
range-partitioned into consecutive blocks instead. The window runs within each block, and
one summary row per block carries state across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.skew import (
    build_hot_key_condition,
    join_on,
    choose_partition_count,
)
from orderloom.workspace import materialize

_BLOCK = "_block"
_CARRIED = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique within a group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Group `df` by `keys`, or as a single group if `keys` is empty. The input is read several times."""
        is_hot_key = (
            build_hot_key_condition(df, keys, miss_none=True) if keys else F.lit(True)
        )
        if is_hot_key is None:
            return cls(keys, order_by, df, None)
        num_partitions = choose_partition_count(df)
        # Materialize, because range partitioning may pick different boundaries on each evaluation.
        partitioned = df.where(is_hot_key).repartitionByRange(
            num_partitions, *keys, *order_by
        )
        blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
        # Give each block its own partition; hash partitioning would put several blocks in the same one.
        return cls(
            keys,
            order_by,
            df.where(~is_hot_key),
            blocks.repartitionById(num_partitions, _BLOCK),
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        return (
            self.whole
            if self.blocks is None
            else self.whole.unionByName(self.blocks.drop(_BLOCK))
        )

    def where(self, condition: Column) -> Self:
        """Keep the rows that meet `condition`."""
        blocks = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, whole=self.whole.where(condition), blocks=blocks)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the previous row's `value` (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add the next row's `value` (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_total(self, name: str, value: Column) -> Self:
        """Add the running sum of the non-null `value`, including the current row."""
        return self._with_running(
            name,
            value,
            F.sum,
            lambda block_sum, carry: block_sum + F.coalesce(carry, F.lit(0)),
        )

    def with_running_max(self, name: str, value: Column) -> Self:
        """Add the running maximum of `value`, including the current row; null until the first non-null value."""
        return self._with_running(name, value, F.max, F.greatest)

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> Self:
        def accumulate(
            column: Column, window: WindowSpec, frame_end: int = Window.currentRow
        ) -> Column:
            return agg_fn(column).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return self._with_column(
            name,
            plain=accumulate(value, self._group_window()),
            summary=agg_fn(value),
            carried=accumulate(F.col(_CARRIED), self._summary_window(), -1),
            stitched=combine_fn(
                accumulate(value, self._block_window()), F.col(_CARRIED)
            ),
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[[Column], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> Self:
        has_neighbour_in_block = offset_fn(F.lit(True)).over(self._block_window())
        return self._with_column(
            name,
            plain=offset_fn(value).over(self._group_window()),
            summary=boundary_fn(value, F.struct(*self.order)),
            carried=offset_fn(F.col(_CARRIED)).over(self._summary_window()),
            stitched=F.when(
                has_neighbour_in_block, offset_fn(value).over(self._block_window())
            ).otherwise(F.col(_CARRIED)),
        )

    def _with_column(
        self,
        name: str,
        plain: Column,
        summary: Column,
        carried: Column,
        stitched: Column,
    ) -> Self:
        unsplit = self.whole.withColumn(name, plain)
        if self.blocks is None:
            return replace(self, whole=unsplit)
        block_keys = [*self.keys, _BLOCK]
        summaries = self.blocks.groupBy(*block_keys).agg(summary.alias(_CARRIED))
        # Safe to broadcast: only groups that span a block boundary carry state, so there is at most one row per block.
        carry = summaries.withColumn(_CARRIED, carried).where(
            F.col(_CARRIED).isNotNull()
        )
        blocks = join_on(
            self.blocks, F.broadcast(carry), block_keys, "left", match_nulls=True
        )
        return replace(
            self, whole=unsplit, blocks=blocks.withColumn(name, stitched).drop(_CARRIED)
        )

    def _group_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _block_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK).orderBy(*self.order)

    def _summary_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)
