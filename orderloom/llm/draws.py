"""Assign a deterministic pseudorandom key to every row, including exact duplicates.

Rows are partitioned by their hash. Duplicates share a hash, so without distinct keys a large group
of them would skew one task and stay adjacent after a random shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import is_broadcastable, pack_records
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.workspace import materialize


class KeyedRows(NamedTuple):
    """Packed `rows` keyed by `draw`, plus `outline`, a materialized copy without `record` for cheap counts."""

    rows: DataFrame
    outline: DataFrame


def assign_unique_random_keys(
    df: DataFrame, row_hash: Column, **extra_cols: Column
) -> KeyedRows:
    """Pack each row of `df`, adding `row_hash` as the `draw` key along with the sortable `extra_cols`.

    Rows with the same key are numbered, and all but the first are rehashed with their row number. Keys depend
    only on the rows, not on their partitioning. If there are no collisions, the records are not shuffled.
    """
    packed_df = pack_records(df, draw=row_hash, **extra_cols)
    keys_df = materialize(packed_df.drop("record"))
    duplicate_keys = materialize(
        keys_df.groupBy("draw").count().where(F.col("count") > 1).select("draw")
    )
    if duplicate_keys.isEmpty():
        return KeyedRows(packed_df, keys_df)
    can_broadcast = is_broadcastable(duplicate_keys)

    def resolve_collisions(keyed_df: DataFrame, content_hash: Column) -> DataFrame:
        if not can_broadcast:
            return _rehash_collisions(keyed_df, list(extra_cols), content_hash)
        unique_df, colliding_df = (
            keyed_df.join(F.broadcast(duplicate_keys), "draw", how)
            for how in ("left_anti", "left_semi")
        )
        return unique_df.unionByName(
            _rehash_collisions(colliding_df, list(extra_cols), content_hash)
        )

    # Cast to string because maps and variants cannot be hashed.
    content_hash = F.xxhash64(F.col("record").cast("string"))
    return KeyedRows(
        resolve_collisions(packed_df, content_hash),
        materialize(resolve_collisions(keys_df, F.col("draw"))),
    )


def _rehash_collisions(
    df: DataFrame, extra_cols: Sequence[str], content_hash: Column
) -> DataFrame:
    """Number the rows that share a `draw` key and rehash all but the first.

    Rows are ordered by `extra_cols` first, so a packed row and its `outline` row get the same number.
    """
    # The input partition ID lets range partitioning split a large group. Rows that still tie are interchangeable.
    sortable_df = df.withColumns(
        {"content": content_hash, "split": F.spark_partition_id()}
    )
    numbered_groups = OrderedGroups.of(
        sortable_df, ["draw"], [*extra_cols, "content", "split"]
    ).with_running_total("copy", F.lit(1))
    unique_key = F.when(F.col("copy") == 1, F.col("draw")).otherwise(
        F.xxhash64("draw", "copy")
    )
    return numbered_groups.rows().withColumn("draw", unique_key).select(*df.columns)
