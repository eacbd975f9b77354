"""Sorting, ranking and pagination. Every sort has tie-breakers, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import deterministic_salt


def sort_newest_first(orders: DataFrame) -> DataFrame:
    """Sort by order date descending, then by order id."""
    return repartition_by_date_range(orders).sortWithinPartitions(
        *newest_first_sort_keys()
    )


def newest_first_sort_keys() -> list[Column]:
    """Return the sort keys used by `sort_newest_first`."""
    return [F.desc("order_date"), F.asc("order_id")]


def repartition_by_date_range(orders: DataFrame) -> DataFrame:
    """Range-partition orders evenly from newest to oldest, without sorting within partitions.

    A salt lets many duplicates of one order span partitions. It is kept small because hashes do not compress.
    """
    salted = orders.withColumn(
        "_scatter", F.pmod(deterministic_salt(orders.columns), F.lit(2**16))
    )
    return salted.repartitionByRange(*newest_first_sort_keys(), "_scatter").drop(
        "_scatter"
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `position`; each task emits only its local top `k`."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group with their 1-based position.

    For `k` up to 1,000, Spark applies the group limit before the shuffle, so a hot key
    shuffles at most `k` rows per input split.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position, rank).where(F.col(position) <= k)
