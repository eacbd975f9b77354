"""Skew-tolerant joins for data in which one key accounts for a large share of the rows.

A major customer can account for a third of all orders and the customer table grows with
the business, so neither an unconditional broadcast nor a plain shuffle join is safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config key for the minimum row count of a hot key.
HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to collect. Any further key accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_HOT_KEY_SAMPLE_HITS = 50
_MIN_SALTS = 64
_BYTES_PER_TASK = 16 * 2**20
_SMALL_INPUT_MAX_TASKS = 32
_SALT_COLUMN = "_salt"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, which is very large when statistics are unavailable."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_in_memory(df: DataFrame, num_partitions: int = 1) -> bool:
    """Check whether `df`, split evenly into `num_partitions`, is within the broadcast threshold per partition."""
    return estimate_size_bytes(df) <= num_partitions * get_broadcast_threshold(
        df.sparkSession
    )


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy for the size of `lookup_df`, which must have few rows per key.

    A broadcast join avoids shuffling the other side, and a shuffle hash join avoids sorting it.
    """
    if fits_in_memory(lookup_df):
        return F.broadcast(lookup_df)
    return (
        lookup_df.hint("shuffle_hash")
        if fits_in_memory(lookup_df, _get_shuffle_partitions(lookup_df))
        else lookup_df
    )


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[Column | str], miss_none: bool = False
) -> Column | None:
    """Build a predicate matching rows with a hot key, which may be null; return None if no key is hot.

    Hot keys are detected by sampling, which affects only partitioning, never results.
    If `miss_none` is set and `MAX_HOT_KEYS` is reached, the predicate matches all rows.
    """
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    min_sample_hits = min(hot_key_threshold, _HOT_KEY_SAMPLE_HITS)
    key_hash = F.xxhash64(*keys)
    hot_keys = (
        df.sample(fraction=min_sample_hits / hot_key_threshold, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .where(F.col("count") >= min_sample_hits)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if miss_none and len(hot_keys) == MAX_HOT_KEYS:
        return F.lit(True)
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def deterministic_salt(columns: Sequence[str]) -> Column:
    """Hash `columns` with the partition id, so that duplicates in different input splits get different salts.

    Unlike a random salt, it is stable when a lost task is recomputed.
    """
    return F.xxhash64(*columns, F.spark_partition_id())


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner or left equi-join, keeping one copy of the join keys; `match_nulls` makes it null-safe."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    key_pairs = [(F.col(key), F.col(f"_right_{key}")) for key in keys]
    condition = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(right, condition, how).drop(*(f"_right_{key}" for key in keys))


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted across
    all shuffle partitions, and only their lookup rows are replicated for each salt. Keys
    beyond `MAX_HOT_KEYS` are left to Spark's adaptive skew join. If `df` is expensive to
    compute, pass a cheaper upstream DataFrame as `drawn_from` to sample for hot keys instead.
    """
    sample_source = df if drawn_from is None else drawn_from
    if (
        not fits_in_memory(lookup_df)
        and (
            is_hot_key := build_hot_key_condition(
                sample_source, _cast_join_keys(df, lookup_df, keys)
            )
        )
        is not None
    ):
        num_salts = F.lit(max(_MIN_SALTS, _get_shuffle_partitions(df))).cast("long")
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        df = df.withColumn(
            _SALT_COLUMN,
            F.when(
                is_hot_key, F.pmod(deterministic_salt(hashable_columns), num_salts)
            ).otherwise(0),
        )
        lookup_df = lookup_df.withColumn(
            _SALT_COLUMN,
            F.explode(
                F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
            ),
        )
        keys = [*keys, _SALT_COLUMN]
    return join_on(df, with_join_hint(lookup_df), keys, how, match_nulls).drop(
        _SALT_COLUMN
    )


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for `df`: the session's shuffle partitions, and at least one per core.

    The count is capped by estimated size to avoid over-partitioning small inputs.
    """
    size_based_cap = max(
        _SMALL_INPUT_MAX_TASKS, estimate_size_bytes(df) // _BYTES_PER_TASK
    )
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(_get_shuffle_partitions(df), size_based_cap),
    )


def repartition_if_small(
    df: DataFrame, *keys: str, below_bytes_per_core: int = 128 * 2**20
) -> DataFrame:
    """Repartition a small `df` across all cores, by `keys` or round-robin, ahead of per-row work.

    An input large enough to be read as one split per core is returned unchanged. Use a lower
    `below_bytes_per_core` for cheaper work, where the shuffle pays off only on smaller inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if estimate_size_bytes(df) < num_cores * below_bytes_per_core
        else df
    )


def _cast_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to their common types so that equal values hash identically on both sides."""
    return [
        F.col(field.name).cast(field.dataType)
        for field in df.select(*keys).union(lookup_df.select(*keys)).schema
    ]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
