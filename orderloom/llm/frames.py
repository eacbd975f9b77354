"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.skew import (
    get_broadcast_threshold,
    join_on,
    lookup,
    repartition_if_small,
)

# One or more characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# With a few numeric columns per row, this keeps the broadcast hash table to tens of megabytes.
_MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_arrow_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size for Python workers to 4 MB, unless it is already configured.

    Each task holds several off-heap copies of a batch, and text data fills Spark's default of 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, 4 * 2**20)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_compact(names.cast("array<string>"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to read in parallel."""
    return repartition_if_small(df, below_bytes_per_core=2 * 2**20)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return each non-null `doc_id` with its lexicographically greatest `text`, treating null text as empty."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).dropna(subset="doc_id")
    # Duplicate IDs are rare, so check for them first to avoid shuffling the text unnecessarily.
    if texts.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return texts
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and the narrow, materialized `df` is within the row limit."""
    return (
        get_broadcast_threshold(df.sparkSession) >= 0
        and df.count() <= _MAX_BROADCAST_ROWS
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a wide or skewed `df` to a narrow, materialized `lookup_df` with few rows per key.

    Shuffling text costs far more than a broadcast, so the lookup table is counted and broadcast
    if it is small enough. Otherwise, the join salts hot keys.
    """
    if is_broadcastable(lookup_df):
        return join_on(df, F.broadcast(lookup_df), join_keys, how, match_nulls)
    return lookup(df, lookup_df, join_keys, how, match_nulls)


def pack_records(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a `record` struct so that its column names cannot collide with `extra_cols`."""
    return df.select(
        F.struct("*").alias("record"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_records(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand `record` into columns and append `extra_cols`, which replace any fields of the same name."""
    record_fields = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("record")[name].alias(name) for name in record_fields), *extra_cols
    )
