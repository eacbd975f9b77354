"""Seeded shuffling of larger-than-memory datasets into shards of equal row count."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.draws import assign_unique_random_keys
from orderloom.llm.frames import text_or_empty, unpack_records
from orderloom.operators.ordered_groups import OrderedGroups

# Estimated memory overhead per record, excluding its text.
_RECORD_BYTES = 128


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 8 * 2**20
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    The first pass partitions the rows by a seeded hash of `doc_id` and `text` into buckets of about
    `bucket_bytes`. The second shuffles each bucket in memory. The concatenated buckets form a uniform
    permutation, which is split into shards whose row counts differ by at most one. The result depends
    on the rows and the arguments, not on how the input is partitioned.

    Null ids and texts are shuffled like any other value. Rows with the same id and text are distributed
    independently, however many there are. Other columns are preserved, but an existing `shard` or `slot` is replaced.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and seed not negative")
    record_size = F.octet_length(text_or_empty()) + _RECORD_BYTES
    keyed_records, sizes = assign_unique_random_keys(
        documents, F.xxhash64(F.lit(seed), "doc_id", "text"), size=record_size
    )
    total_rows, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    bucket = F.pmod(
        "draw", F.lit(max(shards, math.ceil((total_bytes or 0) / bucket_bytes)))
    ).alias("bucket")
    bucket_ends = OrderedGroups.of(
        sizes.groupBy(bucket).count(), [], ["bucket"]
    ).with_running_total("end", F.col("count"))
    bucketed = keyed_records.select("record", "draw", bucket)
    output_schema = (
        StructType([bucketed.schema["record"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    cogrouped = bucketed.groupBy("bucket").cogroup(bucket_ends.rows().groupBy("bucket"))
    return unpack_records(
        cogrouped.applyInArrow(
            partial(_shuffle_bucket, seed, total_rows, shards), output_schema
        ),
        "shard",
        "slot",
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, seed: int = 0
) -> DataFrame:
    """Write the shuffled rows as Parquet partitions `shard=<n>` under `path` and read them back.

    `path` must not already exist. Each file is sorted by slot. An empty input writes no shards.
    """
    shuffled = shuffle_into_shards(documents, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(count)`."""
    permutation = list(range(count))
    swap_indices = rng.integers(np.arange(1, count + 1)).tolist()
    for i in range(count - 1, 0, -1):
        permutation[i], permutation[swap_indices[i]] = (
            permutation[swap_indices[i]],
            permutation[i],
        )
    return permutation


def _shuffle_bucket(
    seed: int, rows: int, shards: int, records: pa.Table, summary: pa.Table
) -> pa.Table:
    (bucket,) = summary.to_pylist()
    # Input row order is nondeterministic, so sort first to make the shuffle reproducible.
    sorted_indices = np.argsort(records["draw"].to_numpy())
    shuffled_indices = sorted_indices[
        fisher_yates(len(records), np.random.default_rng([seed, bucket["bucket"]]))
    ]
    positions = np.arange(bucket["end"] - bucket["count"], bucket["end"])
    shard = positions * shards // rows
    slot = positions - (shard * rows + shards - 1) // shards
    return pa.table(
        {
            "record": records["record"].take(shuffled_indices),
            "shard": shard.astype(np.int32),
            "slot": slot,
        }
    )
