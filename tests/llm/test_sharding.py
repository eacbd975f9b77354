"""Test that the external shuffle preserves all rows, balances shards and produces a uniformly random order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderloom.llm.queries import shard_manifest
from orderloom.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import documents, make_edge_case_texts, read_rows, table


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert (
        len(counts) == 24 and 400 < min(counts.values()) and max(counts.values()) < 600
    )


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_shuffle_preserves_edge_case_rows(spark, shards):
    df = table(
        spark,
        "documents",
        [*enumerate(make_edge_case_texts()), (None, None), *[(7, "again", "en")] * 30],
    )
    shuffled = shuffle_into_shards(
        df.selectExpr("*", "'old' AS Shard"), shards, bucket_bytes=10_000
    ).toArrow()
    assert shuffled.column_names == [*df.columns, "shard", "slot"]
    assert_same_rows(shuffled.select(df.columns), df)
    assert_balanced_and_contiguous(
        to_tuples(shuffled.select(["shard", "slot"])), shards
    )


def test_order_depends_on_seed_not_input_partitioning(spark):
    df = documents(spark, ["the same text"] * 2_000)

    def get_shuffled_ids(input_df, seed):
        shuffled_df = shuffle_into_shards(input_df, 4, seed, bucket_bytes=9_000).select(
            "shard", "slot", "doc_id"
        )
        return [doc_id for _, _, doc_id in sorted(to_tuples(shuffled_df))]

    baseline_ids = get_shuffled_ids(df, 1)
    assert (
        baseline_ids
        == get_shuffled_ids(df.repartition(3), 1)
        != get_shuffled_ids(df, 2)
    )
    assert abs(np.corrcoef(baseline_ids, range(2_000))[0, 1]) < 0.08
    assert 0.45 < np.mean(np.diff(baseline_ids) > 0) < 0.55


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    df = table(
        spark, "documents", [*((n, str(n)) for n in range(800)), *[(None, None)] * 400]
    )
    shuffled_df = shuffle_into_shards(df, 8, bucket_bytes=5_000)
    counts = Counter(
        shard
        for (shard,) in to_tuples(shuffled_df.where("doc_id IS NULL").select("shard"))
    )
    assert counts.total() == 400 and all(30 < counts[shard] < 70 for shard in range(8))


def test_write_shards_sorts_files_by_slot_and_handles_empty_input(spark, tmp_path):
    write_shards(documents(spark, map(str, range(300))), str(tmp_path / "shards"), 3)
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 300 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    assert (
        to_tuples(write_shards(documents(spark, []), str(tmp_path / "none"), 3)) == []
    )


def test_manifest_sizes_and_checksums_match_documents(spark, small_tables):
    manifest = shard_manifest(spark, small_tables).toArrow()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(small_tables, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows(manifest.select(["doc_id", "size", "text_crc32"]), expected)
    assert_balanced_and_contiguous(to_tuples(manifest.select(["shard", "slot"])), 24)
