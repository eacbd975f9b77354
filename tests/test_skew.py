"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.operators.dedup import dedup_by_priority, prune_history
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.ordering import sort_newest_first
from orderloom.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    build_hot_key_condition,
    lookup,
)
from orderloom.workspace import materialize
from tests.builders import frame
from tests.comparison import assert_same_rows, to_tuples

ROW_COUNT = 9_000


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a DataFrame where a third of the keys are 0, a third are null and the rest span 1,000 values."""
    configure("spark.sql.shuffle.partitions", 16)
    configure(HOT_KEY_ROWS_SETTING, 500)
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 1000 + 1
    )
    return spark.range(ROW_COUNT, numPartitions=4).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        size
        for _, size in to_tuples(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_detected_as_hot(skewed):
    assert_same_rows(
        skewed.where(build_hot_key_condition(skewed, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert build_hot_key_condition(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    result = lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(result, skewed.join(lookup_df, "key", how).select(*result.columns))


def test_lookup_supports_null_safe_join(spark, skewed):
    lookup_df = spark.createDataFrame([(None, "nobody")], "key bigint, value string")
    assert (
        lookup(skewed, lookup_df, ["key"], "inner", match_nulls=True).count()
        == ROW_COUNT // 3
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, skewed):
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.col("id").alias("value")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(skewed, lookup_df, ["key"])) < 0.12


def test_lookup_handles_mismatched_join_key_types(spark, skewed):
    lookup_df = spark.range(5).select(
        F.col("id").cast("int").alias("key"), F.lit("found").alias("value")
    )
    assert_same_rows(
        lookup(skewed, lookup_df, ["key"]),
        skewed.join(lookup_df, "key", "left").select("id", "key", "value"),
    )


def test_hot_keys_are_split_when_max_hot_keys_is_exceeded(skewed, monkeypatch):
    monkeypatch.setattr("orderloom.operators.skew.MAX_HOT_KEYS", 1)
    ranked_df = (
        OrderedGroups.of(skewed, ["key"], ["id"])
        .with_running_total("number", F.lit(1))
        .rows()
    )
    assert_same_rows(
        ranked_df,
        skewed.withColumn(
            "number", F.rank().over(Window.partitionBy("key").orderBy("id"))
        ),
    )
    assert largest_partition_share(ranked_df) < 0.12


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_native_window_functions(skewed, keys):
    # Filtering out a wide ID range empties entire blocks; values must still propagate across them.
    outside_gap = ~F.col("id").between(2000, 7000)
    dense_value = F.when(F.col("id") % 5 > 0, F.col("id"))
    sparse_value = F.when(F.col("id") % 700 == 699, F.col("id"))
    groups = (
        OrderedGroups.of(skewed, keys, ["id"])
        .with_previous("before", dense_value)
        .where(outside_gap)
        .with_next("after", dense_value)
        .with_running_total("total", F.col("id"))
        .with_running_max("latest", sparse_value)
    )
    window = Window.partitionBy(*keys).orderBy("id")
    baseline_df = skewed.withColumn("before", F.lag(dense_value).over(window)).where(
        outside_gap
    )
    window_columns = (
        expr.over(window)
        for expr in (F.lead(dense_value), F.sum("id"), F.max(sparse_value))
    )
    assert_same_rows(groups.rows(), baseline_df.select("*", *window_columns))
    assert (
        max(size for _, size in to_tuples(groups.blocks.groupBy("_block").count()))
        < ROW_COUNT / 8
    )


def test_sort_spreads_duplicate_orders_across_partitions(spark, skewed):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "'1' AS order_id", "timestamp_ntz'2024-01-01' AS order_date"
    )
    assert largest_partition_share(sort_newest_first(duplicates_df)) < 0.2


def test_dedup_is_idempotent_and_independent_of_partitioning(skewed):
    deduped_df = dedup_by_priority(skewed, ["key"], [F.desc("id")])
    assert_same_rows(
        deduped_df,
        skewed.groupBy("key").agg(F.max("id").alias("id")).select("id", "key"),
    )
    assert_same_rows(
        dedup_by_priority(
            skewed.union(deduped_df).repartition(7), ["key"], [F.desc("id")]
        ),
        deduped_df,
    )


@pytest.mark.parametrize("limit", [3_000, 100_000])
def test_prune_history_drops_rows_outside_sheet_id_ranges(spark, configure, limit):
    history = materialize(spark.range(-20_000, 80_000).toDF("order_id"))
    raw_ids = [f"{order_id}.0" for order_id in (-7, *range(79_000, 81_000))] + [
        "007",
        "PO-1",
        None,
        "9" * 30,
    ]
    sheet = materialize(
        frame(
            spark, schema.SHEET, [("a.xlsx", 2, raw_id) for raw_id in raw_ids]
        ).coalesce(1)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    retained_ids = {
        order_id for (order_id,) in to_tuples(prune_history(history, sheet))
    }
    assert retained_ids >= {-7, *range(79_000, 80_000)}
    assert len(retained_ids) < 2_000
