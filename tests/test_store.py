"""Tests for stored tables under repeated, out-of-order and interrupted merges."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import filesystem, schema
from orderloom.errors import OrderloomError, SourceUnavailable
from orderloom.operators.cleaning import drop_undated, with_delivery_status
from orderloom.plans.order_history import (
    MonthlyVolumes,
    OrderHistory,
    get_versions_table,
    apply_order_changes,
)
from orderloom.plans.queries import UPSERT_ORDER_CHANGES_SQL
from orderloom.plans.sheet_merge import MergedStage
from orderloom.reports.views import monthly_volume
from orderloom.sources.batch import KeyedBatch
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.store import TableStore
from orderloom.sources.tables import read_tables
from orderloom.workspace import Workspace, get_shared_folder
from tests.builders import frame
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples

SCORES_SCHEMA = schema.layout(player=schema.STRING, score=schema.LONG)


def make_best_scores_table(spark, folder, **options):
    return KeyedTable(
        TableStore(spark, str(folder), **options),
        "scores",
        SCORES_SCHEMA,
        "player",
        [-F.col("score")],
    )


def test_merge_upserts_and_returns_only_new_or_higher_priority_rows(spark, tmp_path):
    table = make_best_scores_table(spark, tmp_path)
    table.reset(frame(spark, SCORES_SCHEMA, [("a", 5), ("b", 5), ("c", 5), (None, 5)]))
    upserted_df = table.merge(
        frame(
            spark, SCORES_SCHEMA, [("a", 4), ("b", 5), (None, 6), (None, 7), ("d", 1)]
        ),
        remember=["score"],
    )
    assert_same_rows(
        upserted_df.select("player", "score", F.col("replaced.score").alias("was")),
        [(None, 7, 5), ("d", 1, None)],
    )
    assert_same_rows(table.read(), [("a", 5), ("b", 5), ("c", 5), (None, 7), ("d", 1)])


@pytest.mark.usefixtures("as_if_large")
def test_distant_batch_keys_are_pushed_down_as_separate_ranges(
    spark, configure, capsys
):
    configure("spark.sql.maxMetadataStringLength", 2000)
    workspace = Workspace(spark)
    table = workspace.materialize(
        frame(spark, "id bigint", [(None,), *zip(range(100))])
    )
    matched_df = KeyedBatch.store(
        frame(spark, "id bigint", [(3,), (95,), (None,)]), "id", workspace
    ).matches_in(table)
    matched_df.explain()
    low_range, high_range = (
        f"And(GreaterThanOrEqual(id,{key}),LessThanOrEqual(id,{key}))"
        for key in (3, 95)
    )
    assert (
        f"PushedFilters: [Or(Or({low_range},{high_range}),IsNull(id))]"
        in capsys.readouterr().out
    )
    assert_same_rows(matched_df, [(3,), (95,), (None,)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_rows_outside_large_batch_key_ranges_are_not_shuffled(spark, kind):
    table = Workspace(spark).materialize(
        spark.range(100_000, 200_000).select(F.col("id").cast(kind))
    )
    keys = (
        spark.range(199_000, 200_000)
        .union(spark.range(100_007, 100_008))
        .select(F.col("id").cast(kind))
    )
    batch = KeyedBatch.store(keys, "id", Workspace(spark))
    assert table.where(batch.in_ranges).count() == 1_001
    unmatched_df = batch.others_in(table)
    out_of_range_plan = (
        unmatched_df._jdf.queryExecution().sparkPlan().children().head().toString()
    )
    assert "FileScan" in out_of_range_plan and "Join" not in out_of_range_plan
    assert unmatched_df.count() == 98_999


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_range_predicate_count_is_bounded_for_sparse_batch_keys(spark, kind):
    table = Workspace(spark).materialize(
        spark.range(100_000, 130_000).select(F.col("id").cast(kind))
    )
    isolated_keys = range(100_007, 110_000, 1_000)
    clustered_keys = [
        start + offset
        for start in range(115_000, 130_000, 1_000)
        for offset in range(10)
    ]
    keys = frame(spark, "id bigint", zip([*isolated_keys, *clustered_keys])).select(
        F.col("id").cast(kind)
    )
    batch = KeyedBatch.store(keys, "id", Workspace(spark))
    assert 0 < str(batch.in_ranges).count(">=") <= 8
    assert table.where(
        batch.in_ranges & (F.col("id").cast("long") < 115_000)
    ).count() == len(isolated_keys)
    assert_same_rows(batch.matches_in(table), keys)
    assert_same_rows(batch.others_in(table), table.subtract(keys))


def test_volume_refresh_stores_only_changed_orders(spark, awkward_tables, tmp_path):
    orders, changes = read_tables(
        spark, awkward_tables, "db_orders", "db_order_changes"
    )
    volumes = MonthlyVolumes(TableStore(spark, str(tmp_path)), orders)
    volumes.start()
    for batch in (changes.where("change_id >= 200"), changes, changes):
        volumes.apply(batch)
    assert_same_rows(
        volumes.read(),
        monthly_volume(
            with_delivery_status(drop_undated(apply_order_changes(orders, changes)))
        ),
    )
    assert_same_rows(
        get_versions_table(volumes.store).read().select("order_id"),
        changes.select("order_id").distinct(),
    )


def test_merging_empty_batch_is_noop(spark, tmp_path):
    table = make_best_scores_table(spark, tmp_path)
    for rows in ([], [(None, 1)], []):
        assert table.merge(frame(spark, SCORES_SCHEMA, rows)).count() == len(rows)
    assert to_tuples(table.read()) == [(None, 1)]


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, tmp_path):
    table = make_best_scores_table(spark, tmp_path)
    table.reset(frame(spark, SCORES_SCHEMA, [("a", 1)]))
    table.store.commit()
    table.merge(frame(spark, SCORES_SCHEMA, [("a", 2)]))

    reopened_table = make_best_scores_table(spark, tmp_path)
    assert to_tuples(reopened_table.read()) == [("a", 1)]
    assert reopened_table.store.obsolete_folders() == []
    reopened_table.merge(frame(spark, SCORES_SCHEMA, [("a", 3)]))
    reopened_table.store.commit()
    assert to_tuples(make_best_scores_table(spark, tmp_path).read()) == [("a", 3)]
    assert reopened_table.store.obsolete_folders() == table.store.segments("scores")[1:]
    with pytest.raises(FileExistsError):
        table.store.commit()


def test_compaction_preserves_rows_and_skips_large_first_segment(spark, tmp_path):
    rng = Random(6)
    expected = {str(rng.random()): 0 for _ in range(5000)}
    table = make_best_scores_table(spark, tmp_path, max_segments=3)
    table.reset(frame(spark, SCORES_SCHEMA, expected.items()))
    first_segment = table.store.segments("scores")[0]
    players = [None, "new", *list(expected)[:5]]
    for _ in range(5):
        batch = [(rng.choice(players), rng.randrange(100)) for _ in range(6)]
        table.merge(frame(spark, SCORES_SCHEMA, batch))
        for player, score in batch:
            expected[player] = max(score, expected.get(player, score))
    assert_same_rows(table.read(), expected.items())
    assert len(table.store.segments("scores")) <= 3
    assert table.store.segments("scores")[0] == first_segment


def test_append_preserves_all_rows_within_segment_limit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), max_segments=2)
    for _ in range(6):
        store.append("scores", frame(spark, SCORES_SCHEMA, [("a", 1)]))
    assert to_tuples(store.read("scores", SCORES_SCHEMA)) == [("a", 1)] * 6
    assert len(store.segments("scores")) <= 2


def test_history_and_volumes_handle_late_and_duplicate_changes(
    spark, awkward_tables, tmp_path
):
    orders, changes = read_tables(
        spark, awkward_tables, "db_orders", "db_order_changes"
    )
    history = OrderHistory(TableStore(spark, str(tmp_path)))
    history.start(orders)
    for batch in (
        changes.where("change_id >= 200"),
        changes.where("change_id < 200"),
        changes,
    ):
        history.apply(batch)
    assert_matches_sql(history.orders(), UPSERT_ORDER_CHANGES_SQL, awkward_tables)
    assert_same_rows(
        history.volumes(),
        monthly_volume(with_delivery_status(drop_undated(history.orders()))),
    )


def test_workbook_merge_uses_one_window_and_no_sort_merge_join(
    spark, tmp_path, monkeypatch, capsys
):
    def build_sheet_df(file_name, *order_ids):
        return frame(
            spark,
            schema.SHEET,
            [(file_name, row_no, key) for row_no, key in enumerate(order_ids)],
        )

    def wrap_with_explain(write_method):
        def wrapper(writer, *args):
            next(arg for arg in args if isinstance(arg, DataFrame)).explain()
            return write_method(writer, *args)

        return wrapper

    lookup_tables = frame(spark, schema.CUSTOMERS, []), frame(
        spark, schema.EMPLOYEES, []
    )
    stage = MergedStage(spark, str(tmp_path))
    stage.start(
        frame(spark, schema.HISTORY, [(1,)]),
        build_sheet_df("b.xlsx", "2", None),
        *lookup_tables,
    )
    monkeypatch.setattr(
        Workspace, "materialize", wrap_with_explain(Workspace.materialize)
    )
    monkeypatch.setattr(TableStore, "replace", wrap_with_explain(TableStore.replace))
    stage.merge(
        build_sheet_df("a.xlsx", "1", "2", "3", "3.0", None, None),
        *lookup_tables,
        batch_no=2,
    )
    plans = capsys.readouterr().out
    assert plans.count("Window [") == 1 and "SortMergeJoin" not in plans
    assert_same_rows(
        stage.read().select("order_id", "batch_no"),
        [("1", 0), ("2", 2), ("3", 2), (None, 2)],
    )


def test_workbook_merge_requires_initialized_stage(spark, example_tables, tmp_path):
    inputs = read_tables(
        spark, example_tables, "sheet_orders", "db_customers", "db_employees"
    )
    with pytest.raises(SourceUnavailable, match="start it first"):
        MergedStage(spark, str(tmp_path)).merge(*inputs, batch_no=2)


def test_workspace_cleanup_removes_only_its_own_folder(spark):
    other_workspace_df = Workspace(spark).materialize(spark.range(3))
    with Workspace(spark) as workspace:
        spark.range(3).write.parquet(workspace.path("rows"))
        assert filesystem.exists(spark, workspace.path("rows"))
    assert not filesystem.exists(spark, workspace.path(""))
    assert other_workspace_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(OrderloomError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
