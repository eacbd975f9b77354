"""Test the extract job and the three-stage build, including missing inputs, failures and reruns."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.errors import MissingColumns, SourceUnavailable
from orderloom.operators.cleaning import clean_orders
from orderloom.plans import transform
from orderloom.plans.backfill import backfill_year
from orderloom.plans.build import MartBuild
from orderloom.plans.extract import OrderSources, extract, read_raw_stage
from orderloom.sources.availability import parquet_source
from orderloom.workspace import materialize
from tests.builders import at, frame
from tests.comparison import assert_same_rows, to_tuples
from tests.worked_example import EXPECTED_MART


@pytest.fixture
def sources(example_tables):
    return OrderSources.from_tables(example_tables)


@pytest.fixture
def down(tmp_path):
    return parquet_source(str(tmp_path / "absent"))


def without(source, *columns):
    return lambda spark: source(spark).drop(*columns)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_extract_reports_rows_per_source(spark, sources, tmp_path):
    report = extract(spark, sources, str(tmp_path))
    assert report.rows_in == {"SQL_Server": 5, "Excel_Orders": 8}
    assert report.rows_kept == {"SQL_Server": 5, "Excel_Orders": 4}
    assert report.skipped == {}


def test_extract_skips_unusable_order_source_and_reports_reason(
    spark, sources, down, tmp_path
):
    raw_path = str(tmp_path / "raw")
    report = extract(spark, replace(sources, history=down), raw_path)
    assert report.rows_kept == {"SQL_Server": 0, "Excel_Orders": 6}
    assert "absent" in report.skipped["SQL_Server"]

    report = extract(
        spark, replace(sources, sheet=without(sources.sheet, "order_id")), raw_path
    )
    assert "order_id" in report.skipped["Excel_Orders"]
    assert to_tuples(read_raw_stage(spark, raw_path).groupBy("source").count()) == [
        ("SQL_Server", 5)
    ]


def test_extract_propagates_failure_during_source_read(spark, sources, tmp_path):
    def failing_source(session):
        return materialize(
            sources.history(session).where(
                F.raise_error(F.lit("made-up crash")).isNull()
            )
        )

    with pytest.raises(PySparkException, match="made-up crash"):
        extract(spark, replace(sources, history=failing_source), str(tmp_path))


def test_extract_accepts_worksheet_header_aliases(spark, sources, tmp_path):
    aliased_df = sources.sheet(spark).withColumnsRenamed(
        {"order_id": "Order ID", "customer_id": "Customer"}
    )
    extract(spark, replace(sources, sheet=lambda _: aliased_df), str(tmp_path))
    assert_same_rows(clean_orders(read_raw_stage(spark, str(tmp_path))), EXPECTED_MART)


def test_extract_allows_missing_optional_worksheet_columns(spark, sources, tmp_path):
    minimal_source = without(
        sources.sheet, "employee_id", "ship_name", "shipped_date", "file_name", "row_no"
    )
    extract(spark, replace(sources, sheet=minimal_source), str(tmp_path))
    raw_df = read_raw_stage(spark, str(tmp_path)).where("order_id IN ('6', '7')")
    assert_same_rows(
        raw_df.select("company_name", "employee_name"),
        [("Alpha Foods", None), (None, None)],
    )


def test_failed_extract_leaves_existing_raw_stage_unchanged(
    spark, sources, down, tmp_path
):
    raw_path = tmp_path / "raw"
    extract(spark, sources, str(raw_path))
    mtimes_before = get_file_mtimes(raw_path)
    for broken_sources, error_type, message in [
        (
            replace(sources, customers=down),
            SourceUnavailable,
            "customers is unavailable",
        ),
        (
            replace(sources, employees=down),
            SourceUnavailable,
            "employees is unavailable",
        ),
        (
            replace(sources, history=down, sheet=None),
            SourceUnavailable,
            "no order source is left",
        ),
        (
            replace(sources, sheet=without(sources.sheet, "customer_id", "order_id")),
            MissingColumns,
            "available.*ship_name",
        ),
    ]:
        with pytest.raises(error_type, match=message):
            extract(spark, broken_sources, str(raw_path))
    assert get_file_mtimes(raw_path) == mtimes_before


def test_rerun_overwrites_all_outputs(spark, sources, tmp_path):
    build = MartBuild(spark, str(tmp_path))
    build.run(sources)
    build.run(sources)
    assert_same_rows(build.mart(), EXPECTED_MART)
    assert to_tuples(build.ledger()) == [
        ("extract", 2, 13, 9),
        ("transform", 2, 9, 7),
        ("load", 2, 7, 7),
    ]
    assert build.resume() == []


def test_single_stage_run_requires_its_input(spark, tmp_path):
    build = MartBuild(spark, str(tmp_path))
    for stage, message in [
        ("extract", "needs sources"),
        ("transform", "run the extract"),
        ("load", "run the transform"),
    ]:
        with pytest.raises(SourceUnavailable, match=message):
            build.run(stages=[stage])
    with pytest.raises(ValueError, match="unknown stages"):
        build.run(stages=["publish"])


def test_resume_recovers_from_transform_failure_without_sources(
    spark, sources, tmp_path, monkeypatch
):
    def failing_clean_orders(raw_df):
        return clean_orders(raw_df).where(
            F.assert_true(F.col("order_id").isNotNull(), "made-up crash").isNull()
        )

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up crash"
    ):
        patch.setattr(transform, "clean_orders", failing_clean_orders)
        MartBuild(spark, str(tmp_path)).run(sources)
    # Simulate a part file left by a task that finished before the crash.
    partial_output_dir = next(tmp_path.glob("staging/rows/*"))
    raw_file = next(tmp_path.glob("raw/rows/*/*.parquet"))
    (partial_output_dir / "part-00000.parquet").write_bytes(raw_file.read_bytes())
    mtimes_before = get_file_mtimes(tmp_path / "raw")

    restarted_build = MartBuild(spark, str(tmp_path))
    assert [result.stage for result in restarted_build.resume()] == [
        "transform",
        "load",
    ]
    assert_same_rows(restarted_build.mart(), EXPECTED_MART)
    assert get_file_mtimes(tmp_path / "raw") == mtimes_before


def test_resume_reruns_stale_downstream_stages(spark, sources, tmp_path):
    build = MartBuild(spark, str(tmp_path))
    build.run(replace(sources, sheet=None))
    build.run(sources, stages=["extract"])
    assert [result.stage for result in build.resume()] == ["transform", "load"]
    assert_same_rows(build.mart(), EXPECTED_MART)


def test_backfill_is_idempotent_and_rewrites_only_target_partition(
    spark, sources, tmp_path
):
    build = MartBuild(spark, str(tmp_path))
    build.run(replace(sources, sheet=None))
    (other_partition,) = tmp_path.glob("mart/**/order_year=1996")
    mtimes_before = get_file_mtimes(other_partition)
    for _ in range(2):
        backfill_year(spark, sources, build.path("load"), 2006)
        assert_same_rows(build.mart(), EXPECTED_MART)
    assert list(tmp_path.glob("mart/**/order_year=1996")) == [other_partition]
    assert get_file_mtimes(other_partition) == mtimes_before


def test_backfill_fails_when_source_is_unavailable(spark, sources, down, tmp_path):
    build = MartBuild(spark, str(tmp_path))
    build.run(sources)
    with pytest.raises(SourceUnavailable, match="needs all its sources"):
        backfill_year(spark, replace(sources, history=down), build.path("load"), 1996)
    assert_same_rows(build.mart(), EXPECTED_MART)


@pytest.mark.parametrize("narrow_file", ["a.parquet", "z.parquet"])
def test_parquet_source_merges_schemas_across_files(
    spark, sources, tmp_path, narrow_file
):
    (sheet_dir := tmp_path / "sheet").mkdir()
    pq.write_table(
        pa.table({"order_id": ["90"], "customer_id": ["A"]}), sheet_dir / narrow_file
    )
    pq.write_table(
        pa.table(
            {"order_id": ["91"], "customer_id": ["A"], "shipped_date": ["1/2/2024"]}
        ),
        sheet_dir / "m",
    )
    extract(
        spark,
        replace(sources, history=None, sheet=parquet_source(str(sheet_dir))),
        str(tmp_path / "raw"),
    )
    raw_df = read_raw_stage(spark, str(tmp_path / "raw")).select(
        "order_id", "shipped_date"
    )
    assert_same_rows(raw_df, [("90", None), ("91", at("2024-01-02"))])


def test_parquet_source_uses_declared_schema_when_column_types_conflict(
    spark, tmp_path
):
    pq.write_table(pa.table({"order_id": pa.array([1], pa.int32())}), tmp_path / "old")
    pq.write_table(pa.table({"order_id": [2**40]}), tmp_path / "new")
    assert_same_rows(
        parquet_source(str(tmp_path), schema.HISTORY)(spark).select("order_id"),
        [(1,), (2**40,)],
    )


def test_worksheet_float_ids_are_deduplicated_against_database_orders(
    spark, sources, tmp_path
):
    history_df = frame(spark, schema.HISTORY, [(10248000,), (5000000000,)])
    sheet_df = frame(
        spark, "order_id double, customer_id string", [(10248000.0,), (5e9,), (2e7,)]
    )
    extract(
        spark,
        replace(sources, history=lambda _: history_df, sheet=lambda _: sheet_df),
        str(tmp_path),
    )
    expected = [
        ("10248000", "SQL_Server"),
        ("5000000000", "SQL_Server"),
        ("20000000", "Excel_Orders"),
    ]
    assert_same_rows(
        read_raw_stage(spark, str(tmp_path)).select("order_id", "source"), expected
    )
