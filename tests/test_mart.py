"""Tests for publishing and reading the mart, and for replacing its year partitions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.errors import OrderloomError, SourceUnavailable
from orderloom.operators.selection import filter_period
from orderloom.plans.load import load
from orderloom.plans.queries import load_mart
from orderloom.reports.queries import STAGED_ORDERS_SQL
from orderloom.sources.mart import open_mart, publish_mart, replace_year
from orderloom.sources.stages import get_current_folder
from tests.builders import at, frame
from tests.comparison import assert_matches_sql, assert_same_rows, to_tuples
from tests.worked_example import EXPECTED_MART


def list_year_partitions(spark, mart_path):
    return sorted(Path(get_current_folder(spark, str(mart_path))).glob("order_year=*"))


@pytest.mark.usefixtures("as_if_large")
def test_year_partitions_are_sorted_newest_first(spark, tmp_path):
    assert (
        publish_mart(frame(spark, schema.MART, EXPECTED_MART[::-1]), str(tmp_path)) == 7
    )
    files = (
        file
        for year in list_year_partitions(spark, tmp_path)[::-1]
        for file in sorted(year.glob("*.parquet"))
    )
    assert [
        row for file in files for row in to_tuples(pq.ParquetFile(file).read())
    ] == EXPECTED_MART


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_positions_are_contiguous_and_follow_storage_order(
    spark, request, configure, tables
):
    folder = request.getfixturevalue(tables)
    configure("spark.sql.files.maxRecordsPerFile", 40)
    mart_df = load_mart(spark, folder)
    positions, order_dates = zip(
        *sorted(to_tuples(mart_df.select("position", "order_date")))
    )
    assert list(positions) == list(range(1, len(positions) + 1))
    assert list(order_dates) == sorted(order_dates, reverse=True)
    assert_matches_sql(mart_df.drop("position"), STAGED_ORDERS_SQL, folder)


def test_republish_drops_stale_partitions_even_if_backfilled(spark, tmp_path):
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
    replace_year(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path), 1996)
    publish_mart(frame(spark, schema.MART, EXPECTED_MART[:2]), str(tmp_path))
    assert [year.name for year in list_year_partitions(spark, tmp_path)] == [
        "order_year=2006"
    ]
    assert_same_rows(
        open_mart(spark, str(tmp_path)).drop("order_year"), EXPECTED_MART[:2]
    )


def test_replace_year_with_no_matching_rows_clears_partition(spark, tmp_path):
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
    replace_year(frame(spark, schema.MART, EXPECTED_MART[3:4]), str(tmp_path), 2006)
    assert_same_rows(
        open_mart(spark, str(tmp_path)).drop("order_year"), EXPECTED_MART[3:]
    )


def test_filter_period_prunes_year_partitions(spark, tmp_path):
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
    for file in list_year_partitions(spark, tmp_path)[0].glob("*.parquet"):
        file.write_text("damaged on purpose, for this test")
    filtered_df = filter_period(open_mart(spark, str(tmp_path)), date(2006, 2, 1))
    assert_same_rows(filtered_df.drop("order_year"), EXPECTED_MART[:2])


def test_publish_does_not_affect_existing_readers_or_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
    mart_df = open_mart(spark, str(tmp_path))
    assert publish_mart(mart_df.where("order_year = 2006"), str(tmp_path)) == 3
    assert mart_df.count() == 7
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_failed_publish_preserves_previous_mart(spark, tmp_path):
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
    failing_df = open_mart(spark, str(tmp_path)).where(
        F.assert_true(F.col("order_id") != "3", "made-up crash").isNull()
    )
    with pytest.raises(PySparkException, match="made-up crash"):
        publish_mart(failing_df, str(tmp_path))
    assert_same_rows(open_mart(spark, str(tmp_path)).drop("order_year"), EXPECTED_MART)


def test_missing_input_error_names_upstream_job(spark, tmp_path):
    with pytest.raises(SourceUnavailable, match="run the transform job"):
        load(spark, str(tmp_path / "staging"), str(tmp_path / "mart"))
    with pytest.raises(SourceUnavailable, match="run the load job"):
        open_mart(spark, str(tmp_path / "mart"))


def test_csv_mart_can_be_opened_and_cached_but_not_backfilled(spark, tmp_path):
    publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path), "csv")
    mart_df = open_mart(spark, str(tmp_path), cache=True)
    assert mart_df.is_cached
    assert_same_rows(mart_df, EXPECTED_MART)
    with pytest.raises(OrderloomError, match="no year folders"):
        replace_year(mart_df.unpersist(), str(tmp_path), 2006)


def test_opening_external_mart_drops_only_rows_without_valid_order_date(
    spark, tmp_path
):
    lines = [
        ",".join(schema.CSV_HEADERS.values()),
        "1,A,Alpha,1.0,Ana,1996-07-04,,S,Non Livré",
        "2,A,Alpha,1,Ana,?,,S,Livré",
    ]
    (tmp_path / "final.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    expected = (
        "1",
        "A",
        "Alpha",
        "1.0",
        "Ana",
        at("1996-07-04"),
        None,
        "S",
        "Non Livré",
    )
    assert to_tuples(open_mart(spark, str(tmp_path / "final.csv"))) == [expected]
