"""Tests for final CSV publishing, mart release validation and star schema loads."""

import csv
from datetime import date

import pytest

from orderloom import schema
from orderloom.errors import OrderloomError, SourceUnavailable
from orderloom.plans import queries
from orderloom.plans.load import load_final_csv
from orderloom.plans.release import release_mart
from orderloom.plans.star_schema import CUSTOMERS, DATES, StarSchema
from orderloom.sources import store as stores
from orderloom.sources.final_csv import publish_final_csv, read_final_csv
from orderloom.sources.mart import open_mart, publish_mart
from orderloom.sources.store import TableStore
from orderloom.sql_parts import DATED
from tests.builders import at, frame
from tests.comparison import assert_same_rows, run_sql
from tests.worked_example import EXPECTED_MART


def orders(spark, **counts_by_day):
    order_dates = [
        at(day.removeprefix("on_"))
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    return frame(
        spark,
        schema.MART,
        [(str(order_id), *[None] * 4, day) for order_id, day in enumerate(order_dates)],
    )


@pytest.mark.usefixtures("as_if_large")
def test_publish_overwrites_final_csv_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("a neighbour")
    for rows in (EXPECTED_MART, EXPECTED_MART[:1], EXPECTED_MART[2:]):
        publish_final_csv(frame(spark, schema.MART, rows[::-1]), str(tmp_path))
        files = [
            list(csv.reader(path.read_text().splitlines()))
            for path in sorted(tmp_path.rglob("*.csv"))
        ]
        assert [record[0] or None for file in files for record in file[1:]] == [
            row[0] for row in rows
        ]
        assert all(file[0][0] == "OrderID" for file in files) and len(files) > 1
    assert (tmp_path / "notes.txt").read_text() == "a neighbour"


def test_missing_staging_or_unrecognized_file_leaves_final_csv_intact(spark, tmp_path):
    final_dir = tmp_path / "final"
    publish_final_csv(frame(spark, schema.MART, EXPECTED_MART), str(final_dir))
    with pytest.raises(SourceUnavailable, match="run the transform job"):
        load_final_csv(spark, str(tmp_path / "staging"), str(final_dir))
    assert_same_rows(
        read_final_csv(spark, str(final_dir)),
        [(position, *row) for position, row in enumerate(EXPECTED_MART, start=1)],
    )
    (final_dir / "orders-0000009.csv").write_text("not ours")
    with pytest.raises(OrderloomError, match="not part of a final table"):
        publish_final_csv(frame(spark, schema.MART, []), str(final_dir))
    assert (final_dir / "orders-0000009.csv").read_text() == "not ours"


@pytest.mark.usefixtures("as_if_large")
def test_final_csv_round_trips_in_descending_date_order(spark, awkward_tables):
    table = (
        queries.publish_final_csv(spark, awkward_tables).toArrow().sort_by("position")
    )
    assert table["position"].to_pylist() == list(range(1, len(table) + 1))
    assert table["order_date"].to_pylist() == sorted(
        table["order_date"].to_pylist(), reverse=True
    )
    columns = "nullif(COLUMNS('_id$|_name$'), ''), order_date, shipped_date, nullif(source, '') AS source, status"
    expected = run_sql(f"WITH {DATED} SELECT {columns} FROM dated", awkward_tables)
    assert_same_rows(table.select(expected.column_names), expected)


def test_cleanup_removes_only_obsolete_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    def publish_and_clean_up(num_versions):
        for _ in range(num_versions):
            publish_mart(frame(spark, schema.MART, EXPECTED_MART), str(tmp_path))
        TableStore(spark, str(tmp_path)).remove_own_obsolete_folders()

    (tmp_path / "rows" / "0000000001-foreign").mkdir(parents=True)
    publish_and_clean_up(3)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("order_year"), EXPECTED_MART
    )
    remaining_dirs = set((tmp_path / "rows").iterdir())
    assert len(remaining_dirs) == 2
    monkeypatch.setattr(stores, "_MADE_IN_THIS_RUN", set())
    publish_and_clean_up(1)
    assert remaining_dirs < set((tmp_path / "rows").iterdir())


def test_mart_is_released_only_if_every_month_meets_volume_threshold(spark, tmp_path):
    mart_path = str(tmp_path / "mart")
    holding_path = str(tmp_path / "holding")
    assert release_mart(
        orders(spark, on_20240105=100, on_20240205=10), mart_path, holding_path
    ).released

    rejected = release_mart(
        orders(spark, on_20240105=54, on_20240305=500),
        mart_path,
        holding_path,
        share=0.55,
    )
    expected_months = [
        (date(2024, 1, 31), 100, 54, False),
        (date(2024, 2, 29), 10, 0, False),
        (date(2024, 3, 31), 0, 500, True),
    ]
    assert_same_rows(rejected.months, expected_months)
    assert not rejected.released and open_mart(spark, mart_path).count() == 110
    assert TableStore(spark, holding_path).read("orders", schema.MART).count() == 554

    assert release_mart(
        orders(spark, on_20240105=55, on_20240205=6),
        mart_path,
        holding_path,
        share=0.55,
    ).released
    assert open_mart(spark, mart_path).count() == 61


def test_surrogate_keys_are_stable_across_incremental_and_repeated_loads(
    spark, tmp_path
):
    def build_staging_df(*rows):
        return frame(
            spark,
            schema.MART,
            [(None, key, name, None, "Ana", at(day)) for key, name, day in rows],
        )

    star = StarSchema(spark, str(tmp_path))
    star.load(
        build_staging_df(("Z", "Old", "2024-02-28"), (None, "Nobody", "2024-02-28")),
        "first",
    )
    for _ in range(2):
        star.load(
            build_staging_df(
                ("Z", "New", "2024-03-01"), (None, "Nobody", "2024-03-01")
            ),
            "second",
        )
    assert_same_rows(
        star.dimension(CUSTOMERS),
        [(1, None, "Nobody"), (2, "Z", "Old"), (3, "Z", "New")],
    )
    assert_same_rows(
        star.dimension(DATES).select("date_key"),
        [(20240228,), (20240229,), (20240301,)],
    )
    expected_facts = [
        (20240228, 2, 1),
        (20240228, 1, 1),
        (20240301, 3, 1),
        (20240301, 1, 1),
    ]
    assert_same_rows(
        star.orders().select("date_key", "customer_key", "employee_key"), expected_facts
    )

    corrupted_store = TableStore(spark, str(tmp_path))
    corrupted_store.append(
        CUSTOMERS.table,
        frame(
            spark, CUSTOMERS.layout, [(2, "Y", "A made-up second holder of the key")]
        ),
    )
    corrupted_store.commit()
    with pytest.raises(OrderloomError, match="exactly one row in customers"):
        star.load(build_staging_df(("Z", "Old", "2024-03-02")), "third")
    assert star.dimension(DATES).count() == 3
