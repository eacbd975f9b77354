"""Helpers for comparing Spark and DuckDB results by columns, types and rows, ignoring order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.stages import get_current_folder
from orderloom.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run `sql` in DuckDB against `table_overrides`, reading the remaining tables from `data_dir`."""
    with duckdb.connect() as connection:
        for name, table in table_overrides.items():
            connection.register(name, table)
        for name in TABLE_SCHEMAS.keys() - table_overrides.keys():
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def stored(spark: SparkSession, output_path: Path | str) -> DataFrame:
    """Read an output's current Parquet files directly, as an external consumer would."""
    return spark.read.parquet(get_current_folder(spark, str(output_path)))


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, using Arrow to avoid time zone conversion of naive timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order."""
    return [tuple(record.values()) for record in records(data)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def to_multiset(rows: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value + 0.0:.9e}" if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(to_tuples(actual))
    expected_counts = to_multiset(
        to_tuples(expected) if isinstance(expected, DataFrame | pa.Table) else expected
    )
    if actual_counts != expected_counts:
        raise AssertionError(
            f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
        )


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, **table_overrides: pa.Table
) -> None:
    """Assert that `result_df` has the same columns, types and rows as the result of `run_sql`."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir, **table_overrides)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected.select(actual.column_names))


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_") for field in table.schema
    }
