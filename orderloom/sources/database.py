"""Read SQL tables and queries over JDBC using the caller's credentials."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import MissingColumns
from orderloom.sources.availability import Source, opening
from orderloom.workspace import materialize

_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and additional Spark JDBC options, such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Partitioning:
    """Settings for a parallel JDBC read, with one range of the integer `column` per connection.

    The bounds only determine the partition stride: rows outside them are still read exactly
    once. If bounds are omitted, the column's min and max are queried from the database.
    """

    column: str
    connections: int
    bounds: tuple[int, int] | None = None


# Column ranges or SQL predicates, each read over its own connection. Every row must match exactly one predicate.
PartitionSpec = Partitioning | Sequence[str] | None


def read_sql_table(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Sequence[str] | None = None,
    partitioning: PartitionSpec = None,
) -> DataFrame:
    """Read a table over JDBC, pushing the `columns` projection down to the database.

    Column matching ignores case and underscores, so `order_id` resolves to `OrderID`.
    """
    options = {**_READ_OPTIONS, **database.options}
    if isinstance(partitioning, Partitioning):
        (column,) = _resolve_column_names(
            read_sql_table(spark, database, table), [partitioning.column]
        )
        lower_bound, upper_bound = partitioning.bounds or _fetch_partition_bounds(
            spark, database, table, column
        )
        df = spark.read.jdbc(
            database.url,
            table,
            column,
            lower_bound,
            upper_bound,
            partitioning.connections,
            None,
            options,
        )
    else:
        predicates = list(partitioning) if partitioning else None
        df = spark.read.jdbc(
            database.url, table, predicates=predicates, properties=options
        )
    return (
        df
        if columns is None
        else df.select(*_resolve_column_names(df, columns)).toDF(*columns)
    )


def read_sql_query(
    spark: SparkSession,
    database: Database,
    query: str,
    columns: Sequence[str] | None = None,
    partitioning: PartitionSpec = None,
) -> DataFrame:
    """Push `query` down to the database and return its result."""
    return read_sql_table(spark, database, as_subquery(query), columns, partitioning)


def as_subquery(query: str) -> str:
    """Wrap `query` as an aliased subquery that can be used in place of a table name."""
    return f"({query}) source_rows"


def database_source(
    database: Database,
    table: str,
    columns: Sequence[str],
    partitioning: PartitionSpec = None,
) -> Source:
    """Create a source that fetches the table once and materializes it in shared storage.

    Subsequent reads see the same snapshot and do not query the database again.
    """

    def fetch(spark: SparkSession) -> DataFrame:
        with opening():
            df = read_sql_table(spark, database, table, columns, partitioning)
        return materialize(df)

    return fetch


def _fetch_partition_bounds(
    spark: SparkSession, database: Database, table: str, column: str
) -> tuple[int, int]:
    quoted_column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(column)
    query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
    lower_bound, upper_bound = read_sql_query(spark, database, query).first()
    return int(lower_bound or 0), int(upper_bound or 0)


def _resolve_column_names(df: DataFrame, columns: Sequence[str]) -> list[str]:
    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    source_names = {normalize(name): name for name in df.columns}
    missing = [name for name in columns if normalize(name) not in source_names]
    if missing:
        raise MissingColumns(missing, df.columns)
    return [source_names[normalize(name)] for name in columns]
