"""Tests for JDBC reads, using the embedded Derby database bundled with Spark. It runs in the JVM and opens no port."""

from dataclasses import replace

import pytest

from orderloom import schema
from orderloom.errors import MissingColumns, SourceUnavailable
from orderloom.plans.build import MartBuild
from orderloom.plans.extract import OrderSources, extract_history, extract_lookup_tables
from orderloom.sources.database import (
    Database,
    Partitioning,
    as_subquery,
    read_sql_query,
    read_sql_table,
)
from tests import worked_example
from tests.builders import at
from tests.comparison import assert_same_rows

ORDERS = "OrderID BIGINT, CustomerID VARCHAR(9), EmployeeID INT, OrderDate TIMESTAMP, ShippedDate TIMESTAMP"
ARCHIVED_ORDERS = [
    (order_id, "AAAAA", 1, at("2023-11-05 01:30:00.997"), None)
    for order_id in (-5, *range(40), 5000000001)
]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    url = "jdbc:derby:memory:orders"
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()

    def to_sql_literal(value):
        return (
            "NULL"
            if value is None
            else str(value) if isinstance(value, int) else f"'{value}'"
        )

    customers = [(*row, "Lyon") for row in worked_example.INPUT_TABLES["db_customers"]]
    for table_name, columns, rows in [
        (
            "Customers",
            "CustomerID VARCHAR(9), CompanyName VARCHAR(40), City VARCHAR(9)",
            customers,
        ),
        (
            "Employees",
            "EmployeeID INT, FirstName VARCHAR(9), LastName VARCHAR(9)",
            worked_example.INPUT_TABLES["db_employees"],
        ),
        ("Orders", ORDERS, worked_example.INPUT_TABLES["db_orders"]),
        ("Archive", ORDERS, ARCHIVED_ORDERS),
    ]:
        statement.execute(f"CREATE TABLE {table_name} ({columns})")
        for row in rows:
            statement.execute(
                f"INSERT INTO {table_name} VALUES ({', '.join(map(to_sql_literal, row))})"
            )
    yield Database(url)
    connection.close()


@pytest.mark.parametrize("bounds", [None, (10, 30)])
def test_partitioned_read_returns_each_row_once(spark, database, bounds):
    df = read_sql_table(
        spark,
        database,
        "Archive",
        schema.HISTORY.names,
        Partitioning("OrderID", 4, bounds),
    )
    assert df.rdd.getNumPartitions() == 4
    assert_same_rows(df, ARCHIVED_ORDERS)


def test_reads_only_requested_columns(spark, database, capsys):
    read_sql_table(spark, database, "Customers", schema.CUSTOMERS.names).explain()
    assert (
        "ReadSchema: struct<CUSTOMERID:string,COMPANYNAME:string>"
        in capsys.readouterr().out
    )
    with pytest.raises(MissingColumns, match="CITY"):
        read_sql_table(spark, database, "Customers", ["country"])


def test_query_is_pushed_down_to_database(spark, database):
    names_df = read_sql_query(
        spark, database, "SELECT FirstName || ' ' || LastName AS name FROM Employees"
    )
    assert_same_rows(names_df, [("Ana Roy",), (None,)])


def test_extracts_history_from_subquery(spark, database):
    subquery = as_subquery("SELECT * FROM Archive WHERE OrderID < 0")
    sources = OrderSources.from_database(
        database, orders=subquery, partitioning=Partitioning("OrderID", 2)
    )
    expected = (
        -5,
        "AAAAA",
        "Alpha Foods",
        1,
        "Ana Roy",
        at("2023-11-05 01:30:00.997"),
        None,
        "SQL_Server",
    )
    assert_same_rows(extract_history(spark, sources), [expected])


def test_build_from_database_matches_build_from_files(
    spark, database, example_tables, tmp_path
):
    sheet = OrderSources.from_tables(example_tables).sheet
    build = MartBuild(spark, str(tmp_path))
    build.run(replace(OrderSources.from_database(database), sheet=sheet))
    assert_same_rows(build.mart(), worked_example.EXPECTED_MART)


def test_extract_raises_on_missing_lookup_table_or_database(spark, database):
    with pytest.raises(SourceUnavailable, match="employees is unavailable"):
        extract_lookup_tables(
            spark, OrderSources.from_database(database, employees="Staff")
        )
    with pytest.raises(SourceUnavailable, match="customers is unavailable"):
        extract_lookup_tables(
            spark, OrderSources.from_database(Database("jdbc:derby:memory:absent"))
        )


def test_repr_hides_credentials():
    # These are dummy credentials.
    assert "made-up" not in repr(
        Database("jdbc:example://host;password=made-up", {"password": "made-up"})
    )
