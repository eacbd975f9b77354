"""Enrich orders with customer and employee names. Lookups never add or drop orders.

Database orders join on ids as stored. Ids from a spreadsheet or CSV file are joined
after normalizing both sides. The employee table is small and is joined last, which
keeps employee names out of the shuffle by customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import full_name, normalize_id
from orderloom.operators.columns import fill_nulls_from
from orderloom.operators.skew import lookup


def union_lookup_tables(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Union customers and employees into one table of `kind`, `stored_id`, `clean_id` and `name`."""

    def build_lookup_columns(kind: str, id_column: str, name: Column) -> list[Column]:
        return [
            F.lit(kind).alias("kind"),
            F.col(id_column).cast("string").alias("stored_id"),
            normalize_id(id_column).alias("clean_id"),
            name.alias("name"),
        ]

    return customers.select(
        build_lookup_columns("customer", "customer_id", F.col("company_name"))
    ).unionByName(
        employees.select(
            build_lookup_columns("employee", "employee_id", _employee_name())
        )
    )


def customers_by_clean_id(customers: DataFrame) -> DataFrame:
    """Deduplicate customers by `clean_id`, keeping the one with the smallest stored id."""
    return (
        customers.groupBy(normalize_id("customer_id").alias("clean_id"))
        .agg(
            F.min("customer_id").alias("stored_id"),
            F.min_by("company_name", "customer_id").alias("company_name"),
        )
        .where(F.col("clean_id").isNotNull())
    )


def enrich_history(
    orders: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Add customer and employee names to database orders by stored id; unmatched ids get null names."""
    enriched = lookup(
        orders, customers.select("customer_id", "company_name"), ["customer_id"]
    )
    enriched = lookup(
        enriched,
        employees.select("employee_id", _employee_name()),
        ["employee_id"],
        drawn_from=orders,
    )
    return _move_company_name_last(enriched)


def lookup_customer(
    orders: DataFrame,
    customers: DataFrame,
    join_key: str = "customer_id",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add `company_name` using the normalized customer id in `join_key`. See `lookup` for `drawn_from`."""
    names = customers_by_clean_id(customers).select(
        F.col("clean_id").alias(join_key), "company_name"
    )
    return lookup(orders, names, [join_key], drawn_from=drawn_from)


def lookup_employee(
    orders: DataFrame,
    employees: DataFrame,
    join_key: str = "employee_id",
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add `employee_name` using the normalized employee id in `join_key`. See `lookup` for `drawn_from`."""
    names = employees.select(
        F.col("employee_id").cast("string").alias(join_key), _employee_name()
    )
    return lookup(orders, names, [join_key], drawn_from=drawn_from)


def enrich_sheet(
    sheet: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Add customer and employee names to cleaned worksheet rows; `company_name` falls back to `ship_name`.

    `name_from` records the source of the company name: 'lookup', 'ship_name' or 'none'.
    """
    sample_source = sheet if drawn_from is None else drawn_from
    enriched = lookup_customer(sheet, customers, drawn_from=sample_source)
    enriched = _move_company_name_last(
        lookup_employee(enriched, employees, drawn_from=sample_source)
    )
    name_source = (
        F.when(F.col("company_name").isNotNull(), "lookup")
        .when(F.col("ship_name").isNotNull(), "ship_name")
        .otherwise("none")
    )
    return fill_nulls_from(
        enriched.withColumn("name_from", name_source), "company_name", "ship_name"
    )


def refresh_names(
    orders: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Update stored orders with the current database names and flag changed rows as `renamed`.

    An order keeps its existing name if the database has none for its id.
    """
    old_columns = {
        "company_name": "old_company_name",
        "employee_name": "old_employee_name",
    }
    with_join_keys = orders.withColumnsRenamed(old_columns).withColumns(
        {
            "customer_key": normalize_id("customer_id"),
            "employee_key": normalize_id("employee_id"),
        }
    )
    enriched = lookup_customer(
        lookup_employee(with_join_keys, employees, "employee_key"),
        customers,
        "customer_key",
    )
    for name, old_name in old_columns.items():
        enriched = fill_nulls_from(enriched, name, old_name)
    same_company, same_employee = (
        F.col(name).eqNullSafe(F.col(old)) for name, old in old_columns.items()
    )
    return enriched.select(
        *orders.columns, (~(same_company & same_employee)).alias("renamed")
    )


def _move_company_name_last(df: DataFrame) -> DataFrame:
    reordered = df.withColumn("_last", F.col("company_name")).drop("company_name")
    return reordered.withColumnRenamed("_last", "company_name")


def _employee_name() -> Column:
    return full_name("first_name", "last_name").alias("employee_name")
