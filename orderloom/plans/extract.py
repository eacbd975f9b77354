"""Extract database and worksheet orders into the raw stage, one row per order."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.errors import MissingColumns, SourceUnavailable
from orderloom.operators.columns import (
    conform_to_schema,
    map_headers,
    require_columns,
    tag_source,
)
from orderloom.operators.dedup import consolidate
from orderloom.operators.enrich import enrich_history, union_lookup_tables
from orderloom.operators.skew import repartition_if_small
from orderloom.sources.availability import Source, load_sources, parquet_source
from orderloom.sources.database import (
    Database,
    Partitioning,
    PartitionSpec,
    database_source,
)
from orderloom.sources.stages import read_stage, write_stage
from orderloom.sources.tables import TABLE_SCHEMAS, table_path

log = logging.getLogger(__name__)

# Spark's minimum file split size. Less input per core than this would leave most cores idle in every stage.
_MIN_SPLIT_BYTES = 4 * 2**20

ORDER_PARTITIONING = Partitioning("order_id", connections=16)


@dataclass(frozen=True)
class OrderSources:
    """The input sources. Both lookup tables and at least one of the two order sources are required."""

    customers: Source
    employees: Source
    history: Source | None = None
    sheet: Source | None = None

    @classmethod
    def from_tables(cls, folder: str) -> Self:
        """Create all four sources from the Parquet tables in `folder`."""
        table_names = ("db_customers", "db_employees", "db_orders", "sheet_orders")
        return cls(
            *(
                parquet_source(table_path(folder, name), TABLE_SCHEMAS[name])
                for name in table_names
            )
        )

    @classmethod
    def from_database(
        cls,
        database: Database,
        customers: str = "Customers",
        employees: str = "Employees",
        orders: str = "Orders",
        partitioning: PartitionSpec = ORDER_PARTITIONING,
        customer_partitioning: PartitionSpec = None,
    ) -> Self:
        """Create the database sources, each from a table name or an `as_subquery` query.

        `partitioning` splits the orders read across several connections, by order id by default.
        """
        return cls(
            database_source(
                database, customers, schema.CUSTOMERS.names, customer_partitioning
            ),
            database_source(database, employees, schema.EMPLOYEES.names),
            database_source(database, orders, schema.HISTORY.names, partitioning),
        )


@dataclass(frozen=True)
class ExtractReport:
    """Row counts per source before and after deduplication, and the reason for each skipped source."""

    rows_in: dict[str, int]
    rows_kept: dict[str, int]
    skipped: dict[str, str] = field(default_factory=dict)


def read_lookup_tables(
    spark: SparkSession, sources: OrderSources
) -> tuple[DataFrame, DataFrame]:
    """Read the id and name columns of customers and employees; raise if either is unavailable."""
    lookup_tables, _ = load_sources(
        spark, {"customers": sources.customers, "employees": sources.employees}
    )
    return (
        conform_to_schema(
            require_columns(lookup_tables["customers"], schema.CUSTOMERS.names),
            schema.CUSTOMERS,
        ),
        conform_to_schema(
            require_columns(lookup_tables["employees"], schema.EMPLOYEES.names),
            schema.EMPLOYEES,
        ),
    )


def read_history(spark: SparkSession, sources: OrderSources) -> DataFrame:
    """Read the database orders; raise if they are unavailable."""
    loaded, _ = load_sources(spark, {"orders": sources.history})
    return conform_to_schema(
        require_columns(loaded["orders"], schema.HISTORY.names), schema.HISTORY
    )


def read_order_sources(
    spark: SparkSession, sources: OrderSources
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Return the valid order sources, conformed to their schemas, and any skip reasons, both keyed by label.

    Skip a source that is unavailable or has no `order_id` column, and raise if none remain. A
    worksheet without `customer_id` fails the job, since all its orders would lack a customer name.
    """
    source_schemas = {
        schema.DATABASE_SOURCE: schema.HISTORY,
        schema.SHEET_SOURCE: schema.SHEET,
    }
    loaded, skipped = load_sources(
        spark,
        dict(zip(source_schemas, (sources.history, sources.sheet))),
        optional=source_schemas,
    )
    if schema.SHEET_SOURCE in loaded:
        sheet = map_headers(loaded[schema.SHEET_SOURCE], schema.SHEET_HEADERS)
        loaded[schema.SHEET_SOURCE] = require_columns(sheet, ["customer_id"])
    valid_sources = {}
    for label, df in loaded.items():
        try:
            valid_sources[label] = conform_to_schema(
                require_columns(df, ["order_id"]), source_schemas[label]
            )
        except MissingColumns as exc:
            skipped[label] = str(exc)
            log.warning("skipping %s: %s", label, exc)
    if not valid_sources:
        raise SourceUnavailable(f"no order source is left: {skipped}")
    return valid_sources, skipped


def consolidate_sources(
    orders: Mapping[str, DataFrame], customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build the raw stage from the valid sources returned by `read_order_sources`."""
    repartitioned = {
        label: repartition_if_small(df, below_bytes_per_core=_MIN_SPLIT_BYTES)
        for label, df in orders.items()
    }
    return consolidate(
        repartitioned.get(schema.DATABASE_SOURCE),
        repartitioned.get(schema.SHEET_SOURCE),
        customers,
        employees,
    )


def extract(spark: SparkSession, sources: OrderSources, raw_path: str) -> ExtractReport:
    """Overwrite the raw stage at `raw_path`. All inputs are validated before writing."""
    customers, employees = read_lookup_tables(spark, sources)
    orders, skipped = read_order_sources(spark, sources)
    raw = consolidate_sources(orders, customers, employees)

    observation = Observation()
    labels = (schema.DATABASE_SOURCE, schema.SHEET_SOURCE)
    count_exprs = (
        F.count_if(F.col("source") == label).alias(label) for label in labels
    )
    write_stage(raw.observe(observation, *count_exprs), raw_path)

    # Deduplication keeps every database row, so only the worksheet needs a separate input count.
    sheet = orders.get(schema.SHEET_SOURCE)
    rows_in = {
        **observation.get,
        schema.SHEET_SOURCE: 0 if sheet is None else sheet.count(),
    }
    log.info(
        "extracted to %s: rows read %s, rows kept %s",
        raw_path,
        rows_in,
        observation.get,
    )
    return ExtractReport(rows_in, dict(observation.get), skipped)


def read_raw_stage(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read the raw stage written by `extract`."""
    return read_stage(spark, raw_path, schema.RAW_STAGE, "extract")


def extract_lookup_tables(spark: SparkSession, sources: OrderSources) -> DataFrame:
    """Return customers and employees with cleaned ids and full names."""
    return union_lookup_tables(*read_lookup_tables(spark, sources))


def extract_history(spark: SparkSession, sources: OrderSources) -> DataFrame:
    """Return all database orders with customer and employee names, keeping orders with unmatched join keys."""
    customers, employees = read_lookup_tables(spark, sources)
    history = read_history(spark, sources)
    log.info("read %d orders from the database", history.count())
    enriched = tag_source(
        enrich_history(history, customers, employees), schema.DATABASE_SOURCE
    )
    return enriched.select(*schema.RAW_STAGE.names)
