"""Star schema of orders with date, customer and employee dimensions, for external analytics tools."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom import schema
from orderloom.errors import OrderloomError
from orderloom.functions import calendar_day, month_end
from orderloom.operators.columns import union_sources
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.skew import join_on, lookup
from orderloom.sources.store import TableStore
from orderloom.workspace import materialize

log = logging.getLogger(__name__)


class Dimension(NamedTuple):
    """A dimension table whose first column is the key referenced by the fact table."""

    table: str
    layout: StructType

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.layout.names[0]


DATES = Dimension(
    "dates", schema.layout(date_key=schema.INT, day=schema.DATE, month_end=schema.DATE)
)
CUSTOMERS = Dimension(
    "customers",
    schema.layout(
        customer_key=schema.LONG, customer_id=schema.STRING, company_name=schema.STRING
    ),
)
EMPLOYEES = Dimension(
    "employees",
    schema.layout(
        employee_key=schema.LONG, employee_id=schema.STRING, employee_name=schema.STRING
    ),
)
DIMENSIONS = (DATES, CUSTOMERS, EMPLOYEES)
FACT_SCHEMA = schema.layout(
    date_key=schema.INT,
    customer_key=schema.LONG,
    employee_key=schema.LONG,
    order_id=schema.STRING,
    order_date=schema.TIMESTAMP,
    shipped_date=schema.TIMESTAMP,
    source=schema.STRING,
    status=schema.STRING,
)


class StarSchema:
    """The fact and dimension tables under `path`. Loads only add rows, so keys are stable.

    A dimension member is identified by its exact id and name, so a renamed customer gets a new
    surrogate key and historical orders keep their original name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, staging: DataFrame, load_id: str) -> None:
        """Append `staging` as facts and add new dimension rows, unless `load_id` is already loaded.

        The load commits only if every new fact matches exactly one row in each dimension.
        """
        store = TableStore(self.spark, self.path)
        loaded_ids = store.notes.get("loads", [])
        if load_id in loaded_ids:
            log.info("%s is already loaded into %s", load_id, self.path)
            return
        facts = staging.withColumn("date_key", _date_key(F.col("order_date")))
        for dimension in (EMPLOYEES, CUSTOMERS):
            _add_members(store, dimension, staging)
            facts = lookup(
                facts,
                store.read(*dimension),
                dimension.layout.names[1:],
                match_nulls=True,
            )
        days = staging.select(calendar_day("order_date").alias("day")).union(
            store.read(*DATES).select("day")
        )
        store.replace(DATES.table, _build_date_dimension(days))
        _check_foreign_keys(
            store, store.append("facts", facts.select(*FACT_SCHEMA.names))
        )
        store.commit(loads=[*loaded_ids, load_id])

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read one of the `DIMENSIONS` tables."""
        return TableStore(self.spark, self.path).read(*dimension)

    def orders(self) -> DataFrame:
        """Return the facts with the keys and attributes of all three dimensions."""
        store = TableStore(self.spark, self.path)
        orders = store.read("facts", FACT_SCHEMA)
        for dimension in DIMENSIONS:
            orders = lookup(orders, store.read(*dimension), [dimension.key])
        return orders.select(
            *(dimension.key for dimension in DIMENSIONS),
            "month_end",
            *schema.MART.names,
        )


def _date_key(day: Column) -> Column:
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _add_members(store: TableStore, dimension: Dimension, staging: DataFrame) -> None:
    """Append new members with sequential surrogate keys, assuming existing keys are contiguous from 1."""
    existing = store.read(*dimension)
    attributes = dimension.layout.names[1:]
    new = materialize(
        join_on(
            staging.select(*attributes).distinct(),
            existing,
            attributes,
            "left_anti",
            match_nulls=True,
        )
    )
    numbered = (
        OrderedGroups.of(new, [], attributes)
        .with_running_total("number", F.lit(1))
        .rows()
    )
    store.append(
        dimension.table,
        numbered.select(
            (F.col("number") + existing.count()).alias(dimension.key), *attributes
        ),
    )


def _build_date_dimension(days: DataFrame) -> DataFrame:
    date_range = days.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    all_days = date_range.select(F.explode("days").alias("day"))
    return all_days.select(
        _date_key(F.col("day")).alias(DATES.key),
        "day",
        month_end("day").alias("month_end"),
    )


def _check_foreign_keys(store: TableStore, facts: DataFrame) -> None:
    def unpivot_keys(df: DataFrame, *dimensions: Dimension) -> DataFrame:
        key_map = F.create_map(
            *(
                col
                for dim in dimensions
                for col in (F.lit(dim.table), df[dim.key].cast("long"))
            )
        )
        return df.select(
            F.explode(key_map).alias("table", "key"), F.lit(df is facts).alias("is_use")
        )

    keys = union_sources(
        [
            unpivot_keys(facts, *DIMENSIONS),
            *(unpivot_keys(store.read(*dim), dim) for dim in DIMENSIONS),
        ]
    )
    is_invalid = F.bool_or("is_use") & (F.count_if(~F.col("is_use")) != 1)
    if (
        violation := keys.groupBy("table", "key")
        .agg(is_invalid.alias("is_broken"))
        .where("is_broken")
        .first()
    ):
        raise OrderloomError(
            f"key {violation.key} does not find exactly one row in {violation.table}; nothing was loaded"
        )
