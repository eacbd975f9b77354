"""Compare the outputs of two runs so report consumers can see what changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import normalize_id, null_tokens
from orderloom.operators.cleaning import clean_orders
from orderloom.operators.dedup import consolidate
from orderloom.operators.skew import with_join_hint, lookup
from orderloom.plans.order_history import get_upserted_orders
from orderloom.workspace import materialize


def compare_marts(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Return each 'added', 'removed' or 'changed' order with its old and new source and status."""
    before = old_mart.select(F.struct(*schema.MART.names).alias("old"))
    after = new_mart.select(F.struct(*schema.MART.names).alias("new"))
    joined = before.join(
        after, F.col("old.order_id").eqNullSafe(F.col("new.order_id")), "full"
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("old.order_id", "new.order_id").alias("order_id"),
        change_type.alias("difference"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("source", "status")
            for side in ("old", "new")
        ),
    )


def compute_change_impact(
    history: DataFrame,
    changes: DataFrame,
    sheet: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Run `compare_marts` on the marts built before and after `changes` are applied to the database.

    An order's mart row depends only on the rows with its id, so both marts are built
    for the changed ids only.
    """
    changed_ids = materialize(changes.select("order_id").distinct())
    keyed_sheet = sheet.select(
        *schema.SHEET.names, normalize_id(null_tokens("order_id")).alias("key")
    )
    changed_keys = changed_ids.select(F.col("order_id").cast("string").alias("key"))
    matched_sheet = materialize(lookup(keyed_sheet, changed_keys, ["key"], "left_semi"))
    snapshots = (
        history.join(with_join_hint(changed_ids), "order_id", "left_semi"),
        get_upserted_orders(changes),
    )
    old_mart, new_mart = (
        clean_orders(
            consolidate(materialize(orders), matched_sheet, customers, employees)
        )
        for orders in snapshots
    )
    return compare_marts(old_mart, new_mart)


def compare_volumes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two monthly volume tables and compute the delta for each month and status."""
    joined = before.withColumnRenamed("volume", "volume_before").join(
        after.withColumnRenamed("volume", "volume_after"),
        ["month_end", "status"],
        "full",
    )
    filled = joined.fillna(0, ["volume_before", "volume_after"])
    return filled.withColumn("delta", F.col("volume_after") - F.col("volume_before"))
