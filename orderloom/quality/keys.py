"""Referential integrity checks for customer and employee keys, and quality metrics per workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import fold_name
from orderloom.operators.cleaning import clean_sheet, drop_undated
from orderloom.operators.columns import tag_source
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    prune_history,
    deduplicate_sheet_orders,
)
from orderloom.operators.enrich import enrich_sheet, union_lookup_tables


def find_unmatched_keys(
    history: DataFrame, sheet: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count rows for each key missing from the lookup tables, including null keys, by source and kind."""
    lookups = union_lookup_tables(customers, employees)
    db_unmatched = tag_source(
        _count_unmatched_keys(history, lookups, "stored_id"), schema.DATABASE_SOURCE
    )
    sheet_unmatched = tag_source(
        _count_unmatched_keys(clean_sheet(sheet), lookups, "clean_id"),
        schema.SHEET_SOURCE,
    )
    return db_unmatched.unionByName(sheet_unmatched).select(
        "source", "kind", "key_value", "row_count"
    )


def resolve_names_in_id_cells(
    sheet: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Look up each unmatched worksheet key as a name, resolving it to an id if there is exactly one match."""
    lookups = union_lookup_tables(customers, employees)
    ids_by_name = lookups.groupBy("kind", fold_name("name").alias("folded")).agg(
        F.count("*").alias("candidates"), F.min("stored_id").alias("stored_id")
    )
    unmatched = _count_unmatched_keys(clean_sheet(sheet), lookups, "clean_id").where(
        F.col("key_value").isNotNull()
    )
    return (
        unmatched.withColumn("folded", fold_name("key_value"))
        .join(ids_by_name, ["kind", "folded"], "left")
        .select(
            *unmatched.columns,
            F.coalesce("candidates", F.lit(0)).alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("stored_id")).alias("resolved_id"),
        )
    )


def profile_sheet_quality(
    history: DataFrame, sheet: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count each workbook's total rows, rows flagged by each quality check, and rows that reach the mart."""
    rows = clean_sheet(sheet)
    checks = {
        "no_order_id": F.col("order_id").isNull(),
        "no_company_name": F.col("company_name").isNull(),
        "no_employee_name": F.col("employee_name").isNull(),
        "ship_name_used": F.col("name_from") == "ship_name",
        "undated": F.col("order_date").isNull(),
    }
    flagged = (
        enrich_sheet(rows, customers, employees)
        .withColumns(checks)
        .select(*SHEET_PRIORITY, *checks)
        .distinct()
    )
    metrics = flagged.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(name).alias(name) for name in checks),
    )
    retained = deduplicate_sheet_orders(
        rows.select("order_id", *SHEET_PRIORITY, "order_date"),
        prune_history(history, sheet),
    )
    mart_counts = (
        drop_undated(retained).groupBy("file_name").agg(F.count("*").alias("in_mart"))
    )
    return metrics.join(mart_counts, "file_name", "left").fillna({"in_mart": 0})


def _count_unmatched_keys(
    orders: DataFrame, lookups: DataFrame, id_column: str
) -> DataFrame:
    """Count rows per unmatched key, aggregating before the anti join to avoid skew from hot keys."""

    def key_struct(kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").cast("string").alias("key_value"),
        )

    keys = orders.select(
        F.inline(F.array(key_struct("customer"), key_struct("employee")))
    )
    counts = keys.groupBy("kind", "key_value").agg(F.count("*").alias("row_count"))
    return counts.join(
        lookups.select("kind", F.col(id_column).alias("key_value")),
        ["kind", "key_value"],
        "left_anti",
    )
