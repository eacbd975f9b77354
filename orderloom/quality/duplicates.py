"""Deduplication audits: dropped rows, hidden conflicts and missed duplicates. Worksheet inputs must be raw."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.functions import calendar_day, normalize_id, null_tokens, seconds_between
from orderloom.operators.cleaning import clean_sheet
from orderloom.operators.dedup import (
    SHEET_PRIORITY,
    dedup_by_priority,
    join_history,
    prune_history,
)
from orderloom.operators.ordered_groups import OrderedGroups
from orderloom.operators.skew import lookup


def count_rows_by_source(orders: DataFrame) -> DataFrame:
    """Count rows per `source` before deduplication."""
    return orders.groupBy("source").agg(F.count("*").alias("rows_in"))


def source_counts(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """Count each source's rows before and after deduplication, returning zeros for an empty source."""
    id_counts = clean_sheet(sheet).groupBy("order_id").count()
    sheet_counts = _with_winning_source(id_counts, history, sheet).agg(
        F.lit(schema.SHEET_SOURCE).alias("source"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows_in"),
        F.count_if(_is_sheet_only()).alias("rows_kept"),
    )
    db_counts = history.agg(
        F.lit(schema.DATABASE_SOURCE).alias("source"),
        F.count("*").alias("rows_in"),
        F.count("*").alias("rows_kept"),
    )
    return db_counts.unionByName(sheet_counts).withColumn(
        "rows_discarded", F.col("rows_in") - F.col("rows_kept")
    )


def discarded_duplicates(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return each worksheet row dropped by deduplication, with a reference to the retained row."""
    rows = clean_sheet(sheet).select(*SHEET_PRIORITY, "order_id")
    position = F.struct(*SHEET_PRIORITY)
    bounds = rows.groupBy("order_id").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicated = _with_winning_source(bounds, history, sheet).where(
        ~_is_sheet_only() | (F.col("first") != F.col("last"))
    )
    retained = duplicated.select(
        "order_id",
        "winner_source",
        F.when(_is_sheet_only(), F.col("first")).alias("winner"),
    )
    dropped = lookup(rows, retained, ["order_id"], "inner", match_nulls=True).where(
        ~position.eqNullSafe(F.col("winner"))
    )
    return dropped.select(
        *rows.columns,
        "winner_source",
        F.col("winner.file_name").alias("winner_file"),
        F.col("winner.row_no").alias("winner_row_no"),
    ).distinct()


def reconcile_sources(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """For each order in both sources, flag fields where its first worksheet row differs from the database."""
    deduplicated = dedup_by_priority(clean_sheet(sheet), ["order_id"], SHEET_PRIORITY)
    comparisons = {
        "customer_differs": (normalize_id("stored_customer_id"), F.col("customer_id")),
        "employee_differs": (
            F.col("stored_employee_id").cast("string"),
            F.col("employee_id"),
        ),
        "order_day_differs": (
            calendar_day("stored_order_date"),
            calendar_day("order_date"),
        ),
        "shipped_day_differs": (
            calendar_day("stored_shipped_date"),
            calendar_day("shipped_date"),
        ),
    }
    flags = (
        (~db_col.eqNullSafe(sheet_col)).alias(name)
        for name, (db_col, sheet_col) in comparisons.items()
    )
    joined = join_history(deduplicated, prune_history(history, sheet), "inner")
    return joined.select(
        F.col("stored_order_id").alias("order_id"), *SHEET_PRIORITY, *flags
    )


def find_orders_lost_in_dedup(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """Find orders missing from the mart because deduplication kept an undated row, with their first dated row."""
    rows = (
        clean_sheet(sheet)
        .select("order_id", *SHEET_PRIORITY, "order_date")
        .where(F.col("order_id").isNotNull())
    )
    record = F.struct(*SHEET_PRIORITY, "order_date")
    orders = (
        rows.distinct()
        .groupBy("order_id")
        .agg(
            F.count("order_date").alias("dated_rows"),
            F.min(record).alias("first"),
            F.min(F.when(F.col("order_date").isNotNull(), record)).alias("first_dated"),
        )
        .where(F.col("dated_rows") > 0)
    )
    retained_date = F.when(_is_sheet_only(), F.col("first.order_date")).otherwise(
        F.col("stored_order_date")
    )
    lost_orders = _with_winning_source(orders, history, sheet).where(
        retained_date.isNull()
    )
    return lost_orders.select(
        "order_id", "winner_source", "dated_rows", "first_dated.*"
    )


def find_id_cleaning_collisions(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """Find order ids corrupted by removing every '.0', and flag those that collide with another order."""
    raw_id = null_tokens("order_id")
    id_variants = sheet.groupBy(
        normalize_id(raw_id).alias("order_id"),
        normalize_id(raw_id, anywhere=False).alias("careful_id"),
    ).agg(F.count("*").alias("row_count"))
    # Duplicates are already aggregated, so each window partition holds only the distinct variants of one id.
    flagged = id_variants.withColumn(
        "shared", F.count("*").over(Window.partitionBy("order_id")) > 1
    )
    corrupted = flagged.where(F.col("order_id") != F.col("careful_id"))
    collides = F.col("shared") | ~_is_sheet_only()
    return _with_winning_source(corrupted, history, sheet).select(
        *id_variants.columns, collides.alias("collides")
    )


def find_suspected_duplicates(
    history: DataFrame, max_gap_seconds: int = 600
) -> DataFrame:
    """Find orders placed within `max_gap_seconds` of the previous order for the same customer and employee."""
    group_keys = ["customer_id", "employee_id"]
    orders = history.select("order_id", "order_date", *group_keys).dropna()
    groups = OrderedGroups.of(orders, group_keys, ["order_date", "order_id"])
    lagged = groups.with_previous("previous", F.struct("order_id", "order_date")).rows()
    gap = F.col("order_date") - F.col("previous.order_date")
    return lagged.where(gap <= F.make_dt_interval(secs=F.lit(max_gap_seconds))).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        *group_keys,
        seconds_between("previous.order_date", "order_date").alias("gap_seconds"),
    )


def _with_winning_source(
    orders: DataFrame, history: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Left join database orders on the cleaned `order_id` and add the source that deduplication retains."""
    winner_source = F.when(_is_sheet_only(), schema.SHEET_SOURCE).otherwise(
        schema.DATABASE_SOURCE
    )
    return join_history(orders, prune_history(history, sheet), "left").withColumn(
        "winner_source", winner_source
    )


def _is_sheet_only() -> Column:
    return F.col("stored_order_id").isNull()
