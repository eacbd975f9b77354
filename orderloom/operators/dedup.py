"""Deduplicate orders by id, preferring the database row, then the earliest worksheet row.

Rows are kept whole; fields are never merged across duplicates. Dates do not affect priority,
so an undated row can supersede a dated one. Rows with a null order id count as one order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema
from orderloom.operators.cleaning import clean_sheet
from orderloom.operators.columns import conform_to_schema, tag_source, union_sources
from orderloom.operators.enrich import enrich_history, enrich_sheet
from orderloom.operators.ordering import top_per_group
from orderloom.operators.skew import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_in_memory,
)
from orderloom.workspace import materialize

# Sort keys that rank worksheet rows with the same order id.
SHEET_PRIORITY = ("file_name", "row_no")

# The raw stage schema plus the worksheet lineage columns that later merges need.
LINEAGE_STAGE = schema.layout(
    schema.RAW_STAGE, file_name=schema.STRING, row_no=schema.LONG
)

# Factor by which id ranges are widened to allow for gaps in the id sequence.
_ROOM_FOR_GAPS = 16


def dedup_by_priority(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, treating null as a regular key value."""
    return top_per_group(df, keys, order_by, 1, position="_rank").drop("_rank")


def order_number() -> Column:
    """Parse `order_id` as a numeric database key; non-canonical text such as '007' yields null."""
    order_id = F.col("order_id")
    return F.when(order_id.rlike(r"\A(?:0|-?[1-9][0-9]*)\z"), order_id.try_cast("long"))


def prune_history(history: DataFrame, sheet: DataFrame) -> DataFrame:
    """Filter `history` to the order id ranges that occur in the uncleaned `sheet`.

    Worksheets repeat recent orders, so this keeps most of the history out of the shuffle in
    `join_history`. Ranges widen with the size of the sheet so that the range list can still
    be broadcast. If it cannot, the history is returned unchanged.
    """
    threshold = get_broadcast_threshold(history.sparkSession)
    if threshold <= 0 or fits_in_memory(history):
        return history
    numeric_ids = clean_sheet(sheet).select(order_number().alias("order_id"))
    ids_per_range = _ROOM_FOR_GAPS * estimate_size_bytes(numeric_ids) // threshold
    range_id = F.shiftright("order_id", min(ids_per_range.bit_length(), 63))
    sheet_ranges = materialize(numeric_ids.select(range_id.alias("stretch")).distinct())
    if not fits_in_memory(sheet_ranges):
        return history
    return history.join(
        F.broadcast(sheet_ranges), range_id == F.col("stretch"), "left_semi"
    )


def join_history(orders: DataFrame, history: DataFrame, how: str) -> DataFrame:
    """Join deduplicated worksheet `orders` to `history`, prefixing its columns with `stored_`.

    The join key is numeric, which is cheaper to shuffle and sort than a string. Non-numeric
    ids never match, and are partitioned by their hash to avoid null-key skew.
    """
    stored = history.toDF(*(f"stored_{name}" for name in history.columns))
    numeric_id = F.col("_number")
    join_condition = (
        F.coalesce(numeric_id, F.xxhash64("order_id")) == F.col("stored_order_id")
    ) & numeric_id.isNotNull()
    return (
        orders.withColumn("_number", order_number())
        .join(stored, join_condition, how)
        .drop("_number")
    )


def deduplicate_sheet_orders(
    sheet: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the first cleaned worksheet row for each order that is not in `history`."""
    # Break ties on the remaining columns so the result is deterministic even without row numbers.
    tie_breakers = [
        name for name in sheet.columns if name not in ("order_id", *SHEET_PRIORITY)
    ]
    priority = [*SHEET_PRIORITY, *tie_breakers]
    if history is None:
        return dedup_by_priority(sheet, ["order_id"], priority)
    # The dedup and the anti join use the same keys, so they share one shuffle.
    # The numeric key sorts quickly, and the string key distributes non-numeric ids.
    deduplicated = dedup_by_priority(
        sheet.withColumn("_number", order_number()), ["_number", "order_id"], priority
    )
    stored_id = F.col("_stored")
    join_condition = (F.col("_number") == stored_id) & (
        F.col("order_id") == stored_id.try_cast("long").cast("string")
    )
    return deduplicated.join(
        history.select("order_id").toDF("_stored"), join_condition, "left_anti"
    ).drop("_number")


def consolidate_with_lineage(
    history: DataFrame | None,
    sheet: DataFrame | None,
    customers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Merge orders as in `consolidate`, keeping `file_name` and `row_no` for worksheet rows."""
    source_dfs = []
    if history is not None:
        source_dfs.append(
            tag_source(
                enrich_history(history, customers, employees), schema.DATABASE_SOURCE
            )
        )
    if sheet is not None:
        deduplicated = deduplicate_sheet_orders(
            clean_sheet(sheet),
            None if history is None else prune_history(history, sheet),
        )
        # Enrich only the deduplicated rows, but sample hot customer keys before the shuffles, where it is cheaper.
        enriched = enrich_sheet(
            deduplicated, customers, employees, drawn_from=clean_sheet(sheet)
        )
        source_dfs.append(tag_source(enriched, schema.SHEET_SOURCE))
    if not source_dfs:
        raise ValueError("at least one order source is needed")
    return union_sources(conform_to_schema(df, LINEAGE_STAGE) for df in source_dfs)


def consolidate(
    history: DataFrame | None,
    sheet: DataFrame | None,
    customers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Merge database and worksheet orders into the raw stage; either source may be None.

    `history` is the largest input. Its primary key is `order_id` and its rows always take
    precedence, so only its ids are shuffled for deduplication.
    """
    return consolidate_with_lineage(history, sheet, customers, employees).select(
        *schema.RAW_STAGE.names
    )
