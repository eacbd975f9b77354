"""Checks for missing or misparsed dates that row-level validation cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import (
    calendar_day,
    days_between,
    null_tokens,
    parse_timestamp,
    trim_space,
)
from orderloom.functions.dates import MONTH_FIRST_DATE
from orderloom.operators.cleaning import DATE_COLUMNS, drop_undated
from orderloom.operators.dedup import SHEET_PRIORITY


def find_order_gaps(orders: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` in each source's orders, which may indicate a missing extract."""
    days = (
        drop_undated(orders)
        .select("source", calendar_day("order_date").alias("day"))
        .distinct()
    )
    lagged = days.withColumn(
        "before", F.lag("day").over(Window.partitionBy("source").orderBy("day"))
    )
    return lagged.select(
        "source",
        F.date_add("before", 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (days_between("before", "day") - 1).alias("days"),
    ).where(F.col("days") >= min_days)


def profile_date_formats(sheet: DataFrame) -> DataFrame:
    """Count each workbook's non-empty date cells by format, and those that were probably misparsed.

    A date like 27/11/2024 fails to parse, but shows that the workbook uses day-first dates.
    A value like 3/7/2024 in the same workbook is silently parsed as March, so it counts as `at_risk`.
    """
    rows = sheet.select(*SHEET_PRIORITY, *DATE_COLUMNS).distinct()
    date_cell = F.explode(
        F.array(*(trim_space(null_tokens(name)) for name in DATE_COLUMNS))
    )
    text, parsed = F.col("text"), F.col("read")
    cells = (
        rows.select("file_name", date_cell.alias("text"))
        .where(text != "")
        .withColumn("read", parse_timestamp(text))
    )
    parsed_day_first = parse_timestamp(
        F.regexp_replace(text, MONTH_FIRST_DATE, "$2/$1/$3")
    )
    date_format = (
        F.when(
            parsed.isNotNull(),
            F.when(text.contains("/"), "month_first").otherwise("iso"),
        )
        .when(parsed_day_first.isNotNull(), "day_first")
        .otherwise("unreadable")
    )
    counts = {
        name: F.count_if(F.col("form") == name)
        for name in ("iso", "month_first", "day_first", "unreadable")
    }
    is_ambiguous = (
        (F.col("form") == "month_first")
        & (F.dayofmonth(parsed) <= 12)
        & (F.dayofmonth(parsed) != F.month(parsed))
    )
    at_risk = F.when(counts["day_first"] > 0, F.count_if(is_ambiguous)).otherwise(0)
    by_file = cells.withColumn("form", date_format).groupBy("file_name")
    return by_file.agg(
        *(count.alias(name) for name, count in counts.items()), at_risk.alias("at_risk")
    )
