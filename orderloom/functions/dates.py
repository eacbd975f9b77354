"""Parsing of manually entered dates, and date arithmetic on timezone-naive timestamps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.arguments import ColumnOrName, as_column
from orderloom.functions.text import trim_space

# Matches years 1678 to 2261. Dates outside this range are typos or sentinel values such as 9999-12-31.
YEAR = "(?:2[01][0-9]{2}|1[7-9][0-9]{2}|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"

# Supported input formats: yyyy-MM-dd with an optional time, and M/d/yyyy.
TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
ISO_DATE = f"{YEAR}-[0-9][0-9]-[0-9][0-9](?:[ T]{TIME_OF_DAY})?"
MONTH_FIRST_DATE = f"([0-9][0-9]?)/([0-9][0-9]?)/({YEAR})"

# Date format used in reports.
DAY_LABEL_FORMAT = "dd/MM/yyyy"


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or month-first date, falling back to the Spark datetime patterns in `formats`.

    The format is detected per value, and unparseable values become null. The format is
    validated before casting, since the cast also accepts bare years and time zone suffixes.
    """
    text = trim_space(text)
    iso_text = F.when(text.rlike(rf"\A{ISO_DATE}\z"), text).when(
        text.rlike(rf"\A{MONTH_FIRST_DATE}\z"),
        F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return F.coalesce(
        iso_text.try_cast("timestamp_ntz"),
        *(_parse_as(text, F.lit(fmt)) for fmt in formats),
    )


def _parse_as(text: Column, fmt: Column) -> Column:
    # `try_to_timestamp` applies the session time zone, so use it only to guard the strict `to_timestamp_ntz`.
    return F.when(
        F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt)
    )


def day_literal(day: date) -> Column:
    """Return a date literal, built from a string to avoid shifts from time zone or calendar conversion."""
    return F.lit(day.isoformat()).cast("date")


def calendar_day(moment: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(moment).cast("date")


def calendar_year(moment: ColumnOrName) -> Column:
    """Return the year as an integer."""
    return F.year(moment)


def month_end(moment: ColumnOrName) -> Column:
    """Return the last day of the month, used as the month label in reports."""
    return F.last_day(moment)


def month_index(moment: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for month arithmetic and sequences."""
    return (F.year(moment) - 1970) * 12 + F.month(moment) - 1


def month_end_of_index(index: ColumnOrName) -> Column:
    """Convert a `month_index` value to the last day of that month."""
    return month_end(F.add_months(day_literal(date(1970, 1, 1)), as_column(index)))


def format_day(day: ColumnOrName) -> Column:
    """Format a date for display in reports."""
    return F.date_format(calendar_day(day), DAY_LABEL_FORMAT)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(calendar_day(end), calendar_day(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole wall-clock seconds from `start` to `end`, ignoring DST transitions."""
    return (as_column(end) - as_column(start)).cast("long")
