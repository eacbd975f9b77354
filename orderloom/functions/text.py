"""Column functions for cleaning manually entered IDs and names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.arguments import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheet and DataFrame tools write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_space(text: ColumnOrName) -> Column:
    """Trim all Unicode whitespace; Spark's `trim` leaves tabs and non-breaking spaces."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def null_tokens(text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null. Matching is exact, so padded tokens are preserved."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def plain_text(value: ColumnOrName) -> Column:
    """Cast a value to string, expanding scientific notation for floats ('10248000.0' instead of '1.0248E7')."""
    value = as_column(value)
    text = value.cast("string")
    decimal_text = F.regexp_replace(
        text.try_cast("decimal(38,15)").cast("string"), r"(\.[0-9]+?)0*\z", "$1"
    )
    has_exponent = F.typeof(value).isin("float", "double") & text.contains("E")
    return F.when(has_exponent, F.coalesce(decimal_text, text)).otherwise(text)


def normalize_id(value: ColumnOrName, anywhere: bool = True) -> Column:
    """Return an ID as a trimmed string without the '.0' that spreadsheets add to numbers, or null if empty.

    By default, as in the jobs, every occurrence of '.0' is removed, so '31.05' becomes '315'.
    With `anywhere=False`, only an integer's all-zero fractional part is removed: '4.00'
    becomes '4' and '31.05' is unchanged.
    """
    text = plain_text(value)
    if anywhere:
        cleaned = trim_space(F.replace(text, F.lit(".0")))
    else:
        cleaned = F.regexp_replace(trim_space(text), r"\A([+-]?[0-9]+)\.0+\z", "$1")
    return F.nullif(cleaned, F.lit(""))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def fold_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for case-insensitive comparison, returning null if it is empty."""
    return F.lower(F.nullif(trim_space(name), F.lit("")))
