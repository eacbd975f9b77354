"""Transformations that align inputs to a common schema. None of them triggers a Spark job."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.errors import MissingColumns
from orderloom.functions import plain_text


def map_headers(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename columns listed in `aliases` to their canonical names, leaving the others unchanged.

    Headers must match exactly. Columns that map to the same name are coalesced as strings,
    with the canonical column first, followed by its aliases in order.
    """
    # Use positional names so duplicate headers and headers containing dots can be referenced.
    headers = {f"_{position}": header for position, header in enumerate(df.columns)}
    canonical_names = {
        alias: name
        for name, column_aliases in aliases.items()
        for alias in column_aliases
    }
    output_cols = []
    for name in dict.fromkeys(
        canonical_names.get(header, header) for header in headers.values()
    ):
        candidates = dict.fromkeys([name, *aliases.get(name, ())])
        matches = [
            F.col(key)
            for candidate in candidates
            for key, header in headers.items()
            if header == candidate
        ]
        column = (
            matches[0] if len(matches) == 1 else F.coalesce(*map(plain_text, matches))
        )
        output_cols.append(column.alias(name))
    return df.toDF(*headers).select(*output_cols)


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return `df` if it has all required columns, else raise `MissingColumns` with the missing and available ones."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise MissingColumns(missing, df.columns)
    return df


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select and cast columns to match `schema` exactly.

    Missing columns are filled with their default or null. Values that cannot be cast become null.
    """
    dtypes, defaults = dict(df.dtypes), defaults or {}

    def resolve_column(field: StructField) -> Column:
        if field.name not in dtypes:
            return F.lit(defaults.get(field.name))
        is_float_to_string = (
            dtypes[field.name] in ("float", "double") and field.dataType == StringType()
        )
        return plain_text(field.name) if is_float_to_string else F.col(field.name)

    return df.select(
        *(
            resolve_column(field).try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def tag_source(df: DataFrame, source: str, priority: int | None = None) -> DataFrame:
    """Add a `source` column and, if given, a `priority` column for conflict resolution."""
    tagged = df.withColumn("source", F.lit(source))
    return (
        tagged if priority is None else tagged.withColumn("priority", F.lit(priority))
    )


def fill_nulls_from(df: DataFrame, target_col: str, fallback_col: str) -> DataFrame:
    """Fill nulls in `target_col` from `fallback_col`, if that column exists."""
    return (
        df.withColumn(target_col, F.coalesce(target_col, fallback_col))
        if fallback_col in df.columns
        else df
    )


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with the per-column values in `defaults`."""
    return df.fillna(dict(defaults))


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
