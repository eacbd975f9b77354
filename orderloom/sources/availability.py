"""Source availability checks that let a job fail fast, before it writes any output."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.errors import MissingColumns, SourceUnavailable

log = logging.getLogger(__name__)

# A callable that opens an input, raising `SourceUnavailable` if it is unreachable.
Source = Callable[[SparkSession], DataFrame]


@contextmanager
def opening() -> Iterator[None]:
    """Re-raise connection and column resolution errors as `SourceUnavailable`.

    Fetch rows outside this block. A fetch error may be caused by the cluster, and
    must fail the job instead of letting it publish without that source.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError, MissingColumns) as exc:
        message = (
            exc.java_exception.toString()
            if isinstance(exc, Py4JJavaError)
            else str(exc)
        )
        raise SourceUnavailable(message.strip().partition("\n")[0]) from exc


def parquet_source(path: str, fallback_schema: StructType | None = None) -> Source:
    """Create a Parquet source that merges schemas, so a column missing from every file can be detected.

    If column types conflict between files, e.g. after widening an id, read them with `fallback_schema`.
    """

    def read(spark: SparkSession) -> DataFrame:
        with opening():
            try:
                return spark.read.parquet(path, mergeSchema=True)
            except (PySparkException, Py4JJavaError) as exc:
                if fallback_schema is None or "CANNOT_MERGE" not in str(exc):
                    raise
                return spark.read.schema(fallback_schema).parquet(path)

    return read


def load_sources(
    spark: SparkSession,
    sources: Mapping[str, Source | None],
    optional: Collection[str] = (),
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Open all sources and return their DataFrames, plus the reason for each skipped `optional` source.

    Raise `SourceUnavailable` if a required source cannot be opened. An empty table counts as
    available.
    """
    dataframes, skip_reasons = {}, {}
    for name, source in sources.items():
        try:
            if source is None:
                raise SourceUnavailable("no source was given")
            dataframes[name] = source(spark)
        except SourceUnavailable as exc:
            if name not in optional:
                raise SourceUnavailable(f"{name} is unavailable: {exc}") from exc
            skip_reasons[name] = str(exc)
            log.warning("skipping %s: %s", name, exc)
    return dataframes, skip_reasons
