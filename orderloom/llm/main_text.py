"""Extract the main text of web pages by comparing pages from the same host."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.draws import assign_unique_random_keys
from orderloom.llm.frames import text_or_empty
from orderloom.llm.wrappers import Page, extract_articles
from orderloom.operators.skew import choose_partition_count

# The target slice size is at least the total page count divided by this, so at most this many hosts are split.
_MAX_SLICED_HOSTS = 100_000
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL (scheme optional), or an empty string if it has none."""
    return F.coalesce(
        F.lower(F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1)),
        F.lit(""),
    )


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from `html` for each row of `pages`.

    Each host's pages are hashed into cohorts of about `cohort_pages`, and wrapper induction runs on
    each full cohort. This spreads a large host across many tasks, even if its pages share an id and
    a URL. Constant slots are treated as boilerplate, and the article is the region with the most
    varying text. Markup is only used to exclude varying text that is not content, such as rotating ads
    and user comments. Cohort assignment does not depend on page size; pages are buffered
    as text blocks with their markup stripped.

    Null or empty HTML produces an empty string. Pages without a URL are treated as one host. A single-page
    host has no constant slots. Duplicate rows each produce an output row, and other columns are ignored.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html").alias("html")
    )
    records, keys = assign_unique_random_keys(
        pages, F.xxhash64("page_id", "url"), host=F.xxhash64(extract_host(F.col("url")))
    )
    slice_size = max(cohort_pages, keys.count() // _MAX_SLICED_HOSTS + 1)
    slice_counts = (
        keys.groupBy("host")
        .agg(F.ceil(F.count("*") / slice_size).alias("slices"))
        .where("slices > 1")
    )
    return (
        records.join(F.broadcast(slice_counts), "host", "left")
        .select(
            "host",
            F.pmod("draw", F.coalesce("slices", F.lit(1))).alias("slice"),
            "draw",
            "record.*",
        )
        .repartition(choose_partition_count(pages), "host", "slice")
        .sortWithinPartitions("host", "slice", "draw")
        .mapInArrow(
            partial(_extract_batches, cohort_pages),
            "page_id bigint, url string, text string",
        )
    )


def _extract_batches(
    cohort_pages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    for _, slice_rows in groupby(pages, itemgetter("host", "slice")):
        parsed_pages = (
            {"page": Page.of(row.pop("html"), page_idx), **row}
            for page_idx, row in enumerate(slice_rows)
        )
        for cohort in _iter_cohorts(parsed_pages, cohort_pages):
            texts = extract_articles([row.pop("page") for row in cohort])
            yield pa.RecordBatch.from_pylist(
                [row | {"text": text} for row, text in zip(cohort, texts)], _TEXT_SCHEMA
            )


def _iter_cohorts(pages: Iterable[dict], cohort_size: int) -> Iterator[list[dict]]:
    """Yield consecutive groups of pages, flushing half the buffer at a time to avoid a trailing single-page cohort."""
    buffer = []
    for page in pages:
        buffer.append(page)
        if len(buffer) >= 2 * cohort_size and (midpoint := len(buffer) // 2) > 1:
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
    yield buffer
