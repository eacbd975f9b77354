"""Schemas and a reader for the corpus tables, stored in one folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.availability import opening
from orderloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Raise `SourceUnavailable` if it is missing."""
    with opening():
        return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(folder, name))
