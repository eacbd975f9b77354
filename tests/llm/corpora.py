"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.tables import CORPUS_SCHEMAS
from orderloom.sources.tables import table_path
from tests.comparison import assert_same_rows

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "a.b band block bucket count draw host key label record score size start tokens uses words".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from random pseudo-words; texts with different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfklnprstv" for vowel in "aeiouéñ"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[str | None]:
    short_texts = [None, "", " \n\t ", "one", "two words", "É😀\x00\N{NO-BREAK SPACE}ß"]
    return [*short_texts, "x" * 30_000, "ha " * 3_000, generate_text("long", 20_000)]


def build_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema; missing trailing values become null."""
    schema = to_arrow_schema(StructType.fromDDL(CORPUS_SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame for the named corpus table, with `CONFLICTING_COLUMNS` appended."""
    return spark.createDataFrame(build_arrow_table(table_name, rows)).select(
        "*", *(F.lit(column).alias(column) for column in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def write_corpus_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for table_name in CORPUS_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, tables.get(table_name, ())),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def assert_agrees_with_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Run `sql` on the documents in `data_dir` and assert that `result_df` matches on the returned columns."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(table_path(data_dir, "documents"))
        )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(result_df.select(*expected.column_names), expected)
