"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shuffle.

Each stage takes the SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input schema, including extra columns. Empty input produces
empty output, and null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import find_benchmark_matches, drop_contaminated
from orderloom.llm.mixing import mix_sources
from orderloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from orderloom.llm.queries import SHARDS, is_held_out
from orderloom.llm.sharding import shuffle_into_shards
from orderloom.llm.tables import read_corpus_table
from orderloom.llm.toxicity import drop_toxic, train_toxicity_model
from orderloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a text classifier on the labelled documents in `sf_dir` and drop the rows it flags as toxic."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_toxic(
        docs,
        train_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), labels),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id or no words are kept."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, regardless of id."""
    return drop_contaminated(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Rows with a null source are treated as one source."""
    return mix_sources(docs, annotate=False)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, and assign each a `shard` and `slot`, overwriting existing values."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", balance_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
