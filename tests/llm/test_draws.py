"""Tests that each row gets a unique random key that is stable across code paths and partitioning."""

from pyspark.sql import functions as F

from orderloom.llm.draws import assign_unique_random_keys
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import table

ROWS = [
    *((n, str(n)) for n in range(50)),
    *[(None, None)] * 100,
    *(
        (7, "again", lang, source)
        for lang in ("en", "de", None)
        for source in ("web", "books", None)
    ),
]


def collect_drawn_rows(df):
    keyed_df, metadata_df = assign_unique_random_keys(
        df, F.xxhash64("doc_id", "text"), source=F.struct("source")
    )
    assert_same_rows(
        keyed_df.select("draw", "source.source"),
        metadata_df.select("draw", "source.source"),
    )
    return to_tuples(
        keyed_df.select(
            "draw", "record.doc_id", "record.text", "record.lang", "record.source"
        )
    )


def test_random_keys_are_unique_and_stable_across_partitioning_and_code_paths(
    spark, request
):
    docs_df = table(spark, "documents", ROWS).withColumn(
        "tags", F.expr("map('kind', parse_json('[1]'))")
    )
    baseline_rows = collect_drawn_rows(docs_df)
    assert len({row[0] for row in baseline_rows}) == len(ROWS)
    assert_same_rows(
        docs_df.select("doc_id", "text", "lang", "source"),
        [row[1:] for row in baseline_rows],
    )
    request.getfixturevalue("as_if_large")
    assert set(collect_drawn_rows(docs_df.repartition(5))) == set(baseline_rows)


def test_input_without_duplicates_avoids_shuffle(spark):
    keyed_df, _ = assign_unique_random_keys(
        table(spark, "documents", ROWS[:50]), F.xxhash64("doc_id")
    )
    assert "Exchange" not in keyed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert collect_drawn_rows(table(spark, "documents", [])) == []
