"""Tests that mixture weights meet their targets and that sampled rows match those weights."""

import math
from collections import Counter

import pytest

from orderloom.llm.mixing import mix_sources, temperature_weights
from orderloom.llm.queries import source_mixture
from tests.comparison import assert_same_rows, records, to_tuples
from tests.llm.corpora import documents, make_edge_case_texts, read_rows, table

SOURCE_SIZES = {"web": 900, "books": 90, None: 30}
ROWS = [
    (size + n * 1000, "word " * (n % 19), "en", source)
    for source, size in SOURCE_SIZES.items()
    for n in range(size)
]


def weights(spark, target_entropy, max_epochs, budget=1.0):
    sources_df = spark.createDataFrame(
        [(10**6,), (10**4,), (10**4,), (100,)], "tokens long"
    )
    return records(temperature_weights(sources_df, target_entropy, max_epochs, budget))


def test_exponent_achieves_target_entropy(spark):
    sources = weights(spark, 0.8, max_epochs=10**6)
    assert -sum(
        source["weight"] * math.log(source["weight"], 4) for source in sources
    ) == pytest.approx(0.8)
    assert sources[0]["weight"] / sources[1]["weight"] == pytest.approx(
        100 ** sources[0]["exponent"]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    sources = weights(spark, 1.0, max_epochs=5, budget=0.5)
    assert max(source["quota"] / source["tokens"] for source in sources) == 5
    assert sum(source["quota"] for source in sources) == pytest.approx(
        1_020_100 / 2, abs=2
    )
    with pytest.raises(ValueError, match="budget"):
        weights(spark, 1.0, max_epochs=2, budget=3)


def test_preserves_source_proportions_when_target_entropy_is_already_met(spark):
    assert all(
        source["quota"] == source["tokens"]
        for source in weights(spark, 0.01, max_epochs=4)
    )


@pytest.mark.usefixtures("as_if_large")
def test_fills_each_source_quota_by_sampling_rows_evenly(spark):
    docs_df = table(spark, "documents", ROWS)
    mixture = mix_sources(docs_df, target_entropy=0.6, block_tokens=200).toArrow()
    total_tokens = sum(len(text.split()) + 1 for _, text, _, _ in ROWS)
    for source in SOURCE_SIZES:
        sampled_rows = [row for row in records(mixture) if row["source"] == source]
        sampled_tokens = sum(len(row["text"].split()) + 1 for row in sampled_rows)
        assert sampled_tokens == pytest.approx(
            total_tokens * sampled_rows[0]["source_weight"], abs=10
        )
        counts_by_id = Counter(row["doc_id"] for row in sampled_rows)
        counts = [
            counts_by_id[doc_id]
            for doc_id, _, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and (min(counts) == 0) == (
            source == "web"
        )
        epochs = [
            row["epoch"]
            for row in sorted(sampled_rows, key=lambda row: row["progress"])
        ]
        assert epochs == sorted(epochs) and len(
            {row["progress"] for row in sampled_rows}
        ) == len(sampled_rows)
    assert_same_rows(
        mix_sources(docs_df.repartition(5), target_entropy=0.6, block_tokens=200),
        mixture,
    )
    reseeded_df = mix_sources(docs_df, target_entropy=0.6, block_tokens=200, seed=1)
    assert set(to_tuples(reseeded_df.select("doc_id"))) != set(
        to_tuples(mixture.select(["doc_id"]))
    )


def test_single_source_edge_case_rows_appear_once_per_epoch(spark):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, None),
        (1, "again"),
        (1, "again"),
    ]
    mixture_df = mix_sources(table(spark, "documents", rows), budget=2, annotate=False)
    assert_same_rows(mixture_df, table(spark, "documents", rows * 2))
    assert to_tuples(mix_sources(documents(spark, []))) == []


def test_duplicate_rows_are_sampled_at_same_rate_as_unique_rows(spark):
    docs_df = table(
        spark,
        "documents",
        [*((n, "one") for n in range(800)), *[(None, "again")] * 400],
    )
    text_counts = Counter(
        row["text"]
        for row in records(mix_sources(docs_df, budget=0.5, block_tokens=50))
    )
    assert text_counts.total() == 600 and 160 < text_counts["again"] < 240


def test_mixture_size_matches_corpus_size_on_sample_data(spark, medium_tables):
    corpus_chars = sum(row["n_chars"] for row in read_rows(medium_tables, "documents"))
    assert sum(
        row["n_chars"] for row in records(source_mixture(spark, medium_tables))
    ) == pytest.approx(corpus_chars, rel=0.05)
