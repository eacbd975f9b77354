"""Test SuperMinHash signature statistics and compare near-duplicate groups with a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from orderloom.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from orderloom.llm.superminhash import choose_band_layout, compute_signatures
from orderloom.llm.union_find import find_connected_components
from orderloom.workspace import Workspace
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_texts,
    generate_text,
    table,
)


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label) for doc_id, label in enumerate(labels)
    ]


def edited(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["this", "that"])
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**63, size=3_000).astype(np.uint64)
    element_signatures = compute_signatures(elements, np.arange(3_001), 64)
    assert (np.sort(element_signatures >> 56, axis=1) == np.arange(64)).all()
    set_signatures = compute_signatures(elements, np.array([0, 5, 60, 3_000]), 64)
    assert (set_signatures == np.minimum.reduceat(element_signatures, [0, 5, 60])).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = (
        np.random.default_rng(1).integers(2**63, size=(2_000, 40)).astype(np.uint64)
    )
    first, second = (
        compute_signatures(subset.ravel(), 30 * np.arange(2_001), 128)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_band_layout_meets_target_false_negative_rate(threshold):
    num_bands, band_width = choose_band_layout(threshold, 1e-6)
    assert (1 - threshold**band_width) ** num_bands <= 1e-6


def test_groups_match_brute_force_for_edge_cases_chains_and_exact_threshold(spark):
    words = generate_text("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(300, 0, -8)]
    borderline = [
        generate_text("a", 104),
        generate_text("a", 84),
        generate_text("b", 104),
        generate_text("b", 83),
    ]
    texts = (
        make_edge_case_texts() * 2
        + chain
        + borderline
        + ["Two\tWORDS", "é", "É", generate_text("long", 19_000)]
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        brute_force_clusters(texts, 5, 80),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_documents", [1, 6])
def test_groups_match_brute_force_with_skewed_buckets(spark, block_documents):
    texts = [
        edited(generate_text("base", 100), 1 + seed % 4, seed) for seed in range(90)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed // 2, 20 + seed % 2)}"
        for seed in range(30)
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(-seed, 20)}"
        for seed in range(1, 20)
    ] + [generate_text("copy", 50)] * 40
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), 3, 0.85, block_documents=block_documents
    )
    assert_same_rows(groups_df, brute_force_clusters(texts, 3, 85))


def test_connected_components_are_merged_across_tasks(spark):
    edges = [(n + 1, n) for n in range(60)] + [(100, n) for n in range(70, 100)]
    with Workspace(spark) as workspace:
        components_df = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace, links_per_task=25
        )
        assert_same_rows(
            components_df,
            [(n, 0) for n in range(61)] + [(n, 70) for n in range(70, 101)],
        )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 60)
    expected = [(1, text), (3, "z"), (4, None), (5, None), (None, text), (None, text)]
    df = table(
        spark,
        "documents",
        [*expected, (1, text), (2, text + " more"), (2, text), (3, "a")],
    )
    assert_same_rows(
        drop_near_duplicates(df, find_near_duplicate_groups(df)),
        table(spark, "documents", expected),
    )


def test_empty_input(spark):
    assert to_tuples(find_near_duplicate_groups(documents(spark, []))) == []


def test_query_matches_sql_on_sample_documents(spark, medium_tables):
    assert_agrees_with_sql(
        near_duplicates(spark, medium_tables), NEAR_DUPLICATES_SQL, medium_tables
    )
