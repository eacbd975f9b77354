"""Test the toxicity classifier, including held-out accuracy. The insults are synthetic nonsense words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.lbfgs import minimize
from orderloom.llm.queries import toxicity_scores
from orderloom.llm.toxicity import max_counting_tasks, drop_toxic, train_toxicity_model
from tests.comparison import assert_same_rows, records, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_rows,
    table,
    write_corpus_tables,
)

INSULT = "you grumbling zorgwax"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(n, 30)} {INSULT * (n % 4 == 0)} {generate_text(-n, 30)}"
        for n in range(200)
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1, 0),
        (None, 1, 1),
        (200, 1, 0),
        (201, 1, None),
    ]
    return train_toxicity_model(
        documents(spark, texts + make_edge_case_texts()), table(spark, "labels", labels)
    )


def test_scoring_is_case_insensitive_and_covers_full_text(spark, model):
    clean_rows = [
        *enumerate(make_edge_case_texts()[:-1]),
        (None, generate_text("new", 500)),
        (1, ""),
        (1, ""),
    ]
    toxic_rows = [
        (None, INSULT.upper()),
        (50, f"{generate_text('long', 30_000)} {INSULT}"),
    ]
    assert_same_rows(
        drop_toxic(table(spark, "documents", clean_rows + toxic_rows), model),
        table(spark, "documents", clean_rows),
    )


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = ["you grumb", "ling zorgwax", None, ""]
    scores_df = (
        documents(spark, texts + texts[::-1])
        .coalesce(1)
        .select(model.score(F.col("text")))
    )
    scores = [score for (score,) in to_tuples(scores_df)]
    assert (
        scores == scores[::-1]
        and scores[2] == scores[3]
        and all(0 <= score <= 1 for score in scores)
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.25), ([(0, 1, 0), (1, 1, 0)], 0.125), ([(0, 1, 1)], 0.5)],
)
def test_predicts_base_rate_when_a_class_is_missing(spark, labels, score):
    df = documents(spark, ["some text", None])
    constant_model = train_toxicity_model(df, table(spark, "labels", labels))
    assert_same_rows(
        df.select(constant_model.score(F.col("text"))), [(score,), (score,)]
    )


def train_model_with_group(spark, toxic_texts):
    """Train a model on 400 short texts (10 containing the insult) plus `toxic_texts`, which are labelled toxic."""
    texts = [f"{generate_text(n, 30)} {INSULT * (n < 10)}" for n in range(400)]
    labels = [(n, None, int(not 10 <= n < 400)) for n in range(400 + len(toxic_texts))]
    return train_toxicity_model(
        documents(spark, texts + toxic_texts), table(spark, "labels", labels)
    )


def test_detects_rare_insult_despite_long_near_duplicates_in_training_data(spark):
    long_text = generate_text("copied", 8_000)
    trained_model = train_model_with_group(
        spark, [f"{long_text} {n}" for n in range(30)]
    )
    unseen_texts = [
        generate_text("polite", 30),
        f"{generate_text('rude', 30)} {INSULT}",
    ]
    assert to_tuples(
        drop_toxic(documents(spark, unseen_texts), trained_model).select("text")
    ) == [(unseen_texts[0],)]
    assert len(trained_model.features) > 50_000


def test_training_deduplicates_texts(spark):
    baseline, with_duplicates = (
        train_model_with_group(spark, [generate_text("copied", 8_000)] * copies)
        for copies in (1, 30)
    )
    assert (
        len(with_duplicates.features) == len(baseline.features)
        and (with_duplicates.features == baseline.features).all()
    )
    assert [with_duplicates.intercept, *with_duplicates.weights] == pytest.approx(
        [baseline.intercept, *baseline.weights], abs=1e-3
    )


def test_text_with_conflicting_labels_counts_once_per_class(spark):
    df = documents(spark, ["some text"] * 7)
    constant_model = train_toxicity_model(
        df, table(spark, "labels", [(n, None, int(n < 5)) for n in range(7)])
    )
    assert df.select(constant_model.score(F.col("text"))).first()[0] == pytest.approx(
        1.5 / 4
    )


def test_distributed_training_matches_local_training(spark, configure):
    df = documents(
        spark, [f"{generate_text(n, 30)} {INSULT * (n % 4 == 0)}" for n in range(100)]
    )
    labels_df = table(spark, "labels", [(n, None, int(n % 4 == 0)) for n in range(100)])
    local_model = train_toxicity_model(df, labels_df, iterations=4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    distributed_model = train_toxicity_model(
        df.union(df.where("doc_id < 9")), labels_df, iterations=4
    )
    assert [distributed_model.intercept, *distributed_model.weights] == pytest.approx(
        [local_model.intercept, *local_model.weights]
    )


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    coefficients = np.array([1, 30, 1_000])
    optimum = np.array([5, -2, 0.5])
    solution = minimize(
        lambda x: (coefficients @ (x - optimum) ** 2, 2 * coefficients * (x - optimum)),
        np.zeros(3),
        40,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)


def test_max_counting_tasks_scales_with_corpus_size(spark):
    rows_per_gigabyte = 2**30 // 8
    assert max_counting_tasks(spark.range(10)) == spark.sparkContext.defaultParallelism
    assert max_counting_tasks(spark.range(100_000 * rows_per_gigabyte)) == 100_000


def test_empty_input(spark, tmp_path):
    assert to_tuples(toxicity_scores(spark, write_corpus_tables(tmp_path))) == []


def test_held_out_recall_and_precision(spark, large_tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_tables, "labels")
    }
    scored_rows = records(toxicity_scores(spark, large_tables))
    pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.8 and tp / (tp + fp) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, small_tables, tmp_path):
    scored_rows = records(toxicity_scores(spark, small_tables))
    held_out_ids = {row["doc_id"] for row in scored_rows if row["held_out"]}
    true_labels = read_rows(small_tables, "labels")
    labels = [
        (row["doc_id"], 0, row["toxic"] ^ (row["doc_id"] in held_out_ids))
        for row in true_labels
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    rescored_df = toxicity_scores(
        spark, write_corpus_tables(tmp_path, documents=texts, labels=labels)
    ).select("doc_id", "score")
    assert dict(to_tuples(rescored_df)) == pytest.approx(
        {row["doc_id"]: row["score"] for row in scored_rows}, abs=1e-4
    )
