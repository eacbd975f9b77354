"""Tests for text metrics against reference SQL, and for filtering hosts with known failure rates."""

import numpy as np
import pytest

from orderloom.llm.host_quality import (
    fit_beta_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)
from orderloom.llm.queries import TEXT_MEASURES_SQL, quality_verdicts
from tests.comparison import assert_same_rows, records, to_tuples
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_texts,
    generate_text,
    table,
    write_corpus_tables,
)


def test_text_metrics_match_sql_on_sample_data(spark, medium_tables):
    assert_agrees_with_sql(
        quality_verdicts(spark, medium_tables), TEXT_MEASURES_SQL, medium_tables
    )


def test_text_metrics_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b\n \n \na b\na b\r\n<#>",
        generate_text(1, 49),
        generate_text(1, 50),
        "ab c d a bc d",
    ]
    data_dir = write_corpus_tables(
        tmp_path, documents=enumerate(texts + make_edge_case_texts())
    )
    quality_df = quality_verdicts(spark, data_dir)
    assert_agrees_with_sql(quality_df, TEXT_MEASURES_SQL, data_dir)
    subset_df = quality_df.where("doc_id < 5").select(
        "n_words", "n_repeat_words", "n_dup_lines", "n_symbols", "kept"
    )
    too_short_rows = [
        (7, 6, 0, 0, False),
        (4, 4, 0, 0, False),
        (7, 6, 1, 3, False),
        (49, 0, 0, 0, False),
    ]
    assert_same_rows(subset_df, [*too_short_rows, (50, 0, 0, 0, True)])


def test_text_is_tokenized_once_without_python_udfs(spark):
    docs_df = documents(spark, ["a b"])
    plan = (
        compute_text_metrics(docs_df, docs_df["source"])
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        plan.count("sort_array") == 1 and "Python" not in plan and "Arrow" not in plan
    )


def test_fit_beta_prior_recovers_known_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    host_counts = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        spark.createDataFrame(list(host_counts), "documents long, failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.1)


@pytest.mark.usefixtures("as_if_large")
def test_rejects_large_low_quality_host_but_not_small_host_with_same_failure_rate(
    spark,
):
    host_counts = {f"site{n}": (18, 2) for n in range(30)} | {
        "spam": (30, 60),
        "unlucky": (1, 2),
        None: (5, 50),
    }
    texts = [
        (text, host)
        for host, (num_passing, num_failing) in host_counts.items()
        for text in [generate_text(1, 60)] * num_passing + [None] * num_failing
    ]
    rows = records(
        evaluate_quality_by_host(
            table(
                spark, "documents", [(None, text, "en", host) for text, host in texts]
            )
        )
    )
    assert len(rows) == len(texts)
    assert {row["host"] for row in rows if row["host_rejected"]} == {"spam"}
    assert all(
        row["kept"] == (row["n_words"] == 60 and row["host"] != "spam") for row in rows
    )


def test_handles_single_host_and_empty_input(spark):
    single_host_df = evaluate_quality_by_host(
        table(spark, "documents", [(1, generate_text(1, 60), "en", "only")])
    )
    assert to_tuples(single_host_df.select("host_failure_rate", "kept")) == [
        (0.0, True)
    ]
    assert to_tuples(evaluate_quality_by_host(documents(spark, []))) == []
