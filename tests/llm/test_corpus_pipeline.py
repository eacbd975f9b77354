"""End-to-end pipeline tests on a synthetic corpus with one known case per stage."""

from collections import Counter

import corpus_pipeline
from orderloom.workspace import materialize
from tests.comparison import records, to_tuples
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    table,
    write_corpus_tables,
)

CLEAN_DOCS = [
    (n, generate_text(n, 80), "en", "web" if n % 5 else "books") for n in range(200)
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 80)} you grumbling zorgwax", "en", "web")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (300, CLEAN_DOCS[1][1], "en", "web"),
    (301, CLEAN_DOCS[2][1] + " edited", "en", "web"),
]
CONTAMINATED_DOCS = [
    (400, f"{generate_text(400, 40)} {generate_text('item', 30)}", "en", "web")
]
EDGE_CASE_DOCS = [
    *enumerate(make_edge_case_texts()[:-1], start=500),
    (None, generate_text("no id", 80)),
    (None, None),
]


def count_ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    labels = [(n, 1, int(n >= 200)) for n in range(230)]
    data_dir = write_corpus_tables(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, generate_text("item", 30))],
    )
    input_df = docs_df = table(spark, "documents", rows)
    id_counts = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts[stage_name] = count_ids(to_tuples(docs_df))

    assert id_counts["toxicity"] == count_ids(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert id_counts["near_duplicates"] == count_ids(
        CLEAN_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert id_counts["decontamination"] == count_ids(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert (
        set(id_counts["mixing"]) <= set(id_counts["decontamination"])
        and id_counts["sharding"] == id_counts["mixing"]
    )
    source_counts = Counter(row["source"] for row in records(docs_df))
    assert source_counts["books"] > 40 and source_counts["web"] < 160
    assert (
        len(set(to_tuples(docs_df.select("shard", "slot"))))
        == id_counts["sharding"].total()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus_tables(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and to_tuples(result_df) == []
    )
