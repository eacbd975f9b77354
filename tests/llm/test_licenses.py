"""Tests for license detection against reference SQL and on notices with synthetic edits."""

import pytest

from orderloom.llm.license_templates import NOTICES, Template
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.queries import LICENSE_NAME_PLACES_SQL, license_labels
from tests.comparison import assert_same_rows, records, to_tuples
from tests.llm.corpora import (
    assert_agrees_with_sql,
    documents,
    make_edge_case_texts,
    generate_text,
    table,
    write_corpus_tables,
)

MIT = next(template.wording for template in NOTICES if template.label == "mit")


def get_license_matches(spark, texts, **options) -> list[list[dict]]:
    return [
        row["matches"]
        for row in records(
            scan_licenses(documents(spark, texts), **options).orderBy("doc_id")
        )
    ]


def test_license_names_match_sql_on_sample_data(spark, medium_tables):
    assert_agrees_with_sql(
        license_labels(spark, medium_tables), LICENSE_NAME_PLACES_SQL, medium_tables
    )


def test_license_names_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        "ends with MIT",
        "license opens",
        "MIT_License, mit\nLICENSE; (Apache) license",
        "émit license",
    ]
    texts += ["general general public license", "mit licenses"]
    texts += ["mit license " * 9_000, generate_text(1, 30_000) + " Apache License"]
    data_dir = write_corpus_tables(
        tmp_path, documents=enumerate(texts + make_edge_case_texts())
    )
    assert_agrees_with_sql(
        license_labels(spark, data_dir), LICENSE_NAME_PLACES_SQL, data_dir
    )


def test_detects_every_notice_embedded_in_other_text(spark):
    matches_per_doc = get_license_matches(
        spark,
        [
            f"{generate_text(1, 20)} {template.wording} {generate_text(2, 20)}"
            for template in NOTICES
        ],
    )
    for template, matches in zip(NOTICES, matches_per_doc, strict=True):
        assert [
            match["coverage"]
            for match in matches
            if match["wording"] == template.wording
        ] == [1.0]


def test_notice_matching_tolerates_edits_only_outside_key_phrases(spark):
    edited = MIT.replace("any person", "each and every person").replace(
        "associated ", ""
    )
    key_phrase_edited = MIT.replace("without restriction", "with restriction")
    fragmented = f" {generate_text(3, 9)} ".join(MIT.split(","))
    key_phrases_only = f"free of charge {generate_text(4, 20)} without restriction"
    (match,), *other_matches = get_license_matches(
        spark, [edited, key_phrase_edited, fragmented, key_phrases_only]
    )
    assert (match["label"], match["start"]) == ("mit", 4) and 0.8 < match[
        "coverage"
    ] < 1
    assert other_matches == [[], [], []]


def test_rare_corpus_words_have_higher_weight(spark):
    templates = [Template("own", "common grant rare", ("grant",))]
    matches_per_doc = get_license_matches(
        spark, ["grant rare", "common grant", *["common"] * 50], templates=templates
    )
    assert [len(matches) for matches in matches_per_doc[:2]] == [1, 0]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "MIT license"), (1, "MIT license"), (None, "a b c"), (2, None)]
    result_df = scan_licenses(table(spark, "documents", rows)).selectExpr(
        "doc_id", "n_words", "size(matches)"
    )
    assert_same_rows(result_df, [(1, 2, 1), (1, 2, 1), (None, 3, 0), (2, 0, 0)])
    assert to_tuples(scan_licenses(documents(spark, []))) == []


def test_rejects_key_phrase_missing_from_template_text(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, ["text"]), [Template("own", "some wording", ("other",))]
        )


def test_maps_spdx_identifiers_to_license_labels(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "# spdx-license-identifier: LGPL-2.1-only\n# SPDX-License-Identifier: BSD-3-Clause": [
            "lgpl",
            "bsd",
        ],
        "Add an SPDX-License-Identifier line, as they do at MIT": [],
    }
    rows = to_tuples(
        scan_licenses(documents(spark, cases)).orderBy("doc_id").select("matches.label")
    )
    assert [labels for (labels,) in rows] == list(cases.values())
