"""Test suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.queries import repeated_passage_removal
from orderloom.llm.repeated_passages import remove_repeated_passages
from orderloom.llm.suffix_array import common_prefixes, suffix_array
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_rows,
    table,
)


def brute_force_repeated_passages(
    texts: dict[int, str | None], window: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    order = suffix_array(np.frombuffer(text, np.uint8), depth)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        common_prefixes(np.frombuffer(text, np.uint8), order, depth).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("segments_per_key", [3, 4096])
def test_matches_brute_force_on_edge_cases_and_shared_passage(spark, segments_per_key):
    passage = generate_text("passage", 40)
    ascii_text = hashlib.sha512().hexdigest()
    texts = [
        f"{generate_text(n, 12)} {passage[: 60 + 5 * n]} {generate_text(-n - 1, 12)}"
        for n in range(40)
    ]
    texts += [
        ascii_text[:99],
        ascii_text[:50],
        ascii_text[50:],
        ascii_text[:100],
        ascii_text,
        "y" * 101,
        "ab" * 51,
    ]
    texts = dict(
        enumerate(
            make_edge_case_texts()
            + texts
            + make_edge_case_texts()[:-1]
            + [passage * 3],
            start=-5,
        )
    )
    cleaned_df = remove_repeated_passages(
        table(spark, "documents", texts.items()), segments_per_key=segments_per_key
    )
    assert sorted(to_tuples(cleaned_df)) == brute_force_repeated_passages(texts, 100)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_on_random_binary_alphabet_texts(spark, window):
    rng = random.Random(window)
    texts = {
        2**40 - n: "".join(rng.choices("a\0", k=rng.randrange(60))) for n in range(150)
    }
    cleaned_df = remove_repeated_passages(
        table(spark, "documents", texts.items()), window, segments_per_key=40
    )
    assert sorted(to_tuples(cleaned_df)) == brute_force_repeated_passages(texts, window)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, "xabcd"),
        (2, "aaaaaa"),
        (2, None),
        (None, "abcdef"),
    ]
    cleaned_df = remove_repeated_passages(table(spark, "documents", rows), window=4)
    assert sorted(to_tuples(cleaned_df)) == brute_force_repeated_passages(
        {1: "abcdef", 2: "xabcd"}, 4
    )
    assert to_tuples(remove_repeated_passages(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample_documents(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(medium_tables, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in brute_force_repeated_passages(
            texts, 100
        )
    ]
    assert_same_rows(repeated_passage_removal(spark, medium_tables), expected)
