"""Benchmark leaks, verbatim and with new parameters. The questions are made up for the tests."""

import pytest

from orderloom.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from orderloom.llm.queries import benchmark_leaks
from tests.comparison import assert_same_rows, records, to_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    read_rows,
    table,
)

QUESTION_TEMPLATE = (
    "{0} carries {3} {5} of flour to the Straße and sells {4} {5} on the way. "
    "How much flour does {1} have left when {2} arrives?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Tom", "Tom", 12, 5, "kg")
NUMERIC_QUESTION = "sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
SHORT_QUESTION = "name the largest moon of Saturn"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, NUMERIC_QUESTION),
    (None, SHORT_QUESTION),
    (4, "yes or no"),
    (5, None),
    (6, generate_text("item", 60)),
]

# Case name -> (text, expected `contaminated` flag, expected `reparameterised` flag).
CASES = {
    "verbatim": (
        f"{generate_text(1, 50)} {ORIGINAL_QUESTION} {generate_text(2, 50)}",
        True,
        False,
    ),
    "at the end of a long text": (
        f"{generate_text(3, 30_000)} {ORIGINAL_QUESTION}",
        True,
        False,
    ),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!! "), True, False),
    "as a title": (ORIGINAL_QUESTION.title(), True, False),
    "new parameters": (
        QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", "1,200.5", "seven", "pounds"),
        True,
        True,
    ),
    "two versions": (
        ORIGINAL_QUESTION + " " + QUESTION_TEMPLATE.format("Li", "Li", "Li", 3, 2, "g"),
        True,
        True,
    ),
    "inconsistent names": (
        QUESTION_TEMPLATE.format("Ann", "Bob", "Cleo", 12, 5, "kg"),
        False,
        False,
    ),
    "the same figures": (NUMERIC_QUESTION, True, False),
    "other figures": ("sum 9 8 7 6 5 4 3 2 1 0 9 8 7 6", False, False),
    "a short item": (f"Please {SHORT_QUESTION}.", True, False),
    "too short to tell": ("yes or no", False, False),
    "a long excerpt": (" ".join(generate_text("item", 60).split()[20:33]), True, False),
    "a stock phrase": (
        " ".join(generate_text("item", 60).split()[20:32]),
        False,
        False,
    ),
}


def test_flags_contamination_without_false_positives(spark):
    docs_df = documents(
        spark, [text for text, _, _ in CASES.values()] + make_edge_case_texts()
    )
    matches_df = find_benchmark_matches(
        docs_df, table(spark, "benchmark", BENCHMARK_ITEMS)
    )
    flags = to_tuples(
        flag_contamination(docs_df, matches_df)
        .orderBy("doc_id")
        .select("contaminated", "reparameterised")
    )
    assert dict(zip(CASES, flags)) == {
        name: (contaminated, reparameterised)
        for name, (_, contaminated, reparameterised) in CASES.items()
    }
    assert flags[len(CASES) :] == [(False, False)] * len(make_edge_case_texts())
    plan = matches_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        "Python" not in plan
        and "Arrow" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def get_contamination_matches(spark, texts, items):
    matches_df = find_benchmark_matches(
        documents(spark, texts), table(spark, "benchmark", enumerate(items))
    )
    return matches_df.select("doc_id", "item_id", "matched_tokens", "reparameterised")


def test_detects_reparameterised_questions_with_many_slots(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who won?"
    )
    original_numbers, new_numbers = (
        " ".join(map(str, range(start, start + 40))) for start in (0, 100)
    )
    list_templates = [
        "What is the mean of {}?",
        "{} are sorted in which order?",
        "Find all {} odd numbers",
    ]
    items = [
        race_template.format("Tom", 12, 50, "Ann", 9, 40),
        *(template.format(original_numbers) for template in list_templates),
    ]
    items += [
        "Tom: 3 kg at $4, Ann: 5 kg at $6, total?",
        "Tom swam 12 km in 50 minutes",
    ]
    variants = [
        race_template.format("Sam", 15, 70, "Eve", 8, 30),
        *(template.format(new_numbers) for template in list_templates),
    ]
    variants += [
        "Sam: 7 lb at €2, Eve: 9 lb at €8, total?",
        "Eve swam 3 miles in 2 hours",
    ]
    texts = [
        *variants,
        *(
            f"{generate_text(1, 20)} 77 78 {variant} 79 80 {generate_text(2, 20)}"
            for variant in variants
        ),
        new_numbers,
    ]
    expected = [
        (n, n % 6, token_count, True)
        for n, token_count in enumerate([17, 45, 45, 44, 13, 7] * 2)
    ]
    assert_same_rows(get_contamination_matches(spark, texts, items), expected)


def test_questions_with_many_slots_require_same_words_and_consistent_values(spark):
    template = (
        "{} {verb} {} km in {} minutes and {} {verb} {} km in {} minutes. Who won?"
    )
    texts = [
        template.format("Sam", 15, 70, "Sam", 15, 70, verb="ran"),
        template.format("Sam", 15, 70, "Eve", 8, 30, verb="ran"),
        template.format("Sam", 15, 70, "Sam", 15, 70, verb="drove"),
    ]
    item = template.format("Tom", 12, 50, "Tom", 12, 50, verb="ran")
    assert_same_rows(
        get_contamination_matches(spark, texts, [item]), [(0, 0, 17, True)]
    )


def test_detects_contamination_in_languages_without_spaces(spark):
    chinese = "太阳系中体积最大的行星是哪一颗？"
    japanese = (
        "次のうち正しいものはどれですか。太陽系で最も大きい惑星の名前を答えなさい。"
    )
    thai = "ดาวเคราะห์ดวงใดใหญ่ที่สุด"
    chinese_template = "小明有{}个苹果，吃了{}个，还剩几个？"
    items = [
        chinese,
        japanese,
        thai,
        chinese_template.format(12, 5),
        "是或否",
        "ใช่หรือไม่",
    ]
    contaminated_texts = [
        f"请问{chinese}答案是木星",
        f"問題{japanese}",
        f"คำถาม{thai}ครับ",
        f"Quiz{chinese_template.format(30, 7)}",
    ]
    clean_texts = [
        "太阳系中有八颗行星。",
        "次のうち正しいものはどれですか。",
        "请回答是或否",
        "ใช่หรือไม่",
    ]
    matches_df = get_contamination_matches(
        spark, contaminated_texts + clean_texts, items
    ).drop("matched_tokens")
    assert_same_rows(
        matches_df, [(0, 0, False), (1, 1, False), (2, 2, False), (3, 3, True)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    clean_rows = [(1, "clean"), (None, "clean too"), (None, None), (2, ""), (2, "")]
    docs_df = table(
        spark,
        "documents",
        [*clean_rows, (1, ORIGINAL_QUESTION), *[(None, ORIGINAL_QUESTION)] * 20],
    )
    decontaminated_df = drop_contaminated(
        docs_df,
        find_benchmark_matches(docs_df, table(spark, "benchmark", BENCHMARK_ITEMS)),
    )
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df, table(spark, "documents", clean_rows))


def test_empty_input_returns_no_matches(spark):
    assert (
        to_tuples(
            find_benchmark_matches(
                documents(spark, [ORIGINAL_QUESTION]), table(spark, "benchmark", [])
            )
        )
        == []
    )
    assert (
        to_tuples(
            find_benchmark_matches(
                documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
            )
        )
        == []
    )


def test_contamination_flags_match_substring_search_on_sample_data(
    spark, medium_tables
):
    items = [row["text"].casefold() for row in read_rows(medium_tables, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_rows(medium_tables, "documents")
    }
    flags = {
        row["doc_id"]: row["contaminated"]
        for row in records(benchmark_leaks(spark, medium_tables))
    }
    assert flags == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(flags.values())
