"""Tests for column functions, using explicit cases and property-based checks against plain Python."""

import re
from datetime import date, datetime
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom import functions
from orderloom.functions.text import MISSING_TOKENS
from tests.builders import at, frame
from tests.comparison import to_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return dict(to_tuples(df.select("value", function("value").alias("result"))))


def test_normalize_id_removes_every_dot_zero_and_trims_whitespace(spark):
    cases = {
        " 72.0": "72",
        "31.05": "315",
        "4.00": "40",
        "A.0B": "AB",
        "..00": ".0",
        "\t7.0\N{NO-BREAK SPACE}": "7",
        "007": "007",
        "a b": "a b",
        " .0 ": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, functions.normalize_id, cases) == cases


def test_normalize_id_removes_only_zero_fraction_when_anywhere_is_false(spark):
    cases = {
        "4.00": "4",
        " -3.0\n": "-3",
        "31.05": "31.05",
        "A.0": "A.0",
        "1.0.0": "1.0.0",
        "٤.0": "٤.0",
        " ": None,
    }
    assert (
        evaluate_column_function(
            spark, lambda value: functions.normalize_id(value, anywhere=False), cases
        )
        == cases
    )


def test_normalize_id_casts_integers_to_strings(spark):
    assert evaluate_column_function(
        spark, functions.normalize_id, [5000000001, -1], "bigint"
    ) == {5000000001: "5000000001", -1: "-1"}


def test_normalize_id_avoids_scientific_notation_for_large_floats(spark):
    cases = {
        10248000.0: "10248000",
        5000000000.0: "5000000000",
        -1e15: "-1000000000000000",
        4.0: "4",
        1.5: "1.5",
    }
    for anywhere in (True, False):
        assert (
            evaluate_column_function(
                spark,
                partial(functions.normalize_id, anywhere=anywhere),
                cases,
                "double",
            )
            == cases
        )
    assert evaluate_column_function(spark, functions.normalize_id, ["1E7"]) == {
        "1E7": "1E7"
    }


def test_trim_space_strips_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(0x3100)]
    trimmed = evaluate_column_function(
        spark,
        functions.trim_space,
        [f"{character}é{character}" for character in characters],
    )
    # Python treats the four information separators as whitespace; Unicode does not.
    expected = {character for character in characters if character.isspace()} - set(
        "\x1c\x1d\x1e\x1f"
    )
    assert {text[0] for text, result in trimmed.items() if result == "é"} == expected


def test_null_tokens_requires_exact_match(spark):
    non_tokens = [" N/A", "na", "none", " ", "Nancy"]
    expected = dict.fromkeys(MISSING_TOKENS) | dict(zip(non_tokens, non_tokens))
    assert evaluate_column_function(spark, functions.null_tokens, expected) == expected


def test_fold_name_uses_unicode_lowercasing(spark):
    cases = {
        " ÉPICERIE  Roy\t": "épicerie  roy",
        "ΟΔΟΣ": "οδος",
        "İ": "İ".lower(),
        " ": None,
    }
    assert evaluate_column_function(spark, functions.fold_name, cases) == cases


def test_full_name_requires_both_parts(spark):
    df = frame(
        spark,
        "first string, last string",
        [("Ana", "Roy"), ("Luc", None), ("", " Paz")],
    )
    assert to_tuples(df.select(functions.full_name("first", "last"))) == [
        ("Ana Roy",),
        (None,),
        ("  Paz",),
    ]


def test_parse_timestamp_accepts_only_supported_formats(spark):
    valid_cases = {
        "2024-03-07": at("2024-03-07"),
        " 3/7/2024\n": at("2024-03-07"),
        "2024-03-10T02:30:00.25": at("2024-03-10 02:30:00.250"),
        "1678-01-01": at("1678-01-01"),
        "12/31/2261": at("2261-12-31"),
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "45331",
        "27/11/2024",
        "2023-02-29",
        "2024-03-07 14:05",
        "2024-03-07 23:59:60",
    ]
    invalid_inputs += [
        "2024-03-07 14:05:00Z",
        "2024-03-07 14:05:00.1234567",
        "1677-12-31",
        "2262-01-01",
        "٢٠٢٤-03-07",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert (
        evaluate_column_function(spark, functions.parse_timestamp, expected) == expected
    )


def test_parse_timestamp_enforces_year_bounds(spark):
    parsed = evaluate_column_function(
        spark,
        functions.parse_timestamp,
        [f"{year:04d}-06-15" for year in range(10_000)],
    )
    assert sorted(timestamp.year for timestamp in parsed.values() if timestamp) == list(
        range(1678, 2262)
    )


def test_parse_timestamp_falls_back_to_extra_formats_and_preserves_wall_clock_time(
    spark,
):
    cases = {
        "10.03.2024 02:30": at("2024-03-10 02:30"),
        "2024-03-07": at("2024-03-07"),
        "31.02.2024 00:00": None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda value: functions.parse_timestamp(value, ["dd.MM.yyyy HH:mm"]),
            cases,
        )
        == cases
    )


def reference_parse_timestamp(text):
    text = text.strip()
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)?", text
        ):
            timestamp = at(text)
        else:
            timestamp = datetime.strptime(text, "%m/%d/%Y")
    except ValueError:
        return None
    return timestamp if 1678 <= timestamp.year <= 2261 else None


date_like_strings = st.from_regex(
    r" ?([12][0-9]{3}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-6][0-9]:[0-6][0-9](\.[0-9]{0,7})?)?"
    r"|[01]?[0-9]/[0-3]?[0-9]/[12][0-9]{3})\t?",
    fullmatch=True,
)


@few_examples
@given(st.lists(date_like_strings, min_size=40, max_size=60))
def test_parse_timestamp_matches_python_reference(spark, texts):
    assert evaluate_column_function(spark, functions.parse_timestamp, texts) == {
        text: reference_parse_timestamp(text) for text in texts
    }


@few_examples
@given(
    st.lists(
        st.text(" \t.01A\N{IDEOGRAPHIC SPACE}", max_size=8), min_size=50, max_size=100
    )
)
def test_normalize_id_matches_python_reference(spark, texts):
    expected = {
        text: re.sub(r"\A\s+|\s+\Z", "", re.sub(r"\.0", "", text)) or None
        for text in texts
    }
    assert evaluate_column_function(spark, functions.normalize_id, texts) == expected


def test_calendar_functions_at_month_end_boundary(spark):
    df = frame(spark, "moment timestamp_ntz", [(at("1968-02-29 23:59:59.999999"),)])
    date_funcs = (
        functions.calendar_day,
        functions.calendar_year,
        functions.month_end,
        functions.format_day,
    )
    result_df = df.select(
        *(func("moment") for func in date_funcs),
        functions.month_end_of_index(functions.month_index("moment")),
    )
    assert to_tuples(result_df) == [
        (date(1968, 2, 29), 1968, date(1968, 2, 29), "29/02/1968", date(1968, 2, 29))
    ]


def test_durations_ignore_dst_transitions(spark):
    df = frame(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2024-03-09 23:30:00.6"), at("2024-03-10 03:30:00.5"))],
    )
    assert to_tuples(
        df.select(functions.seconds_between("a", "b"), functions.days_between("a", "b"))
    ) == [(14399, 1)]


def test_safe_percent_returns_zero_for_zero_or_null_total(spark):
    df = frame(spark, "part bigint, total bigint", [(1, 8), (0, 0), (None, None)])
    assert to_tuples(df.select(functions.safe_percent("part", "total"))) == [
        (12.5,),
        (0.0,),
        (0.0,),
    ]
