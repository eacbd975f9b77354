"""Test tool call linking, ordering and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm.json_schemas import find_violations
from orderloom.llm.tool_calls import link_tool_calls, build_transcripts
from tests.comparison import records, to_tuples
from tests.llm.corpora import table

TOOLS = {
    "ping": {"type": "object"},
    "book": {
        "type": "object",
        "required": ["city"],
        "properties": {
            "city": {"type": "string"},
            "nights": {"type": "integer", "minimum": 1, "maximum": 30},
            "board": {"enum": ["half", 2, None]},
            "guests": {
                "type": ["array", "null"],
                "items": {"type": "object", "required": ["name"]},
            },
        },
        "additionalProperties": False,
    },
}


def make_tool_call(call_id, *depends_on, name="ping", **fields):
    return "tool_call", json.dumps(
        {"name": name, "id": call_id, "depends_on": depends_on, **fields}
    )


def result(call_id, content="ok"):
    return "tool", json.dumps({"id": call_id, "content": content})


def run_link_tool_calls(spark, rows):
    return link_tool_calls(table(spark, "conversations", rows), TOOLS)


def test_arguments_are_validated_against_schema(spark):
    cases = {
        '{"city": "Oslo", "nights": 30.0, "board": null, "guests": [{"name": "A"}]}': [],
        '{"city": "Oslo", "board": 2, "guests": null}': [],
        '{"nights": 0}': ["missing:a.city", "too_small:a.nights"],
        '{"city": null, "nights": "31"}': ["wrong_type:a.city", "wrong_type:a.nights"],
        '{"city": "", "nights": 30.5}': ["wrong_type:a.nights", "too_large:a.nights"],
        '{"city": "", "board": "2", "pets": 1}': [
            "unknown_field:a",
            "not_allowed:a.board",
        ],
        '{"city": "", "guests": [{}, {}, 3]}': [
            "missing:a.guests[].name",
            "wrong_type:a.guests[]",
        ],
        "[1]": ["wrong_type:a"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            to_tuples(
                df.select(
                    "text", find_violations(F.parse_json("text"), TOOLS["book"], "a")
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="patternProperties"):
        find_violations(F.parse_json("text"), {"patternProperties": {}}, "a")


def test_validates_bounds_patterns_combinators_and_refs(spark):
    schema = {
        "$defs": {
            "code": {
                "type": "string",
                "minLength": 2,
                "maxLength": 3,
                "pattern": "^[A-ZÅ]+$",
            }
        },
        "properties": {
            "via": {
                "items": {"$ref": "#/$defs/code"},
                "minItems": 1,
                "maxItems": 2,
                "uniqueItems": True,
            },
            "to": {"anyOf": [{"$ref": "#/$defs/code"}, {"type": "null"}]},
            "seats": {"oneOf": [{"type": "integer"}, {"minimum": 5}]},
            "share": {"allOf": [{"exclusiveMinimum": 0}, {"exclusiveMaximum": 1}]},
            "fare": {"const": {"x": 1, "y": None}},
            "day": {"format": "date", "minLength": 10},
        },
    }
    cases = {
        "{}": [],
        '{"via": ["ÅÅÅ", "OS"], "to": null, "seats": 5.5, "share": 0.5, "fare": {"y": null, "x": 1.0}, "day": 1}': [],
        '{"via": []}': ["too_few:a.via"],
        '{"via": ["A", "A", "OS"]}': [
            "repeated_item:a.via",
            "too_many:a.via",
            "too_short:a.via[]",
        ],
        '{"via": ["OSLO"]}': ["too_long:a.via[]"],
        '{"via": ["os"], "to": "OS", "seats": 4}': ["wrong_form:a.via[]"],
        '{"to": 3, "seats": 6}': ["no_alternative:a.to", "not_one_alternative:a.seats"],
        '{"seats": 4.5, "share": 0}': [
            "not_one_alternative:a.seats",
            "not_above:a.share",
        ],
        '{"share": 1, "fare": null}': ["not_below:a.share", "wrong_value:a.fare"],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            to_tuples(
                df.select("text", find_violations(F.parse_json("text"), schema, "a"))
            )
        )
        == cases
    )
    circular_schema = {
        "$ref": "#/$defs/tree",
        "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
    }
    with pytest.raises(ValueError, match="circular"):
        find_violations(F.parse_json("text"), circular_schema, "a")


def test_transcript_is_ordered_and_canonical(spark):
    messages = [
        ("user", 'Book "it"\n'),
        result("b", {"z": 1.50, "a": [True, None]}),
        make_tool_call(
            "b", "a", name="book", arguments='{"nights": 2,  "city": "Tromsø"}'
        ),
        make_tool_call("a"),
        ("assistant", None),
        result("a"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)]
    expected = [
        {"role": "user", "content": 'Book "it"\n'},
        {"role": "tool_call", "id": "a", "name": "ping", "arguments": {}},
        {"role": "tool", "id": "a", "content": "ok"},
        {"role": "tool_call", "id": "b", "name": "book", "depends_on": ["a"]},
        {"role": "tool", "id": "b", "content": {"z": 1.5, "a": [True, None]}},
        {"role": "assistant", "content": ""},
    ]
    expected[3]["arguments"] = {"nights": 2, "city": "Tromsø"}
    canonical_json = json.dumps(
        {"messages": expected},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert to_tuples(
        build_transcripts(run_link_tool_calls(spark, rows + rows[:3]))
    ) == [(1, 0, 6, 2, [], canonical_json)]


def test_reports_validation_errors_without_dropping_messages(spark):
    conversations = {
        1: ([make_tool_call("a")], ["unanswered"]),
        2: ([result("a")], ["orphan_result"]),
        3: ([make_tool_call("a", "gone"), result("a")], ["unknown_dependency"]),
        4: (
            [
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "b"),
                *map(result, "abc"),
            ],
            ["dependency_cycle"],
        ),
        5: ([make_tool_call("a", "a"), result("a")], ["dependency_cycle"]),
        6: ([make_tool_call("a"), result("a"), result("a", "other")], ["duplicate_id"]),
        7: ([make_tool_call("a", name="nope"), result("a")], ["unknown_tool"]),
        8: (
            [
                ("tool_call", "{broken"),
                ("tool", None),
                ("tool_call", '{"name": "ping"}'),
            ],
            ["malformed"],
        ),
        9: (
            [make_tool_call("a", name="book", arguments="{broken"), result("a")],
            ["wrong_type:arguments"],
        ),
        None: (
            [make_tool_call("a"), result("a", "x" * 200_000), (None, "")],
            ["no_role"],
        ),
    }
    rows = [
        (conv_id, None, *message)
        for conv_id, (messages, _) in conversations.items()
        for message in messages
    ]
    actual = {
        row["conv_id"]: (row["n_messages"], row["problems"])
        for row in records(build_transcripts(run_link_tool_calls(spark, rows)))
    }
    assert actual == {
        conv_id: (len(messages), problems)
        for conv_id, (messages, problems) in conversations.items()
    }


@pytest.mark.usefixtures("as_if_large")
def test_long_shuffled_conversation_is_topologically_sorted_and_split(spark):
    rng = random.Random(0)
    dependencies = {
        str(n): [str(rng.randrange(n // 20 * 20)) for _ in range(2 if n >= 20 else 0)]
        for n in range(80)
    }
    messages = [
        message
        for call_id, depends_on in dependencies.items()
        for message in (make_tool_call(call_id, *depends_on), result(call_id))
    ]
    linked_df = run_link_tool_calls(
        spark, [(1, rng.randrange(10), *message) for message in messages]
    )
    parts = records(build_transcripts(linked_df, messages_per_part=50).orderBy("part"))
    assert [(part["n_messages"], part["problems"]) for part in parts] == [
        (50, [])
    ] * 3 + [(10, [])]
    order = [
        (message["role"], message["id"])
        for part in parts
        for message in json.loads(part["transcript"])["messages"]
    ]
    for call_id, depends_on in dependencies.items():
        call_index = order.index(("tool_call", call_id))
        assert call_index < order.index(("tool", call_id))
        assert all(
            order.index(("tool", dependency_id)) < call_index
            for dependency_id in depends_on
        )


def test_empty_input(spark):
    assert to_tuples(build_transcripts(run_link_tool_calls(spark, []))) == []
