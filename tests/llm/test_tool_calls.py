"""Tests for tool call linking, ordering, validation and serialisation, using synthetic chat turns."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteladder.llm.json_values import canonical, parse, iter_violations
from quoteladder.llm.tool_calls import format_messages
from tests.building import create_df
from tests.checking import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS = {
    "now": {"type": "object"},
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer"}},
        "required": ["n"],
    },
}


def make_tool_call(name, /, *depends_on, **overrides):
    return {"id": name, "name": "now", "depends_on": depends_on, **overrides}


def make_tool_call_turn(turn, *calls, conversation=1):
    return conversation, turn, "assistant", None, json.dumps(calls), None


def result(turn, name, text="done", conversation=1):
    return conversation, turn, "tool", text, None, name


def collect_formatted_messages(spark, turns):
    messages_df = format_messages(
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, turns)), TOOLS
    )
    return messages_df.orderBy("conv_id", "turn", "message").collect()


def extract_tool_call_fields(message, *fields):
    return [
        tuple(map(call.get, fields))
        for call in json.loads(message.message)["tool_calls"]
    ]


def test_merges_result_into_call_and_emits_canonical_json(spark):
    turns = [(1, 0, "user", 'Add "é"\n', None, None), result(2, "a", "4")]
    turns += [
        make_tool_call_turn(
            1, make_tool_call("a", name="add", arguments='{ "z": 1.50, "n": 2e0 }')
        )
    ]
    turns += [
        make_tool_call_turn(
            1,
            make_tool_call("a", name="add", arguments={"n": 2, "z": 1.5}),
            conversation=2,
        )
    ]
    turns += [result(9, "a", "4", conversation=2)]
    assistant_json = (
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":2,"z":1.5},'
        '"depends_on":[],"id":"a","name":"add","problems":[],"result":"4"}]}'
    )
    user_json = '{"content":"Add \\"é\\"\\n","role":"user"}'
    assert [row.message for row in collect_formatted_messages(spark, turns)] == [
        user_json,
        assistant_json,
        assistant_json,
    ]


def test_sorts_calls_topologically_with_cycles_last(spark):
    calls = [
        make_tool_call("x", "y"),
        make_tool_call("d", "b", "c"),
        make_tool_call("c", "a"),
        make_tool_call("y", "x"),
        make_tool_call("b", "early"),
    ]
    calls += [
        make_tool_call("a"),
        make_tool_call("z", "x"),
        make_tool_call("e", "later"),
        make_tool_call("self", "self"),
    ]
    messages = collect_formatted_messages(
        spark,
        [
            make_tool_call_turn(1, make_tool_call("early")),
            make_tool_call_turn(2, *calls),
            make_tool_call_turn(3, make_tool_call("later")),
        ],
    )
    problems = dict(extract_tool_call_fields(messages[1], "id", "problems"))
    assert list(problems) == ["b", "a", "c", "d", "e", "x", "y", "z", "self"]
    blocked_ids = [
        call_id for call_id in problems if "circular_dependency" in problems[call_id]
    ]
    assert blocked_ids == ["x", "y", "z", "self"]
    assert [
        call_id for call_id in problems if "unknown_dependency" in problems[call_id]
    ] == ["e"]


def test_reports_validation_errors_without_dropping_data(spark):
    turns = [
        result(0, "b", "too early"),
        make_tool_call_turn(
            1,
            make_tool_call("a", name="add", arguments={"n": "1"}),
            make_tool_call("a"),
            make_tool_call(None),
        ),
        result(2, "a", None),
        result(3, "a", "again"),
        make_tool_call_turn(4, make_tool_call("b", name="nope", arguments="{")),
        result(5, "b", "in time"),
        result(6, "a", "elsewhere", conversation=2),
        (1, 7, "assistant", "hm", "[{", None),
        (1, 8, "robot", "beep", " ", None),
        make_tool_call_turn(9, make_tool_call("c")),
    ]
    messages = collect_formatted_messages(spark, turns)
    assert [(row.turn, row.problems) for row in messages] == [
        (0, ["orphan_result"]),
        (1, ["invalid_arguments", "missing_id", "repeated_id"]),
        (3, ["orphan_result"]),
        (4, ["malformed_arguments", "unknown_tool"]),
        (7, ["malformed_calls"]),
        (8, ["unknown_role"]),
        (9, ["missing_result"]),
        (6, ["orphan_result"]),
    ]
    assert extract_tool_call_fields(messages[1], "violations")[0] == (["$.n: type"],)
    assert extract_tool_call_fields(messages[3], "unreadable_arguments", "result") == [
        ("{", "in time")
    ]
    assert json.loads(messages[4].message)["unreadable_calls"] == "[{"


def test_reused_call_id_matches_next_result(any_spark):
    turns = [make_tool_call_turn(3 * n, make_tool_call("same")) for n in range(40)]
    turns += [result(3 * n + 1, "same", str(n)) for n in range(40) if n != 7]
    results = [
        extract_tool_call_fields(row, "result")
        for row in collect_formatted_messages(any_spark, turns)
    ]
    assert results == [[(None if n == 7 else str(n),)] for n in range(40)]


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "la " * 500_000
    turns = [
        (None,) * 6,
        *[make_tool_call_turn(None, make_tool_call("a"), conversation=None)] * 2,
    ]
    turns += [result(None, "a", long_text, None), result(5, None, "", None)]
    turns += [(2, 1, "user", text, None, None) for text in ("", "tied", "tied")]
    messages = collect_formatted_messages(spark, turns)
    assert_same_rows(
        [(row.conv_id, row.turn, row.n_calls, row.problems) for row in messages],
        [
            (None, None, 0, ["unknown_role"]),
            (None, None, 1, []),
            (None, 5, 0, ["orphan_result"]),
        ]
        + [(2, 1, 0, [])] * 2,
    )
    assert extract_tool_call_fields(messages[0], "result") == [(long_text,)]
    assert collect_formatted_messages(spark, []) == []


def test_rejects_schema_with_unsupported_keywords(spark):
    with pytest.raises(ValueError, match=r"keywords: \$ref"):
        format_messages(
            create_df(spark, TURNS_SCHEMA, []),
            {"tool": {"properties": {"a": {"$ref": "#"}}}},
        )


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": "integer"}, [1, 1.0, 10**400], [1.5, True, "1", None]),
        (
            {"type": ["string", "null"], "maxLength": 1, "pattern": "^[a-z]"},
            ["a", None],
            ["ab", "A", 1],
        ),
        ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.9, "text"], [0, 3]),
        ({"enum": [1, {"a": []}]}, [1.0, {"a": []}], [True, {}]),
        ({"items": {"const": 0}, "minItems": 1}, [[0, 0]], [[], [0, False]]),
        ({"anyOf": [{"type": "null"}, {"type": "array"}]}, [None, []], [0]),
        (
            {
                "properties": {"a": True},
                "required": ["a"],
                "additionalProperties": False,
            },
            [{"a": 1}],
            [{}, {"a": 1, "b": 1}],
        ),
    ],
)
def test_validates_values_against_schema(schema, valid, invalid):
    has_violations = [any(iter_violations(value, schema)) for value in valid + invalid]
    assert has_violations == [False] * len(valid) + [True] * len(invalid)


def test_canonical_json_uses_standard_number_format_key_order_and_escapes():
    numbers = parse(
        "[-0.0, 100.0, 1e20, 1e21, 0.000001, 1e-7, 333333333.33333329, 1.5e300]"
    )
    expected = (
        "[0,100,100000000000000000000,1e+21,0.000001,1e-7,333333333.3333333,1.5e+300]"
    )
    assert canonical(numbers) == expected
    json_object = {"\ufb33": 1, "😀": "\x0f/€", "a": "\ud800"}
    assert canonical(json_object) == '{"a":"\\ud800","😀":"\\u000f/€","\ufb33":1}'


@pytest.mark.parametrize(
    "text",
    ['{"a": 1, "a": 2}', "NaN", "1e999", "[" * 100 + "]" * 100, "[" * 99_999],
    ids=range(5),
)
def test_parse_rejects_duplicate_keys_non_finite_numbers_and_deep_nesting(text):
    with pytest.raises(ValueError):
        parse(text)


JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()
)


@given(
    st.recursive(
        JSON_SCALARS,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
        max_leaves=10,
    )
)
def test_canonical_json_round_trips(value):
    assert parse(canonical(value)) == value
