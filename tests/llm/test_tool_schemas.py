"""Tests for nested tool calls and composed schemas, using synthetic chat turns and tools."""

import json

import pytest

from quoteladder.llm.json_values import require_supported, iter_violations, inline_refs
from quoteladder.llm.tool_calls import format_messages
from tests.building import create_df

TURNS_SCHEMA = "conv_id long, turn int, role string, text string, tool_calls string, tool_call_id string"
ORDER_TOOL_SCHEMA = {
    "$defs": {"count": {"type": "integer", "minimum": 1}},
    "properties": {
        "pieces": {"$ref": "#/$defs/count"},
        "reels": {"$ref": "#/$defs/count"},
    },
}


def test_nested_and_flat_calls_produce_same_message(spark):
    function = {"name": "order", "arguments": '{"pieces": 0, "reels": 2}'}
    calls = [
        {"id": "a", **function},
        {"id": "a", "type": "function", "function": function},
    ]
    rows = [
        (conv_id, 0, "assistant", None, json.dumps([call]), None)
        for conv_id, call in enumerate(calls)
    ]
    rows += [(conv_id, 1, "tool", "refused", None, "a") for conv_id in range(2)]
    flat, nested = format_messages(
        create_df(spark, TURNS_SCHEMA, rows), {"order": ORDER_TOOL_SCHEMA}
    ).collect()
    (call,) = json.loads(nested.message)["tool_calls"]
    assert nested.message == flat.message
    assert (call["name"], call["result"]) == ("order", "refused")
    assert call["violations"] == ["$.pieces: minimum"]


@pytest.mark.parametrize(
    ("schema", "good", "bad", "broken"),
    [
        ({"oneOf": [{"type": "integer"}, {"minimum": 5}]}, 4, 6, "$: oneOf"),
        ({"allOf": [{"type": "integer"}, {"minimum": 5}]}, 6, 4, "$: minimum"),
        ({"not": {"type": "null"}}, 0, None, "$: not"),
        ({"uniqueItems": True}, [1, True], [1, 1.0], "$: uniqueItems"),
    ],
)
def test_validates_values_against_composed_schemas(schema, good, bad, broken):
    require_supported(schema)
    assert (
        list(iter_violations(good, schema)),
        list(iter_violations(bad, schema)),
    ) == ([], [broken])


@pytest.mark.parametrize("name", ["tree", "absent"])
def test_rejects_recursive_and_unknown_refs(name):
    schema = {
        "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
        "$ref": f"#/$defs/{name}",
    }
    with pytest.raises(ValueError, match="unknown or recursive"):
        inline_refs(schema)
