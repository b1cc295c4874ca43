"""Format chat logs as canonical JSON messages, validating tool calls and joining their results.

Each turn has conv_id, turn, role, text, ``tool_calls`` and ``tool_call_id``. The calls are a JSON
array of objects with id, name, arguments (an object or a JSON-encoded string) and optionally
depends_on, the ids of the calls whose results it needs. Name and arguments may also be nested under
``function``, as in many logs. A turn with the role 'tool' holds the result for its
``tool_call_id``. An id resolves to the latest call with that id in the conversation, since some
models restart call numbering in every turn. Results may arrive in any order.

Calls are sorted topologically by dependency, and each matched result is moved into its call. The
only other rows dropped are exact duplicates. Validation errors are listed in ``problems``:

* per message: malformed_calls, unknown_role, and orphan_result (no earlier call matches, or the
  call already has a result);
* per call: missing_id, repeated_id (within its turn), missing_result, unknown_tool,
  malformed_arguments, invalid_arguments, unknown_dependency and circular_dependency.

Null conversation ids form one conversation, null turn numbers sort first, and null texts stay
null. No step collects a whole conversation, so conversations can be arbitrarily long.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteladder.llm.batches import transform_column
from quoteladder.llm.joins import text_digest
from quoteladder.llm.json_values import (
    Schema,
    canonical,
    parse,
    require_supported,
    iter_violations,
    inline_refs,
)
from quoteladder.operators.running import with_running_aggregates
from quoteladder.operators.staging import stage

ROLES = ("system", "developer", "user", "assistant", "tool")

_CALLS_SCHEMA = """array<struct<id: string, name: string, arguments: string, depends_on: array<string>,
    function: struct<name: string, arguments: string>>>"""
_FLATTEN_CALL_SQL = """it -> named_struct('id', it.id, 'name', coalesce(it.name, it.function.name),
    'arguments', coalesce(it.arguments, it.function.arguments), 'depends_on', it.depends_on)"""
_FORMATTED_TYPE = pa.struct({"message": pa.string(), "problems": pa.list_(pa.string())})

Record = dict[str, Any]


def format_messages(turns: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return each message's conv_id, turn, role, ``n_calls``, JSON ``message`` and ``problems``.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Sorted by conversation and
    turn, the messages form a JSON Lines transcript.
    """
    tools = {name: inline_refs(schema) for name, schema in tools.items()}
    for schema in tools.values():
        require_supported(schema)
    turns = _deduplicate_turns(turns)
    fields = F.struct(
        "role", "text", "tool_call_id", "calls", "unreadable_calls", "results", "known"
    )
    data_type = "struct<message: string, problems: array<string>>"
    return (
        turns.join(_links_by_turn(turns), "moment", "left")
        .filter("NOT coalesce(is_linked_result, false)")
        .withColumn(
            "formatted", transform_column(fields, partial(_format, tools), data_type)
        )
        .selectExpr("conv_id", "turn", "role", "size(calls) AS n_calls", "formatted.*")
    )


def _deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns, parse ``calls`` and add ``moment``, a unique sort key that breaks ties."""
    string_cols = ("role", "text", "tool_calls", "tool_call_id")
    sanitized = turns.select(
        "conv_id",
        "turn",
        *(F.make_valid_utf8(name).alias(name) for name in string_cols),
    )
    turn_key = F.struct("turn", text_digest(F.to_json(F.struct("*"))).alias("digest"))
    return stage(
        sanitized.withColumns(
            {"moment": turn_key, "parsed": F.from_json("tool_calls", _CALLS_SCHEMA)}
        )
        .dropDuplicates(["moment"])
        .selectExpr(
            *("conv_id", "turn", "moment", "role", "text", "tool_call_id"),
            f"coalesce(transform(array_compact(parsed), {_FLATTEN_CALL_SQL}), array()) AS calls",
            """if(parsed IS NULL AND trim(tool_calls) NOT IN ('', 'null'), tool_calls, NULL)
               AS unreadable_calls""",
        )
    )


def _call_id_references(turns: DataFrame) -> DataFrame:
    """Return each call id reference, its ``kind`` and the latest call's turn key (``called``)."""
    unpivot_sql = """stack(3,
        'call', calls.id,
        'need', flatten(array_compact(calls.depends_on)),
        'result', array(if(role = 'tool', tool_call_id, NULL))) AS (kind, ids)"""
    references = turns.selectExpr("*", unpivot_sql).selectExpr(
        *(
            "conv_id",
            "turn",
            "moment",
            "kind",
            "if(kind = 'result', text, NULL) AS text",
        ),
        "explode(array_distinct(array_compact(ids))) AS id",
    )
    aggregates = {"called": (F.max, F.expr("if(kind = 'call', moment, NULL)"))}
    return stage(
        with_running_aggregates(
            references, ["conv_id", "id"], ["turn", "kind", "moment"], aggregates
        )
    )


def _links_by_turn(turns: DataFrame) -> DataFrame:
    """Return each turn's call ``results``, ``known`` dependencies and ``is_linked_result`` flag."""
    references = _call_id_references(turns)
    calls = references.filter("kind = 'call'").selectExpr("moment AS called", "id")
    # Only a call's first result counts, so both sides of the hash join have one row per key.
    results = references.filter("kind = 'result'").groupBy("called", "id")
    first_results = results.agg(F.expr("min(struct(moment, text)) AS result"))
    matched_calls = calls.join(first_results.hint("shuffle_hash"), ["called", "id"])
    link_rows = matched_calls.selectExpr(
        """stack(2, called, 'call', result.text, result.moment, 'result', NULL)
           AS (moment, kind, text)""",
        "id",
    )
    resolved_deps = references.filter("kind = 'need' AND called IS NOT NULL").select(
        *link_rows.columns
    )
    return (
        link_rows.union(resolved_deps)
        .groupBy("moment")
        .agg(
            F.expr(
                "collect_list(struct(id, text)) FILTER (WHERE kind = 'call') AS results"
            ),
            F.expr("collect_list(id) FILTER (WHERE kind = 'need') AS known"),
            F.expr("any(kind = 'result') AS is_linked_result"),
        )
    )


def _format(tools: Mapping[str, Schema], turns: pa.Array) -> pa.Array:
    return pa.array(
        [_format_turn(tools, turn) for turn in turns.to_pylist()], _FORMATTED_TYPE
    )


def _format_turn(tools: Mapping[str, Schema], turn: Record) -> Record:
    message = {"role": turn["role"], "content": turn["text"]}
    problems = set()
    if turn["role"] not in ROLES:
        problems.add("unknown_role")
    if turn["role"] == "tool":
        message["tool_call_id"] = turn["tool_call_id"]
        problems.add("orphan_result")
    if turn["unreadable_calls"] is not None:
        message["unreadable_calls"] = turn["unreadable_calls"]
        problems.add("malformed_calls")
    if turn["calls"]:
        message["tool_calls"] = _format_calls(tools, turn)
        problems.update(*(call["problems"] for call in message["tool_calls"]))
    return {"message": canonical(message), "problems": sorted(problems)}


def _format_calls(tools: Mapping[str, Schema], turn: Record) -> list[Record]:
    calls = turn["calls"]
    known_ids = set(turn["known"] or ())
    results = {result["id"]: result["text"] for result in turn["results"] or ()}
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    index_by_id.pop(None, None)

    formatted, dependencies = [], []
    for index, call in enumerate(calls):
        dep_ids = set(call["depends_on"] or ()) - {None}
        dependencies.append(
            {index_by_id[dep_id] for dep_id in dep_ids if dep_id in index_by_id}
        )
        record = {"id": call["id"], "name": call["name"], "depends_on": sorted(dep_ids)}
        record |= _validate_arguments(call["arguments"], tools.get(call["name"]))
        if index_by_id.get(call["id"]) != index:
            record["problems"].append(
                "missing_id" if call["id"] is None else "repeated_id"
            )
        elif call["id"] in results:
            record["result"] = results[call["id"]]
        else:
            record["problems"].append("missing_result")
        if not dep_ids <= known_ids:
            record["problems"].append("unknown_dependency")
        formatted.append(record)

    order = topological_order(dependencies)
    blocked = sorted(set(range(len(calls))) - set(order))
    for index in blocked:
        formatted[index]["problems"].append("circular_dependency")
    return [formatted[index] for index in order + blocked]


def _validate_arguments(text: str | None, schema: Schema | None) -> Record:
    problems = ["unknown_tool"] if schema is None else []
    try:
        arguments = parse(text) if text else {}
    except ValueError:
        return {
            "unreadable_arguments": text,
            "problems": [*problems, "malformed_arguments"],
        }
    if schema is not None and (violations := list(iter_violations(arguments, schema))):
        return {
            "arguments": arguments,
            "violations": violations,
            "problems": ["invalid_arguments"],
        }
    return {"arguments": arguments, "problems": problems}


def topological_order(dependencies: list[set[int]]) -> list[int]:
    """Sort with Kahn's algorithm, lowest ready index first. Omit nodes blocked by a cycle."""
    dependents = defaultdict(list)
    in_degree = [len(deps) for deps in dependencies]
    for node, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(node)
    order = []
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependents[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order
