"""Strict parsing, canonical serialisation (RFC 8785) and schema validation of JSON values."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

MAX_DEPTH = 64

Schema = Mapping[str, Any] | bool

_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}

# JSON Schema limit keyword -> (applicable JSON type, measure function, comparison operator).
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_SUBSCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_COMBINATOR_KEYWORDS = ("allOf", "anyOf", "oneOf")
_STRUCTURE_KEYWORDS = {"type", "enum", "const", "pattern", *_COMBINATOR_KEYWORDS}
_MEMBER_KEYWORDS = {"required", "properties", "uniqueItems", *_SUBSCHEMA_KEYWORDS}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse(text: str) -> Any:
    """Parse JSON. Duplicate keys, non-finite numbers and excessive nesting raise ``ValueError``."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=_build_unique_key_object,
            parse_float=_parse_finite_float,
            parse_constant=_parse_finite_float,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        level = [child for parent in level for child in _child_values(parent)]
        if not level:
            return value
    raise ValueError("nested too deeply")


def canonical(value: Any) -> str:
    """Serialise to canonical JSON: sorted keys, no whitespace, minimal escapes, shortest numbers.

    Unlike in RFC 8785, integers beyond double precision keep all their digits.
    """
    if isinstance(value, str):
        encoded = json.encoder.encode_basestring(value)
        # Lone surrogates cannot be encoded as UTF-8, so they must be escaped.
        return encoded.encode(errors="backslashreplace").decode()
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be", "surrogatepass"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    return _format_number(value) if isinstance(value, float) else json.dumps(value)


def inline_refs(
    schema: Schema, definitions: Mapping[str, Schema] | None = None
) -> Schema:
    """Inline each ``$ref`` from ``$defs``. Unknown or recursive references raise ``ValueError``."""
    if isinstance(schema, bool):
        return schema
    if definitions is None:
        definitions = {
            f"#/$defs/{name}": subschema
            for name, subschema in schema.get("$defs", {}).items()
        }
    resolved = {}
    for keyword, constraint in schema.items():
        if keyword in _SUBSCHEMA_KEYWORDS:
            resolved[keyword] = inline_refs(constraint, definitions)
        elif keyword in _COMBINATOR_KEYWORDS:
            resolved[keyword] = [
                inline_refs(subschema, definitions) for subschema in constraint
            ]
        elif keyword == "properties":
            resolved[keyword] = {
                key: inline_refs(constraint[key], definitions) for key in constraint
            }
        elif keyword not in ("$defs", "$ref"):
            resolved[keyword] = constraint
    if (ref := schema.get("$ref")) is not None:
        remaining_definitions = dict(definitions)
        if (target := remaining_definitions.pop(ref, None)) is None:
            raise ValueError(
                f"unsupported schema keywords: $ref to unknown or recursive {ref!r}"
            )
        resolved["allOf"] = [
            *resolved.get("allOf", ()),
            inline_refs(target, remaining_definitions),
        ]
    return resolved


def require_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords unsupported by ``iter_violations``."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - set(_LIMIT_KEYWORDS)
        - _STRUCTURE_KEYWORDS
        - _MEMBER_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    direct_subschemas = (schema.get(keyword, True) for keyword in _SUBSCHEMA_KEYWORDS)
    combinator_subschemas = (
        subschema
        for keyword in _COMBINATOR_KEYWORDS
        for subschema in schema.get(keyword, ())
    )
    for subschema in (
        *direct_subschemas,
        *combinator_subschemas,
        *schema.get("properties", {}).values(),
    ):
        require_supported(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each schema violation in the value, formatted as 'path: keyword'."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    json_type = _JSON_TYPES.get(type(value), "number")
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(keyword, schema[keyword], value, json_type)
    )
    for subschema in schema.get("allOf", ()):
        yield from iter_violations(value, subschema, path)
    if json_type == "array":
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")


def _satisfies_keyword(
    keyword: str, constraint: Any, value: Any, json_type: str
) -> bool:
    if keyword in _LIMIT_KEYWORDS:
        applicable_type, measure, compare = _LIMIT_KEYWORDS[keyword]
        return json_type != applicable_type or compare(measure(value), constraint)
    match keyword:
        case "type":
            allowed_types = [constraint] if isinstance(constraint, str) else constraint
            is_integer = json_type == "number" and value == int(value)
            return json_type in allowed_types or (
                is_integer and "integer" in allowed_types
            )
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "pattern":
            return json_type != "string" or re.search(constraint, value) is not None
        case "anyOf":
            return not all(
                any(iter_violations(value, subschema)) for subschema in constraint
            )
        case "oneOf":
            return (
                sum(
                    not any(iter_violations(value, subschema))
                    for subschema in constraint
                )
                == 1
            )
        case "not":
            return any(iter_violations(value, constraint))
        case "uniqueItems":
            return (
                json_type != "array"
                or not constraint
                or len(set(map(canonical, value))) == len(value)
            )
    return True


def _format_number(value: float) -> str:
    """Format a float as JavaScript does: fixed-point from 1e-6 up to 1e21, otherwise scientific."""
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def _build_unique_key_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_finite_float(text: str) -> float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return value


def _child_values(value: Any) -> list[Any]:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []
