"""Validate and parse JSON, including documents that exceed the limits of Spark's parser."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BooleanType, StructType

# Pickle the fallback parser by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser limits nesting depth and the length of numbers, names and strings. Shorter input cannot hit any limit.
_SMALLEST_PARSER_LIMIT = 1000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_OTHER_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
_TOKEN = re.compile(
    rf"(?P<s>{_STRING})|(?P<v>{_OTHER_SCALAR})|[][{{}}:,]|(?P<x>[^ \t\r\n])"
)
# Matches a tokenized array or object, where s is a string and v is any other well-formed value.
_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")


def is_json(text: Column) -> Column:
    """Check that the text is exactly one well-formed JSON value of any size, ignoring surrounding whitespace.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore wrapped
    in an array and followed by its own hash, a sentinel that it cannot contain: the hash is parsed as
    the second element only if exactly one complete value precedes it.
    Only long inputs that Spark rejects fall back to a Python validator, which has no size limits.
    """

    @F.arrow_udf(BooleanType())
    def validate_json_fallback(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value.is_valid and _is_well_formed(value.as_py()) for value in texts],
            pa.bool_(),
        )

    digest = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    is_parsed = F.coalesce(
        F.get(F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 1) == digest,
        F.lit(False),
    )
    needs_fallback = (F.octet_length(text) >= _SMALLEST_PARSER_LIMIT) & ~is_parsed
    return is_parsed | validate_json_fallback(
        F.when(needs_fallback, F.make_valid_utf8(text))
    )


def reparse_rejected_json(rejected: Column, schema: StructType) -> Column:
    """Reparse documents that ``from_json`` rejected, in case they only exceeded its size or depth limits.

    Returns null for input that is too short to hit a limit, is malformed, or has a key or value that does not match
    ``schema``. The schema may nest arrays, maps and strings; a non-string value read as a string gives its raw JSON.
    """
    arrow_type = to_arrow_type(schema)

    def parse_document(text: str | None) -> dict | None:
        try:
            return (
                _parse_as_type(text.strip(), arrow_type)
                if text and _is_well_formed(text)
                else None
            )
        except (KeyError, ValueError):
            return None

    @F.arrow_udf(schema)
    def parse_json_fallback(texts: pa.Array) -> pa.Array:
        return pa.array([parse_document(value.as_py()) for value in texts], arrow_type)

    return parse_json_fallback(
        F.when(
            F.octet_length(rejected) >= _SMALLEST_PARSER_LIMIT,
            F.make_valid_utf8(rejected),
        )
    )


def _parse_as_type(text: str, arrow_type: pa.DataType) -> object:
    """Parse well-formed JSON as ``arrow_type``. Recursion depth is bounded by the type, not the document."""
    if text == "null":
        return None
    if pa.types.is_string(arrow_type):
        return json.loads(text).encode(errors="replace") if text[0] == '"' else text
    if text[0] != ("[" if pa.types.is_list(arrow_type) else "{"):
        raise ValueError(f"not a value of type {arrow_type}")
    members = _split_members(text)
    if pa.types.is_list(arrow_type):
        return [_parse_as_type(value, arrow_type.value_type) for value in members]
    pairs = zip(map(json.loads, members[::2]), members[1::2])
    if pa.types.is_map(arrow_type):
        return [
            (name.encode(errors="replace"), _parse_as_type(value, arrow_type.item_type))
            for name, value in pairs
        ]
    return {
        name: _parse_as_type(value, arrow_type.field(name).type)
        for name, value in pairs
    }


def _split_members(container: str) -> list[str]:
    """Split a well-formed array or object into its raw top-level members. Object keys and values alternate."""
    members, depth, start = [], 0, 0
    for token in _TOKEN.finditer(container):
        symbol = token.lastgroup or token[0]
        if depth == 1:
            start = token.start()
        depth += (symbol in "[{") - (symbol in "]}")
        if depth == 1 and symbol in "sv]}":
            members.append(container[start : token.end()])
    return members


def _is_well_formed(text: str) -> bool:
    stack: list[list[str]] = [[]]
    for token in _TOKEN.finditer(text):
        symbol = token.lastgroup or token[0]
        if symbol in "[{":
            stack.append([])
        stack[-1].append(symbol)
        if symbol in "]}x":
            if not _CONTAINER.fullmatch("".join(stack.pop())):
                return False
            stack[-1].append("v")
    return stack in ([["s"]], [["v"]])
