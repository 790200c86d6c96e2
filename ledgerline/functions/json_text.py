"""Strict JSON object parsing that preserves the raw text of every value.

By default, `from_json` accepts single quotes, ignores trailing content, converts decimals through
a double and reformats nested values. None of that is acceptable for monetary data, so `from_json`
only validates the input, and the values are extracted directly from the original string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    btrim,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerline.functions.evaluation import bind

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a delimiter (bracket, brace or comma) or all the text between two delimiters.
_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)++|.'
_SPACE_OR_COLON = " \t\r\n:"


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object by parsing it in an array, followed by a
    sentinel holding its hash. The parser reaches the sentinel only if nothing trails the object.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = from_json(
        concat(lit('{"items":['), text, lit(',{"_seal":"'), sentinel, lit('"}]}')),
        "items array<struct<_seal: string>>, _error string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        first, second = (get(result["items"], index) for index in (0, 1))
        return (
            result["_error"].isNull()
            & first.isNotNull()
            & (second["_seal"] == sentinel)
        )

    return bind(parsed, is_valid)


def _split_members(tokens: Column) -> Column:
    """Split a tokenized JSON object into top-level member strings by tracking nesting depth."""

    def scan_token(acc: Column, token: Column) -> Column:
        delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        depth = acc["depth"]
        pos = acc["at"] + 1
        splits = acc["cuts"]
        is_boundary = when(depth == 0, token == "{").when(
            depth == 1, token.isin(",", "}")
        )
        splits = when(is_boundary, concat(splits, array(pos))).otherwise(splits)
        return struct(
            (depth + delta).alias("depth"), pos.alias("at"), splits.alias("cuts")
        )

    def extract_members(acc: Column) -> Column:
        def slice_member(start: Column, index: Column) -> Column:
            return concat_ws(
                "", F.slice(tokens, start + 1, acc["cuts"][index + 1] - start - 1)
            )

        return transform(F.slice(acc["cuts"], 1, size(acc["cuts"]) - 1), slice_member)

    init = expr(
        "named_struct('depth', 0, 'at', 0, 'cuts', cast(array() as array<int>))"
    )
    is_flat = size(array_remove(array_remove(tokens, "{"), "[")) == size(tokens) - 1
    parts = when(is_flat, tokens).otherwise(
        aggregate(tokens, init, scan_token, extract_members)
    )
    return F.filter(parts, lambda part: part.contains(":"))


def as_text(written: Column) -> Column:
    """Decode a raw JSON value: unquote strings, map `null` to null and leave others unchanged."""
    unescaped = from_json(concat(lit("["), written, lit("]")), "array<string>")[0]
    return (
        when(~written.startswith('"'), when(written != "null", written))
        .when(written.contains("\\"), unescaped)
        .otherwise(btrim(written, lit('"')))
    )


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into an array of members, each with a `name` and raw value (`written`).

    Members are returned in reverse order, since the last occurrence of a duplicate key takes
    precedence. Returns null unless `text` is exactly one JSON object.
    """

    def parse_member(member: Column) -> Column:
        def build_entry(name: Column) -> Column:
            value = substr(member, length(name) + 1)
            name, value = (btrim(part, lit(_SPACE_OR_COLON)) for part in (name, value))
            return struct(bind(name, as_text).alias("name"), value.alias("written"))

        return bind(regexp_extract(member, rf"\s*+{_STRING_PATTERN}", 0), build_entry)

    members = bind(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0), _split_members)
    return when(_is_single_json_object(text), reverse(transform(members, parse_member)))


def extract_raw_values(text: Column, fields: Sequence[str]) -> Column:
    """Return an array of the raw values of `fields`, or null unless `text` is one JSON object."""

    def select_values(members: Column) -> Column:
        indices = (
            array_position(members["name"], name).cast("int") - 1 for name in fields
        )
        values = array(*(get(members, index)["written"] for index in indices))
        return when(members.isNotNull(), values)

    return bind(parse_object_members(text), select_values)


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Return `fields` as a struct of strings, or null unless `text` is exactly one JSON object."""

    def to_struct(values: Column) -> Column:
        record = struct(
            *(values[index].alias(name) for index, name in enumerate(fields))
        )
        return when(values.isNotNull(), record)

    return bind(transform(extract_raw_values(text, fields), as_text), to_struct)


def infer_top_level_types(text: Column) -> Column:
    """Return each distinct `field_name` with its `value_kind`, or null for non-object input."""

    def infer_type(member: Column) -> Column:
        first_char = substring(member["written"], 1, 1)
        json_type = (
            when(first_char == "n", "null")
            .when(first_char == '"', "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(member["name"].alias("field_name"), json_type.alias("value_kind"))

    def deduplicate_by_name(members: Column) -> Column:
        return F.filter(
            members, lambda m, i: array_position(members["name"], m["name"]) == i + 1
        )

    return transform(bind(parse_object_members(text), deduplicate_by_name), infer_type)
