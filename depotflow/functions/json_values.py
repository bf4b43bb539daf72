"""Strict, field-level parsing of JSON objects and arrays.

Every field is read as a string, which cannot fail, so a type mismatch or overflow in one field
never affects the others. To distinguish `"5"` from `5`, a prefix is added to every string literal
before parsing. A parsed field is therefore null if it is missing or JSON null, the prefixed content
if it is a string, and its JSON text otherwise.

`from_json` ignores trailing content after the first value, and reports recoverable errors only for
objects. The input is therefore wrapped in an envelope, `{KEY: [TEXT, {KEY: HASH}]}`, whose inner
object is a sentinel. The sentinel parses as the second element without errors only if the input is
exactly one JSON value. The input cannot forge a sentinel, as it would have to contain its own hash.

Two limits of Spark's parser are not configurable. Input is treated as invalid JSON if a field name
exceeds 50,000 characters, or if a requested field is nested more than 1,000 levels deep.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from depotflow.functions.text import parse_integer

_ENVELOPE_KEY = "seal"
_FIELD_PREFIX = "_"

# Match a string literal; group 1 is the opening quote. Possessive quantifiers keep matching linear.
_STRING_PATTERN = r'(")((?:[^"\\]++|\\.)*+"?)'
_ANY_QUOTE_STRING_PATTERN = r"""(["'])((?:(?!\1)[^\\]|\\.)*+\1?)"""

_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)


def parse_object(
    text: Column, fields: Sequence[str], single_quotes: bool = False
) -> Column:
    """Parse `fields` into a struct. Return null unless `text` is exactly one valid JSON object."""
    parsed = _parse_with_envelope(
        text, _build_struct_ddl(fields, _FIELD_PREFIX), False, single_quotes
    )
    return parsed.cast(_build_struct_ddl(fields))


def parse_object_array(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array into structs like those returned by `parse_object`.

    Return null unless `text` is exactly one valid JSON array. JSON null elements stay null; any
    other non-object element makes the whole result null.
    """
    parsed = _parse_with_envelope(
        text, _build_struct_ddl(fields, _FIELD_PREFIX), is_array=True
    )
    return parsed.cast(f"array<{_build_struct_ddl(fields)}>")


def parse_object_entries(text: Column) -> Column:
    """Return each field's `name` and `value`, or null unless `text` is one valid JSON object.

    Duplicate field names are deduplicated, keeping the last value.
    """

    def to_indexed_entry(entry: Column, index: Column) -> Column:
        name = get_string_value(entry["key"]).alias("name")
        return struct(name, index.alias("place"), entry["value"].alias("value"))

    def deduplicate_entries(sorted_entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~entry["name"].eqNullSafe(get(sorted_entries, index + 1)["name"])

        return F.filter(sorted_entries, is_last_occurrence)

    entries = map_entries(
        _parse_with_envelope(text, "map<string, string>", is_array=False)
    )
    return transform(
        array(sort_array(transform(entries, to_indexed_entry))), deduplicate_entries
    )[0]


def is_present(value: Column) -> Column:
    """Return whether a field is neither missing nor JSON null."""
    return value.isNotNull()


def get_json_type(value: Column) -> Column:
    """Return a field's JSON type: 'null', 'string', 'boolean', 'array', 'object' or 'number'."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_FIELD_PREFIX), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def integer_value(value: Column, data_type: str = "bigint") -> Column:
    """Return an unquoted JSON integer that fits `data_type`, else null. Reject `1.0` and `1e2`."""
    return parse_integer(value, data_type)


def quoted_or_bare_integer(value: Column, data_type: str = "bigint") -> Column:
    """Parse a quoted or unquoted JSON integer. Return null if it is invalid or out of range."""
    return parse_integer(coalesce(get_string_value(value), value), data_type)


def get_string_value(value: Column) -> Column:
    """Return a JSON string's content without the prefix, or null for any other type."""
    return when(
        value.startswith(_FIELD_PREFIX), substr(value, lit(len(_FIELD_PREFIX) + 1))
    )


def serialize_object(parsed: Column, fields: Sequence[str]) -> Column:
    """Serialize the given fields of a parsed object back to JSON."""

    def serialize_field(name: str) -> Column:
        quoted = btrim(to_json(array(get_string_value(parsed[name]))), lit("[]"))
        value = when(parsed[name].startswith(_FIELD_PREFIX), quoted).otherwise(
            parsed[name]
        )
        return concat(lit(f'"{name}":'), value)

    return concat(lit("{"), concat_ws(",", *map(serialize_field, fields)), lit("}"))


def _build_struct_ddl(fields: Sequence[str], prefix: str = "") -> str:
    return f"struct<{''.join(f'{prefix}{name}: string, ' for name in fields)}{_ENVELOPE_KEY}: string>"


def _parse_with_envelope(
    text: Column, value_type: str, is_array: bool, single_quotes: bool = False
) -> Column:
    sentinel = f'{{"{_ENVELOPE_KEY}":"%s"}}'
    if is_array:
        value_type = f"array<{value_type}>"
        sentinel = f"[{sentinel}]"
    string_pattern = _ANY_QUOTE_STRING_PATTERN if single_quotes else _STRING_PATTERN
    prefixed_text = regexp_replace(text, string_pattern, f"$1{_FIELD_PREFIX}$2")
    expected_hash = sha2(text, 256)
    envelope = from_json(
        format_string(
            f'{{"{_ENVELOPE_KEY}":[%s,{sentinel}]}}', prefixed_text, expected_hash
        ),
        f"{_ENVELOPE_KEY} array<{value_type}>, error string",
        {
            **_UNLIMITED_PARSER_OPTIONS,
            "allowSingleQuotes": str(single_quotes),
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "error",
        },
    )

    def is_valid_envelope(parsed: Column) -> Column:
        parsed_sentinel = get(parsed[_ENVELOPE_KEY], 1)
        actual_hash = (get(parsed_sentinel, 0) if is_array else parsed_sentinel)[
            _ENVELOPE_KEY
        ]
        return parsed["error"].isNull() & (actual_hash == expected_hash)

    # Wrap the envelope in an array so it is parsed once, however often the predicate references it.
    return get(get(F.filter(array(envelope), is_valid_envelope), 0)[_ENVELOPE_KEY], 0)
