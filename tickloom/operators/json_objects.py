"""Strict parsing of text that should be exactly one JSON object, entirely in the JVM.

Wraps `from_json` to detect two things it doesn't report: trailing text after the closing brace,
and a value's original representation before it was coerced to a string.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, MapType, StringType, StructType

from tickloom.functions.columns import let, quote_identifier
from tickloom.functions.parsing import json_string
from tickloom.operators.placement import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomised so that input text can't inject the key and close the envelope early.
_SENTINEL_KEY = f"end_{uuid.uuid4().hex[:12]}"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"({_STRING_BODY_PATTERN})"'
_NUMBER_VALUE_PATTERN = (
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# Matches the end of an unquoted number that from_json would reformat, such as 1.50, 1e3 or -0.
_REFORMATTED_NUMBER_PATTERN = r"(?:[.eE][-+]?+\d++|-0)\s*+[,\]}]"
# Matches the start of a number, array, object or boolean that from_json coerced to a string.
_NON_STRING_PATTERN = r"^(?:[-0-9\[{]|true\z|false\z)"

# Prepended to every string to distinguish strings from other values after parsing.
_STRING_MARKER = " "


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add the parsed text as a column, which is null unless the text is exactly one JSON object.

    from_json stops at the closing brace and ignores trailing content. The text is therefore
    wrapped in an envelope, and is valid only if the parser reaches the sentinel key at its end.
    """

    def unwrap(parsed: Column) -> Column:
        valid = (
            parsed[_SENTINEL_KEY]
            & parsed["corrupt"].isNull()
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(valid, F.get(parsed["items"], 0))

    envelope = StructType().add("items", ArrayType(schema))
    envelope.add(_SENTINEL_KEY, BooleanType()).add("corrupt", StringType())
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f'],"{_SENTINEL_KEY}":true}}'))
    return with_column_once(
        df, name, let(F.from_json(wrapped, envelope, _STRICT_JSON_OPTIONS), unwrap)
    )


def string_field(text: Column, key: str, parsed: Column) -> Column:
    """Return `parsed`, the value of `key` in `text`, if it was a JSON string; otherwise null.

    With a string schema, 7 and "7" are indistinguishable. Only such ambiguous cases are reparsed.
    """
    variant = F.from_json(text, f"{quote_identifier(key)} variant")[key]
    return F.when(parsed.rlike(_NON_STRING_PATTERN), json_string(variant)).otherwise(
        parsed
    )


def with_json_entries(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add an array column of a JSON object's top-level entries, or null for any other text.

    No schema is required. For duplicate keys, only the last entry is kept. Read entries with
    `entry_key`, `entry_kind` and `entry_text`. Sorting the entries orders them by key.
    """
    schema = MapType(StringType(), StringType())
    parsed = with_json_object(df, name, _preserve_number_literals(text), schema)
    keys = F.map_keys(name)
    entries = F.map_entries(name)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return parsed.withColumn(
        name,
        F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        ),
    )


def find_entry(entries: Column, key: str) -> Column:
    """Return the entry with the given key, or null if there is none."""
    return F.get(
        entries, F.array_position(entries["key"], _STRING_MARKER + key).cast("int") - 1
    )


def entry_key(entry: Column) -> Column:
    """Return the entry's unescaped key."""
    return F.substr(entry["key"], F.lit(2))


def entry_kind(entry: Column) -> Column:
    """Return the entry's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    first_char = F.substring(entry["value"], 1, 1)
    return (
        F.when(first_char == _STRING_MARKER, "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def entry_text(entry: Column) -> Column:
    """Return a string's content, null for JSON null, or compact JSON text for any other value."""
    value = entry["value"]
    nested = F.when(value.contains(r"\uD"), _unescape_surrogates(value)).otherwise(
        value
    )
    unmarked = F.regexp_replace(
        nested, f'("){_STRING_MARKER}({_STRING_BODY_PATTERN}")|"([^"]*+)"', "$1$2$3"
    )
    return (
        F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
        .when(value.startswith("[") | value.startswith("{"), unmarked)
        .otherwise(value)
    )


def _unescape_surrogates(text: Column) -> Column:
    """Decode the surrogate escapes that Spark writes for characters such as emoji in nested JSON.

    The text is escaped as a JSON string, leaving the surrogate escapes intact, and then parsed.
    """
    escaped = F.regexp_replace(text, r'["\\]', r"\\$0")
    string_body = F.regexp_replace(escaped, r"(\\{4})|\\(\\uD)", "$1$2")
    return F.get_json_object(F.concat(F.lit('["'), string_body, F.lit('"]')), "$[0]")


def _preserve_number_literals(text: Column) -> Column:
    """Prefix every string with the marker, and quote numbers if the parser would reformat any.

    Most input has neither escapes nor such numbers and takes a fast path that inserts the marker
    after every quote. This is safe because a marker after a closing quote is just whitespace.
    """
    marked = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    slow_path = F.regexp_replace(
        marked, f"{_STRING_PATTERN}|{_NUMBER_VALUE_PATTERN}", '"$1$2"'
    )
    fast_path = F.replace(text, F.lit('"'), F.lit(f'"{_STRING_MARKER}'))
    needs_slow_path = text.contains("\\") | text.rlike(_REFORMATTED_NUMBER_PATTERN)
    return F.when(needs_slow_path, slow_path).otherwise(fast_path)
