"""Strict parsing of feed text into typed values. Invalid input returns null.

Spark's casts alone are too permissive for a feed: they accept ' 1', '1d' and 'NaN' as numbers
and a bare date as a timestamp. Each parser therefore validates the format first.

The `text` argument is a SQL expression, such as a column name or `parts[1]`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.times import from_epoch_micros

_INTEGER_PATTERN = r"^[-+0-9]++\z"
_NUMBER_PATTERN = r"^[-+.0-9eE]++\z"
_DATETIME_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"

# Matches numbers with no exponent that are too short to overflow even a 32-bit float.
_SHORT_NUMBER_PATTERN = r"^[-.0-9]{1,38}+\z"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_integer(text: str, sql_type: str = "long") -> Column:
    """Parse an integer within the range of `sql_type`."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS {sql_type}) END"
    )


def parse_number(text: str, sql_type: str = "double") -> Column:
    """Parse a decimal number with an optional exponent as a finite `sql_type` value."""
    cast_sql = f"try_cast({text} AS {sql_type})"
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_SHORT_NUMBER_PATTERN}' THEN {cast_sql}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END
    """)


def parse_time(text: str, exact: bool = False) -> Column:
    """Parse a valid ISO-8601 timestamp with Z or an offset as a UTC TIMESTAMP_NTZ.

    Seconds are optional. Digits beyond microseconds are truncated, or yield null with `exact`.
    """
    seconds_pattern = r":\d\d(?:\.\d{1,6})?" if exact else r":\d\d(?:\.\d+)?"
    normalised_sql = f"""
        CASE WHEN {text} RLIKE r'{_DATETIME_PREFIX_PATTERN}{seconds_pattern}{_TIMEZONE_PATTERN}' THEN {text}
             WHEN {text} RLIKE r'{_DATETIME_PREFIX_PATTERN}{_TIMEZONE_PATTERN}' THEN overlay({text}, ':00', 17, 0) END
    """
    return from_epoch_micros(
        F.expr(f"unix_micros(try_cast({normalised_sql} AS TIMESTAMP_LTZ))")
    )


def parse_by_type_tag(text: str, tag: str) -> Column:
    """Parse text according to its type tag, leaving it unchanged if the tag is unknown."""
    if tag in ("int", "long"):
        return parse_integer(text, tag)
    if tag in ("float", "double"):
        return parse_number(text, tag)
    if tag in ("datetime", "datetime(6)"):
        return parse_time(text, exact=tag == "datetime(6)")
    return F.expr(text)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other JSON kind."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_present(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)
