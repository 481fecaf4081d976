"""Decode raw frames into typed rows. Supports both batch and streaming DataFrames.

A frame is a row with its raw text in `value`; any other columns are passed through.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.feed.constraints import first_violation
from tickloom.functions.columns import quote_identifier
from tickloom.functions.parsing import parse_by_type_tag
from tickloom.operators.json_objects import string_field, with_json_object
from tickloom.operators.placement import with_column_once
from tickloom.schemas import TICK_FIELDS, TYPE_TAGS, schema_of

TICKER = "ticker"


class BadFrameError(ValueError):
    """Raised when a frame is rejected in strict mode."""


def decode_frames(
    frames: DataFrame,
    fields: Mapping[str, str] = TICK_FIELDS,
    array_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each frame once and add a typed column for `type` and for each of `fields`.

    `fields` maps top-level keys to type tags. Numbers may be quoted or unquoted. A field that is
    missing, null or of the wrong type becomes null without affecting the others; bad_field_count
    counts the type mismatches. Keys in `array_fields` become arrays of their elements' JSON text.
    is_object and has_type indicate why a frame's type may be null.
    """
    type_tags = {"type": "string", **fields}
    raw_paths = {
        name: f"_raw.{quote_identifier(name)}" for name in (*type_tags, *array_fields)
    }

    def parse_field(name: str) -> Column:
        if name in array_fields:
            return F.from_json(raw_paths[name], "array<string>")
        if type_tags[name] in TYPE_TAGS:
            return parse_by_type_tag(raw_paths[name], type_tags[name])
        return string_field(F.col("value"), name, F.col(raw_paths[name]))

    raw_schema = schema_of(dict.fromkeys(raw_paths, "string"))
    parsed = with_json_object(frames, "_raw", F.col("value"), raw_schema)
    typed_struct = F.struct(*(parse_field(name).alias(name) for name in raw_paths))
    mismatch_flags = (
        f"int({raw_paths[name]} IS NOT NULL AND _typed.{quote_identifier(name)} IS NULL)"
        for name in type_tags
    )
    return with_column_once(parsed, "_typed", typed_struct).selectExpr(
        *map(quote_identifier, frames.columns),
        "_typed.*",
        "_raw IS NOT NULL AS is_object",
        "_raw.type IS NOT NULL AS has_type",
        f"{' + '.join(mismatch_flags)} AS bad_field_count",
    )


def decode_frames_of_type(
    frames: DataFrame,
    types: Sequence[str],
    fields: Mapping[str, str],
    array_fields: Sequence[str] = (),
) -> DataFrame:
    """Decode the JSON object frames whose top-level type exactly matches one of `types`.

    Frames containing neither a requested type name nor an escape cannot match and are not parsed.
    """
    candidates = frames.filter(
        reduce(or_, (F.col("value").contains(t) for t in (*types, "\\")))
    )
    return decode_frames(candidates, fields, array_fields).filter(
        F.col("type").isin(*types)
    )


def filter_ticker_frames(frames: DataFrame) -> DataFrame:
    """Return the ticker frames unchanged, without validating their other fields."""
    return decode_frames_of_type(frames, [TICKER], {}).select(*frames.columns)


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add the tick columns and a nullable rejection reason to every frame.

    The reason is the first failed check: malformed, missing_type, then for ticker frames
    bad_value, missing_key and too_long. Well-formed frames of other types are not rejected.
    """
    reason = (
        F.when(~F.col("is_object"), "malformed")
        .when(~F.col("has_type"), "missing_type")
        .when(~F.col("type").eqNullSafe(TICKER), None)
        .when(F.col("bad_field_count") > 0, "bad_value")
        .otherwise(first_violation()["reason"])
    )
    validated = with_column_once(decode_frames(frames), "reason", reason)
    return validated.drop("is_object", "has_type", "bad_field_count")


def validate_and_prune_frames(frames: DataFrame) -> DataFrame:
    """Run `validate_frames`, keeping raw text only for rejected frames to reduce storage."""
    return validate_frames(frames).withColumn(
        "value", F.when(F.isnotnull("reason"), F.col("value"))
    )


def is_valid_tick() -> Column:
    """Return a predicate matching validated frames that contain a valid tick."""
    return F.col("type").eqNullSafe(TICKER) & F.isnull("reason")


def select_valid_ticks(validated: DataFrame) -> DataFrame:
    """Return the valid ticks from validated frames, including duplicates, without raw text."""
    return validated.filter(is_valid_tick()).drop("value", "reason")


def select_rejected_frames(validated: DataFrame) -> DataFrame:
    """Return the rejected frames with their original columns and rejection reason."""
    return validated.filter("reason IS NOT NULL").drop(*TICK_FIELDS)


def require_no_rejects(rejects: DataFrame) -> None:
    """Enforce strict mode by raising BadFrameError if any frame was rejected."""
    first_reject = rejects.select("reason", "value").first()
    if first_reject is not None:
        raise BadFrameError(f"{first_reject['reason']}: {first_reject['value']!r}")
