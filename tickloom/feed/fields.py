"""Schemaless decoding and field profiling for frames of any type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.json_objects import (
    entry_key,
    entry_kind,
    entry_text,
    find_entry,
    with_json_entries,
)
from tickloom.operators.placement import with_column_once
from tickloom.sources.scratch import materialize


def explode_frame_fields(frames: DataFrame) -> DataFrame:
    """Explode each JSON object into one (frame_id, field, field_value) row per top-level key."""
    entry = F.col("entry")
    return (
        _parse_json_objects(frames)
        .select("frame_id", F.explode("entries").alias("entry"))
        .select(
            "frame_id",
            entry_key(entry).alias("field"),
            entry_text(entry).alias("field_value"),
        )
    )


def frame_value_lists(frames: DataFrame) -> DataFrame:
    """Return each JSON object's values as strings, sorted by key to ignore input key order."""
    return _parse_json_objects(frames).select(
        "frame_id",
        F.transform(F.sort_array("entries"), entry_text).alias("field_values"),
        F.size("entries").alias("field_count"),
    )


def profile_fields(frames: DataFrame) -> DataFrame:
    """Compute frequency and first/last seen times per frame type, field and JSON kind."""
    type_entry = F.col("type_entry")
    entry = F.col("entry")
    field_counts = (
        with_column_once(
            _parse_json_objects(frames),
            "type_entry",
            find_entry(F.col("entries"), "type"),
        )
        .filter(entry_kind(type_entry) == "string")
        .withColumn("frame_type", entry_text(type_entry))
        .select("frame_type", "received_at", F.explode("entries").alias("entry"))
        .groupBy(
            "frame_type",
            entry_key(entry).alias("field"),
            entry_kind(entry).alias("json_kind"),
        )
        .agg(
            F.count("*").alias("frame_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    field_counts = materialize(field_counts, "field-counts")
    # Every frame has one `type` key, so its count equals the number of frames of that type.
    type_counts = field_counts.filter("field = 'type'").selectExpr(
        "frame_type", "frame_count AS type_count"
    )
    return field_counts.join(type_counts, "frame_type").selectExpr(
        "frame_type",
        "field",
        "json_kind",
        "frame_count",
        "frame_count / type_count AS share",
        "first_seen",
        "last_seen",
    )


def _parse_json_objects(frames: DataFrame) -> DataFrame:
    parsed = with_json_entries(frames, "_entries", F.col("value"))
    return with_column_once(parsed, "entries", F.col("_entries")).filter(
        "entries IS NOT NULL"
    )
