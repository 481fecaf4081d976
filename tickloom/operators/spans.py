"""Sessionization: group events into sessions with no inactivity gap longer than `pause_s`.

A span is a row with first_time, last_time and additive columns that are summed on merge. Spans
are merged within each date first and then across midnight, so a session never needs all its
events in one task, however long it is, and a late event only affects its own date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    micros_between,
    period_number,
    plus_seconds,
    to_micros,
)


def event_spans(
    events: DataFrame, keys: Sequence[str], pause_s: float, aggregates: Sequence[Column]
) -> DataFrame:
    """Pre-aggregate events into spans shorter than `pause_s`, so none crosses a session boundary."""
    bucket = period_number("time", pause_s) if to_micros(pause_s) else F.col("time")
    return (
        events.groupBy(*keys, bucket.alias("_cell"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            *aggregates,
        )
        .drop("_cell")
    )


def merge_within_dates(
    spans: DataFrame, keys: Sequence[str], pause_s: float
) -> DataFrame:
    """Merge spans that start on the same date and overlap or are at most `pause_s` apart."""
    dated_spans = spans.withColumn("_date", F.col("first_time").cast("date"))
    return _merge_spans(dated_spans, [*keys, "_date"], pause_s).drop("_date")


def merge_across_dates(
    spans: DataFrame, keys: Sequence[str], pause_s: float
) -> DataFrame:
    """Merge the output of `merge_within_dates` across dates, shuffling only spans near midnight."""
    # A span from the previous date can itself extend up to `pause_s` past midnight.
    lookback_date = plus_seconds("first_time", -2 * pause_s).cast("date")
    near_midnight = lookback_date != plus_seconds("last_time", pause_s).cast("date")
    merged = _merge_spans(spans.filter(near_midnight), keys, pause_s)
    return spans.filter(~near_midnight).unionByName(merged)


def _merge_spans(spans: DataFrame, keys: Sequence[str], pause_s: float) -> DataFrame:
    sum_cols = [
        name for name in spans.columns if name not in (*keys, "first_time", "last_time")
    ]
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(prev_max_end, "first_time") > to_micros(pause_s)
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .drop("_session")
    )
