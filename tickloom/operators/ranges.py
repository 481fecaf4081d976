"""Build a small set of range predicates covering a batch's ids or times, for data skipping."""

from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    HOUR,
    epoch_micros,
    period_number,
    time_sql,
    to_micros,
)

# Both bounds are inclusive.
Range = tuple[int, int]

# Beyond this many ranges, evaluating the filter costs more than page skipping saves.
MAX_RANGES = 32


def coalesce_ranges(ranges: Iterable[Range], limit: int = MAX_RANGES) -> list[Range]:
    """Merge `ranges` into at most `limit` covering ranges, splitting at the widest gaps.

    Gaps that are negligible relative to the total width of the ranges are not worth a split.
    """
    sorted_ranges = sorted(ranges)
    if not sorted_ranges:
        return []
    lows, highs = zip(*sorted_ranges)
    running_max = list(accumulate(highs, max))
    gap_threshold = max(1, (sum(highs) - sum(lows)) // MAX_RANGES)
    gaps = sorted(
        ((lows[i] - running_max[i - 1], i) for i in range(1, len(lows))), reverse=True
    )
    starts = [0, *sorted(i for width, i in gaps[: limit - 1] if width > gap_threshold)]
    return [
        (lows[i], running_max[end - 1])
        for i, end in zip(starts, [*starts[1:], len(lows)])
    ]


def range_filter(
    column: str, ranges: Iterable[Range], to_literal: Callable[[int], str] = str
) -> Column:
    """Build a predicate for Parquet page skipping. It may also match values between the ranges."""
    predicates = (
        f"({column} >= {to_literal(low)} AND {column} <= {to_literal(high)})"
        for low, high in coalesce_ranges(ranges)
    )
    return F.expr(" OR ".join(predicates) or "false")


def time_ranges(df: DataFrame, margin_s: float = 0) -> list[Range]:
    """Return the min/max time range of each hour in epoch microseconds, padded by `margin_s`."""
    margin_us = to_micros(margin_s)
    hourly_bounds = (
        df.filter("time IS NOT NULL")
        .groupBy(period_number("time", HOUR))
        .agg(F.min(epoch_micros("time")), F.max(epoch_micros("time")))
    )
    return [
        (start - margin_us, end + margin_us)
        for _, start, end in hourly_bounds.collect()
    ]


def time_range_filter(column: str, ranges: Iterable[Range]) -> Column:
    """Build a `range_filter` on a timestamp column from ranges in epoch microseconds."""
    return range_filter(column, ranges, time_sql)
