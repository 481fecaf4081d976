"""Trailing time-window aggregates whose cost is independent of the window length.

Spark rescans a sliding frame for every row. This module instead splits time into blocks of the
window length, so a row's window is a prefix of its own block plus a suffix of the previous one.
Each value emits two events, one when it enters the window and one when it expires. The result
merges a forward running aggregate over entry events with a backward one over expiry events.
No subtraction is needed, so minima are supported and sums avoid floating-point drift.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import epoch_micros, period_number, to_micros
from tickloom.operators.running import RunningAggregate
from tickloom.operators.slices import Slices

# Event roles (expiry, entry, query), in processing order for events with the same timestamp.
_EXPIRES, _ENTERS, _ASKS = range(3)
# Each event holds two partials per aggregate, and a task buffers it in two sorts at once.
_ENTRIES_PER_SLICE = 500_000


def trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    window_s: float,
    on: str = "time",
    **aggregates: tuple[Callable[..., RunningAggregate], Column],
) -> DataFrame:
    """Add per-key aggregates over each row's trailing window, (time - `window_s`, time].

    Each aggregate pairs `running.total`, `running.minimum` or `running.highest` with its input
    column. A row's window includes every row with the same timestamp, however many there are.
    """
    role = F.col("_role")
    events = _explode_by_role(df, on, window_s, [_EXPIRES, _ENTERS, _ASKS]).select(
        *keys,
        "_block",
        "_moment",
        "_role",
        F.hash(*df.columns).alias("_tie"),
        F.when(role == _ASKS, F.struct(*df.drop(*keys).columns)).alias("_row"),
        *(value.alias(f"_{name}") for name, (_, value) in aggregates.items()),
    )
    partials, merged_cols = {}, []
    for name, (agg_fn, _) in aggregates.items():
        value, prefix_col, suffix_col = (
            F.col(f"_{name}"),
            f"_recent_{name}",
            f"_older_{name}",
        )
        partials[prefix_col] = agg_fn(F.when(role == _ENTERS, value))
        partials[suffix_col] = agg_fn(F.when(role == _EXPIRES, value), reverse=True)
        merged_cols.append(
            partials[prefix_col].merge(F.col(prefix_col), F.col(suffix_col)).alias(name)
        )
    series_keys = [*keys, "_block"]
    order_cols = ["_moment", "_role", "_tie"]
    slices = Slices.fit(
        events, series_keys, order_cols, 3 * df.count(), _ENTRIES_PER_SLICE
    )
    return (
        slices.scan(events, **partials)
        .filter(role == _ASKS)
        .select(*keys, "_row.*", *merged_cols)
    )


def trailing_moments(
    resampled: DataFrame, keys: Sequence[str], value_col: str, window_s: float, on: str
) -> DataFrame:
    """Add point_count, moving_mean and moving_variance (population) over a trailing window.

    Intended for resampled series: each block is processed by a single task, and its row count is
    bounded by the number of resampling intervals in `window_s`.
    """
    block_window = Window.partitionBy("_block", *keys)
    role = F.col("_role")

    def compute_partial_stats(target_role: int, *order_cols: Column) -> Column:
        frame = block_window.orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        values = F.when(role == target_role, F.col(value_col))
        return F.struct(
            F.count(values).over(frame).alias("n"),
            F.avg(values).over(frame).alias("mean"),
            F.var_pop(values).over(frame).alias("variance"),
        )

    partials = _explode_by_role(
        resampled, on, window_s, [_EXPIRES, _ENTERS]
    ).withColumns(
        {
            "_recent": compute_partial_stats(_ENTERS, F.asc("_moment"), role.asc()),
            "_older": compute_partial_stats(_EXPIRES, F.desc("_moment"), role.desc()),
        }
    )
    prefix, suffix = F.col("_recent"), F.col("_older")
    count = prefix["n"] + suffix["n"]
    weight = suffix["n"] / count
    mean_delta = F.coalesce(suffix["mean"] - prefix["mean"], F.lit(0.0))
    within_variance = (1 - weight) * prefix["variance"] + weight * F.coalesce(
        suffix["variance"], F.lit(0.0)
    )
    return partials.filter(role == _ENTERS).select(
        *resampled.columns,
        count.alias("point_count"),
        (prefix["mean"] + weight * mean_delta).alias("moving_mean"),
        (within_variance + weight * (1 - weight) * mean_delta * mean_delta).alias(
            "moving_variance"
        ),
    )


def _explode_by_role(
    df: DataFrame, on: str, window_s: float, roles: Sequence[int]
) -> DataFrame:
    """Explode each row into one event per role, with its effective block and timestamp."""
    block_offset = (F.col("_role") == _EXPIRES).cast("long")
    return (
        df.withColumns(
            {"_block": period_number(on, window_s), "_moment": epoch_micros(on)}
        )
        .withColumn("_role", F.explode(F.lit(list(roles))))
        .withColumns(
            {
                "_block": F.col("_block") + block_offset,
                "_moment": F.col("_moment") + block_offset * to_micros(window_s),
            }
        )
    )
