"""Smoothed prices, drawdowns and an equal-weighted market index."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.alignment import mean_prices_by_time
from tickloom.analytics.prices import (
    baselines,
    nearest_second,
    rebase,
    mean_prices_by_second,
)
from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_time_and_price,
    has_time_and_positive_price,
    trade_order,
)
from tickloom.functions.times import (
    micros_between,
    period_number,
    period_start,
    to_micros,
)
from tickloom.operators import running
from tickloom.operators.lookup import broadcast_if_bounded, join_lookup
from tickloom.operators.panel import Block, Panel, time_slices
from tickloom.operators.slices import SLICE_COL, Slices
from tickloom.operators.trailing import trailing_moments

# Weights within an epoch go down to 2^-256, well within the range of a double. Anything from
# before the previous epoch has an even smaller weight and cannot affect the result.
_HALF_LIVES_PER_EPOCH = 256


def bollinger_bands(
    ticks: DataFrame, window_s: int = 900, num_std: float = 2
) -> DataFrame:
    """Return per-second prices with a trailing mean and bands at `num_std` standard deviations."""
    means = mean_prices_by_second(ticks.filter(has_time_and_price())).drop("tick_count")
    mean = F.col("moving_mean")
    margin = num_std * F.sqrt("moving_variance")
    return (
        trailing_moments(means, ["product_id"], "price", window_s, on="time_s")
        .withColumns({"lower_band": mean - margin, "upper_band": mean + margin})
        .drop("moving_variance")
    )


def exponential_moving_average(ticks: DataFrame, half_life_s: float = 300) -> DataFrame:
    """Compute a time-decayed EMA per product and time, with a half-life of `half_life_s` seconds.

    Unrolled, the recurrence ema = w * previous + (1 - w) * price is a sum of the contributions
    (1 - w) * price, each decayed by its age. Decaying every contribution to the end of its
    epoch turns this into a plain running sum, which can be split into slices.
    """
    epoch_s = _HALF_LIVES_PER_EPOCH * half_life_s
    decay_rate = math.log(2) / to_micros(half_life_s)

    def decay_to_epoch_end(time_col: str) -> Column:
        return F.exp(
            -decay_rate
            * micros_between(time_col, period_start(F.col("epoch") + 1, epoch_s))
        )

    def contribution(price_col: str, time_col: str, previous_time: Column) -> Column:
        alpha = -F.expm1(-decay_rate * micros_between(previous_time, time_col))
        return F.col(price_col) * alpha * decay_to_epoch_end(time_col)

    trades = ticks.filter(has_time_and_positive_price())
    epoch = period_number("time", epoch_s)
    row_count, epoch_count = trades.agg(
        F.count("*"), F.count_distinct("product_id", epoch)
    ).first()
    slices = Slices.fit(trades, ["product_id"], ["time"], row_count)
    segment_key = [SLICE_COL, "product_id", "epoch"]
    segment_window = Window.partitionBy(*segment_key).orderBy("time")
    points = (
        slices.shuffle(slices.assign(mean_prices_by_time(trades)))
        .withColumn("epoch", epoch)
        .withColumn(
            "intake", contribution("price", "time", F.lag("time").over(segment_window))
        )
    )

    # lag() is null for a segment's first row, so compute its contribution from segment summaries.
    product_window = Window.partitionBy("product_id").orderBy("first_time")
    first_contribution = F.coalesce(
        contribution(
            "first_price", "first_time", F.lag("last_time").over(product_window)
        ),
        F.col("first_price") * decay_to_epoch_end("first_time"),
    )
    segments = _summarise_segments(points, segment_key).withColumn(
        "first_intake", first_contribution
    )
    initial_states = broadcast_if_bounded(
        _compute_initial_states(segments, segment_key), epoch_count + len(slices.cuts)
    )

    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ema = (F.col("carried") + F.coalesce("intakes", F.lit(0.0))) / decay_to_epoch_end(
        "time"
    )
    # Clamp so that floating-point error cannot push the EMA outside the observed price range.
    min_price = F.least("low", "low_before")
    max_price = F.greatest("high", "high_before")
    clamped = F.greatest(min_price, F.least(ema, max_price))
    return (
        points.withColumns(
            {
                "intakes": F.sum("intake").over(running_window),
                "low": F.min("price").over(running_window),
                "high": F.max("price").over(running_window),
            }
        )
        .join(initial_states, F.struct(*segment_key) == F.col("piece"))
        .select("product_id", "time", "price", clamped.alias("ema"))
    )


def _summarise_segments(points: DataFrame, segment_key: list[str]) -> DataFrame:
    return points.groupBy(*segment_key).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min_by("price", "time").alias("first_price"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.coalesce(F.sum("intake"), F.lit(0.0)).alias("later_intakes"),
    )


def _compute_initial_states(segments: DataFrame, segment_key: list[str]) -> DataFrame:
    """Compute each segment's summed contributions through its first row and prior price range."""
    product_window = Window.partitionBy("product_id")
    epoch_window = Window.partitionBy("product_id", "epoch")
    preceding_rows = (Window.unboundedPreceding, -1)
    preceding_window = product_window.orderBy("first_time").rowsBetween(*preceding_rows)
    same_epoch_window = epoch_window.orderBy("first_time").rowsBetween(*preceding_rows)
    previous_epoch_window = product_window.orderBy("epoch").rangeBetween(-1, -1)
    contribution_sum = F.sum(F.col("first_intake") + F.col("later_intakes"))
    zero = F.lit(0.0)
    initial_sum = (
        F.col("first_intake")
        + F.coalesce(contribution_sum.over(same_epoch_window), zero)
        + F.coalesce(contribution_sum.over(previous_epoch_window), zero)
        * 0.5**_HALF_LIVES_PER_EPOCH
    )
    return segments.select(
        F.struct(*segment_key).alias("piece"),
        initial_sum.alias("carried"),
        F.min("low").over(preceding_window).alias("low_before"),
        F.max("high").over(preceding_window).alias("high_before"),
    )


def max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each product's maximum drawdown, with its peak, trough and recovery time."""
    trades = ticks.filter(has_time_and_positive_price()).select(
        "product_id", "time", "trade_id", "price"
    )
    slices = Slices.fit(trades, ["product_id"], TRADE_ORDER, ticks.count())
    trough_candidate = F.expr(
        "struct(price / peak AS ratio, struct(time, trade_id) AS at, price, peak)"
    )
    troughs = (
        slices.scan(trades, peak=running.highest("price"))
        .groupBy("product_id")
        .agg(F.min(trough_candidate).alias("trough"))
    )
    is_recovery = F.expr("trough.ratio < 1") & (trade_order() > F.col("trough.at"))
    return (
        join_lookup(trades, troughs, ["product_id"])
        .filter("price >= trough.peak")
        .groupBy("product_id")
        .agg(
            F.min("time").alias("peak_time"),
            F.min("trough.peak").alias("peak_price"),
            F.min("trough.at.time").alias("trough_time"),
            F.min("trough.price").alias("trough_price"),
            (1 - F.min("trough.ratio")).alias("drawdown"),
            F.min(F.when(is_recovery, F.col("time"))).alias("recovered_at"),
        )
    )


def equal_weighted_index(ticks: DataFrame, quote_currency: str = "USD") -> DataFrame:
    """Compute the per-second mean rebased price of all products quoted in `quote_currency`.

    Each constituent is included from its first trade on, with its level forward-filled. Products
    without a positive baseline price cannot be rebased and are excluded.
    """
    constituent_ticks = ticks.filter(F.col("product_id").endswith(f"-{quote_currency}"))
    trades = constituent_ticks.filter(has_time_and_positive_price())
    levels = rebase(
        mean_prices_by_second(trades),
        baselines(constituent_ticks).filter("price_earliest > 0"),
    )
    points = levels.selectExpr(
        "product_id", "time_s AS time", "price_norm AS price", "true AS is_anchor"
    )
    slices = time_slices(trades.select(nearest_second().alias("time")), ticks.count())
    schema = "time_s timestamp_ntz, member_count bigint, index_level double"
    return Panel(points, slices, past_only=True).reduce(_compute_index_level, schema)


def _compute_index_level(block: Block) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch(
        {
            "time_s": block.times,
            "member_count": np.count_nonzero(~np.isnan(block.prices), axis=0),
            "index_level": np.nanmean(block.prices, axis=0),
        }
    )
