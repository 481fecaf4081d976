"""OHLCV candles and other per-product aggregates over fixed time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.ticks import (
    TRADE_ORDER,
    closing,
    has_time_and_positive_price,
    opening,
    trade_date,
    traded_size,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    plus_seconds,
)
from tickloom.operators import running
from tickloom.operators.slices import Slices


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one-minute bars in the schema `merge_bars` and `bar_prices` expect."""
    tick = F.struct(*TRADE_ORDER, "price")
    return (
        ticks.filter(has_time_and_positive_price())
        .groupBy(floor_time("time", MINUTE).alias("bar_start"), "product_id")
        .agg(
            F.min(tick).alias("first_tick"),
            F.max(tick).alias("last_tick"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            sum_or_zero(traded_size()).alias("volume"),
            sum_or_zero(traded_size() * F.col("price")).alias("turnover"),
            F.count("*").alias("tick_count"),
        )
    )


def merge_bars(bars: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Merge bars, or partial aggregates of a bar, into one bar per group."""
    return bars.groupBy(*group_cols).agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "tick_count")),
    )


def bar_prices() -> list[Column]:
    """Return the open, high, low and close columns of a bar."""
    price_exprs = (
        "first_tick.price AS open",
        "high",
        "low",
        "last_tick.price AS close",
    )
    return [F.expr(expr) for expr in price_exprs]


def candles(
    ticks: DataFrame, widths_s: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Candles at widths of whole minutes. Ticks are read once; wider bars come from minutes."""
    if any(width % MINUTE for width in widths_s):
        raise ValueError("candle widths must be whole minutes")
    bars_by_width = minute_bars(ticks).withColumn(
        "width_s", F.explode(F.lit(list(widths_s)))
    )
    bar_start = floor_time("bar_start", F.col("width_s")).alias("bar_start")
    return merge_bars(bars_by_width, bar_start, "width_s", "product_id").select(
        "width_s",
        "product_id",
        "bar_start",
        *bar_prices(),
        "volume",
        F.try_divide("turnover", "volume").alias("vwap"),
        "tick_count",
    )


def time_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP); the last price holds until midnight."""
    trades = ticks.filter(has_time_and_positive_price()).select(
        "product_id", "time", "trade_id", "price"
    )
    slices = Slices.fit(trades, ["product_id"], TRADE_ORDER, ticks.count())
    with_next_time = slices.scan(trades, next=running.following(["time"]))
    valid_until = F.least("next.time", plus_seconds(floor_time("time", DAY), DAY))
    return (
        with_next_time.withColumn("stood_us", micros_between("time", valid_until))
        .groupBy("product_id", trade_date())
        .agg(
            F.expr("sum(price * stood_us) / sum(stood_us) AS twap"),
            F.avg("price").alias("mean_price"),
            F.sum("stood_us").alias("covered_us"),
        )
    )


def hourly_movers(ticks: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` gainers and `top_n` losers for each hour."""
    growth = F.col("growth")
    rank_window = Window.partitionBy("hour_start", "direction").orderBy(
        F.when(growth > 1, -growth).otherwise(growth), "product_id"
    )
    return (
        ticks.filter(has_time_and_positive_price())
        .groupBy(floor_time("time", HOUR).alias("hour_start"), "product_id")
        .agg((closing() / opening()).alias("growth"))
        .filter(growth != 1)
        .withColumn("direction", F.when(growth > 1, "up").otherwise("down"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select("hour_start", "direction", "mover_rank", "product_id", "growth")
    )
