"""Liquidity metrics: spreads, order flow, trade sizes and price impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import sum_or_zero
from tickloom.functions.ticks import (
    has_valid_quotes,
    has_time,
    has_time_and_positive_price,
    midpoint,
    normalised_side,
    spread_bps,
    traded_size,
)
from tickloom.functions.times import HOUR, floor_time, plus_seconds
from tickloom.operators import spans
from tickloom.operators.asof import asof_join


def hourly_liquidity(ticks: DataFrame) -> DataFrame:
    """Aggregate quoted spreads, crossed quotes and volume by taker side per product and hour."""

    def side_volume(side: str | None) -> Column:
        return sum_or_zero(F.when(F.col("side").eqNullSafe(side), traded_size()))

    return (
        ticks.filter(has_time())
        .withColumn("side", normalised_side())
        .groupBy("product_id", floor_time("time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(has_valid_quotes()).alias("quote_count"),
            F.expr("count_if(best_ask > 0 AND best_bid > best_ask) AS crossed_count"),
            F.avg(spread_bps()).alias("mean_spread_bps"),
            side_volume("buy").alias("buy_volume"),
            side_volume("sell").alias("sell_volume"),
            side_volume(None).alias("unknown_volume"),
        )
    )


def markouts(ticks: DataFrame, horizons_s: Sequence[int] = (1, 10, 60)) -> DataFrame:
    """Compute the mean ratio of post-trade midpoint to trade price by product, side and horizon."""
    shifted_trades = (
        ticks.filter(has_time_and_positive_price())
        .select(
            "product_id", "trade_id", "time", "price", normalised_side().alias("side")
        )
        .filter("side IS NOT NULL")
        .withColumn("horizon_s", F.explode(F.lit(list(horizons_s))))
        .withColumn("time", plus_seconds("time", F.col("horizon_s")))
    )
    with_midpoint = asof_join(
        shifted_trades,
        ticks.filter(has_valid_quotes()),
        {"midpoint": F.max_by(midpoint(), "trade_id")},
        by=["product_id"],
        direction="backward",
        row_bound=(len(horizons_s) + 1) * ticks.count(),
    )
    return (
        with_midpoint.filter("midpoint IS NOT NULL")
        .groupBy("product_id", "side", "horizon_s")
        .agg(
            F.count("*").alias("trade_count"),
            F.expr("avg(midpoint / price) AS mean_ratio"),
        )
    )


def preaggregate_bursts(ticks: DataFrame, pause_s: float) -> DataFrame:
    """Pre-aggregate tick_count and volume over short spans that can be merged into bursts."""
    aggregates = [
        F.count("*").alias("tick_count"),
        sum_or_zero(traded_size()).alias("volume"),
    ]
    return spans.event_spans(
        ticks.filter(has_time()), ["product_id"], pause_s, aggregates
    )


def detect_bursts(ticks: DataFrame, pause_s: float = 2) -> DataFrame:
    """Sessionise each product's trades into bursts, splitting on gaps longer than `pause_s`."""
    daily_bursts = spans.merge_within_dates(
        preaggregate_bursts(ticks, pause_s), ["product_id"], pause_s
    )
    return spans.merge_across_dates(daily_bursts, ["product_id"], pause_s)
