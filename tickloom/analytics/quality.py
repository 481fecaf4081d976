"""Data quality checks for missing, out-of-order and implausible ticks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_time_and_price,
    has_time,
    has_time_and_positive_price,
    traded_size,
)
from tickloom.functions.times import (
    DAY,
    MINUTE,
    micros_between,
    period_number,
    to_micros,
)
from tickloom.operators import running
from tickloom.operators.placement import with_column_once
from tickloom.operators.slices import Slices, repartition_by_keys
from tickloom.operators.trailing import trailing_aggregates
from tickloom.schemas import TICK_KEY
from tickloom.sources.scratch import materialize

# Trade id blocks are much smaller than a partition, but large enough to keep the summary small.
_BLOCK_BITS = 14


def missing_trade_ids(ticks: DataFrame) -> DataFrame:
    """Find gaps in each product's trade ids, with the timestamps before and after each gap.

    A block of consecutive ids has a bounded row count, so a plain window finds the gaps within
    it. Finding gaps between blocks only requires sorting each block's first and last ids.
    """
    block_key = ["product_id", "block"]
    ids = ticks.select(
        *TICK_KEY, "time", F.shiftright("trade_id", _BLOCK_BITS).alias("block")
    )
    block_bounds = materialize(
        ids.groupBy(*block_key).agg(
            F.min("trade_id").alias("trade_id"),
            F.min_by("time", "trade_id").alias("time"),
            F.max("trade_id").alias("last_id"),
            F.max_by("time", "trade_id").alias("last_time"),
            F.count("*").alias("size"),
        ),
        "id-blocks",
    )
    block_count, tick_count = block_bounds.agg(F.count("*"), F.sum("size")).first()
    across_blocks = (
        Slices.fit(block_bounds, ["product_id"], ["block"], block_count)
        .scan(block_bounds, below=running.previous(["last_id"], "last_time"))
        .select(*ids.columns, "below.*")
    )
    block_window = Window.partitionBy(*block_key).orderBy("trade_id")
    within_blocks = repartition_by_keys(ids, block_key, tick_count or 0).withColumns(
        {
            "last_id": F.lag("trade_id").over(block_window),
            "last_time": F.lag("time").over(block_window),
        }
    )
    return (
        within_blocks.unionByName(across_blocks)
        .filter("last_id + 1 < trade_id")
        .selectExpr(
            "product_id",
            "last_id + 1 AS gap_start",
            "trade_id - 1 AS gap_end",
            "try_subtract(trade_id - 1, last_id) AS missing_count",
            "last_time AS time_before",
            "time AS time_after",
        )
    )


def detect_outages(ticks: DataFrame, min_gap_s: float = 10 * MINUTE) -> DataFrame:
    """Find gaps longer than `min_gap_s` in which no product had a tick.

    Such a gap cannot fit inside a period of that length, so only each period's first and last
    timestamps need to be sorted.
    """
    periods = materialize(
        ticks.filter(has_time())
        .groupBy(period_number("time", min_gap_s).alias("period"))
        .agg(F.min("time").alias("resumed_at"), F.max("time").alias("last_seen")),
        "busy-periods",
    )
    return (
        Slices.fit(periods, [], ["period"])
        .scan(periods, before=running.previous(["period"], "last_seen"))
        .select("before.last_seen", "resumed_at")
        .withColumn("silence_us", micros_between("last_seen", "resumed_at"))
        .filter(F.col("silence_us") > to_micros(min_gap_s))
    )


def find_out_of_order_ticks(ticks: DataFrame) -> DataFrame:
    """Find ticks timestamped earlier than a tick of the same product with a lower trade_id."""
    timestamped_ticks = ticks.filter(has_time()).select(*TICK_KEY, "time")
    return (
        Slices.fit(timestamped_ticks, ["product_id"], ["trade_id"], ticks.count())
        .scan(timestamped_ticks, latest_before=running.highest("time"))
        .filter("time < latest_before")
        .withColumn("behind_us", micros_between("time", "latest_before"))
    )


def find_price_outliers(
    ticks: DataFrame, tolerance: float = 0.02, neighbours: int = 5
) -> DataFrame:
    """Find prices that are non-positive or deviate from the local median beyond `tolerance`."""
    priced_ticks = ticks.filter(has_time_and_price()).select(*TICK_KEY, "time", "price")

    def collect_neighbour_prices(window: WindowSpec) -> dict[str, Column]:
        offsets = range(-neighbours, neighbours + 1)
        return {
            "around": F.array(
                *(F.lead("price", offset).over(window) for offset in offsets)
            )
        }

    slices = Slices.fit(priced_ticks, ["product_id"], TRADE_ORDER, ticks.count())
    with_neighbours = slices.nearby(priced_ticks, neighbours, collect_neighbour_prices)
    price = F.col("price")
    low = F.array_min("around")
    high = F.array_max("around")
    # Skip the median when the local price range is too narrow to contain an outlier.
    candidates = with_neighbours.filter((low <= 0) | (high - low > tolerance * low))
    with_sorted_prices = with_column_once(
        candidates, "ranked", F.sort_array(F.array_compact("around"))
    )
    median = F.expr(
        "(ranked[(size(ranked) - 1) div 2] + ranked[size(ranked) div 2]) / 2"
    )
    reason = F.when(price <= 0, "not_positive").when(
        F.abs(price - median) > tolerance * F.abs(median), "spike"
    )
    flagged = with_sorted_prices.select(
        *priced_ticks.columns, median.alias("local_median"), reason.alias("reason")
    )
    return flagged.filter("reason IS NOT NULL")


def recompute_24h_stats(ticks: DataFrame) -> DataFrame:
    """Recompute trailing 24-hour stats per tick and flag ranges outside the reported low/high."""
    trades = ticks.filter(has_time_and_positive_price()).select(
        *TICK_KEY, "time", "price", "last_size", "low_24h", "high_24h"
    )
    return trailing_aggregates(
        trades,
        ["product_id"],
        DAY,
        window_count=(running.total, F.lit(1)),
        window_low=(running.minimum, F.col("price")),
        window_high=(running.highest, F.col("price")),
        window_volume=(running.total, traded_size()),
    ).selectExpr(
        *TICK_KEY,
        "window_count",
        "window_low",
        "window_high",
        "coalesce(window_volume, 0D) AS window_volume",
        "(window_low < low_24h OR window_high > high_24h) IS TRUE AS outside_reported",
    )
