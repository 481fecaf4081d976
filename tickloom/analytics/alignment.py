"""Align products that trade at different times to a common time axis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.prices import filter_by_product
from tickloom.functions.columns import stable_mean
from tickloom.functions.ticks import has_time_and_price
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import broadcast_if_bounded
from tickloom.operators.panel import Block, Panel, prune_ticks_for_times, time_slices
from tickloom.operators.slices import Slices
from tickloom.schemas import LEAD_PRODUCT, TICK_KEY

_SAMPLED_TIMES_PER_SLICE = 500


def mean_prices_by_time(ticks: DataFrame) -> DataFrame:
    """Return the mean price per product and exact timestamp."""
    valid_ticks = ticks.filter(has_time_and_price())
    return valid_ticks.groupBy("product_id", "time").agg(
        stable_mean("price").alias("price")
    )


def match_lead_prices(
    ticks: DataFrame, lead: str = LEAD_PRODUCT, tolerance_s: float | None = None
) -> DataFrame:
    """As-of join each non-lead tick to the lead product's price nearest in time."""
    other_ticks = ticks.filter(F.col("product_id") != lead).select(
        *TICK_KEY, "time", "price"
    )
    lead_ticks = filter_by_product(ticks, lead).filter(has_time_and_price())
    aggs = {"matched_price": F.avg("price")}
    return asof_join(
        other_ticks, lead_ticks, aggs, tolerance_s=tolerance_s, row_bound=ticks.count()
    )


def align(ticks: DataFrame, anchor: str | None = None) -> Panel:
    """Align all products to the timestamps of `anchor` (default: the smallest product_id).

    Each product uses its price nearest in time, which may be a future one; see `match_distances`.
    """
    valid_ticks = ticks.filter(has_time_and_price())
    row_count, min_product_id = _get_count_and_min_product(valid_ticks)
    is_anchor = F.col("product_id").eqNullSafe(
        min_product_id if anchor is None else anchor
    )
    points = mean_prices_by_time(valid_ticks).withColumn("is_anchor", is_anchor)
    return Panel(points, time_slices(valid_ticks, row_count))


def align_sample(
    ticks: DataFrame, sample_size: int, seed: int = 0, anchor: str | None = None
) -> Panel:
    """Like `align`, but use a uniform sample of anchor timestamps, deterministic for a given seed.

    Ticks that can't be nearest to a sampled timestamp are pruned map-side, so only a small part
    of a large table is shuffled.
    """
    valid_ticks = ticks.filter(has_time_and_price()).select(
        "product_id", "time", "price"
    )
    if anchor is None:
        anchor = _get_count_and_min_product(valid_ticks)[1]
    anchor_times = filter_by_product(valid_ticks, anchor).select("time").distinct()
    sample_df = anchor_times.orderBy(F.xxhash64("time", F.lit(seed)), "time").limit(
        sample_size
    )
    sample_table = sample_df.toArrow().sort_by("time")

    create_df = ticks.sparkSession.createDataFrame
    anchor_flags = create_df(sample_table, sample_df.schema).withColumn(
        "is_anchor", F.lit(True)
    )
    points = mean_prices_by_time(
        prune_ticks_for_times(valid_ticks, sample_table["time"].to_numpy())
    )
    flagged = points.join(
        broadcast_if_bounded(anchor_flags, sample_size), "time", "left"
    )
    boundaries = sample_table.take(
        np.arange(0, len(sample_table), _SAMPLED_TIMES_PER_SLICE)[1:]
    )
    return Panel(
        flagged.fillna({"is_anchor": False}),
        Slices.at(create_df(boundaries, sample_df.schema)),
    )


def match_distances(panel: Panel) -> DataFrame:
    """Summarize the distance and direction of each product's matches from the anchor times."""
    schema = "product_id string, past bigint, exact bigint, future bigint, total double, farthest bigint"
    return (
        panel.reduce(_match_distance_stats, schema)
        .groupBy("product_id")
        .agg(
            F.sum("past").alias("past_count"),
            F.sum("exact").alias("exact_count"),
            F.sum("future").alias("future_count"),
            F.expr("sum(total) / sum(past + exact + future) AS mean_distance_us"),
            F.max("farthest").alias("max_distance_us"),
        )
    )


def _match_distance_stats(block: Block) -> Iterator[pa.RecordBatch]:
    offsets = (block.matched_times - block.times).astype(np.int64)
    yield pa.record_batch(
        {
            "product_id": block.products,
            "past": (offsets < 0).sum(axis=1),
            "exact": (offsets == 0).sum(axis=1),
            "future": (offsets > 0).sum(axis=1),
            "total": np.abs(offsets).sum(axis=1, dtype=np.float64),
            "farthest": np.abs(offsets).max(axis=1),
        }
    )


def _get_count_and_min_product(ticks: DataFrame) -> tuple[int, str | None]:
    """Return the tick count and the smallest product_id in a single scan."""
    return tuple(ticks.agg(F.count("*"), F.min("product_id")).first())
