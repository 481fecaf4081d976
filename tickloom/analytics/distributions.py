"""Approximate price and trade size distributions using bounded-memory sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The frequent-items sketch has a count error of at most this factor * row count / capacity.
_FREQUENT_ITEMS_ERROR = 3.5


def quantiles(
    ticks: DataFrame,
    measures: Sequence[str] = ("price", "last_size"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute approximate percentiles per product and measure.

    Each estimate is an observed value whose relative rank is within `rank_error` of the target.
    """
    fractions = [pct / 100 for pct in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    return (
        ticks.groupBy("product_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("product_id", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "place"))
        .select("product_id", "measure", "pct", "value_count", "estimate")
    )


def frequent_trade_sizes(ticks: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the trade sizes that account for at least `min_share` of a product's trades.

    The count error is at most 10% of that share. The threshold is set 25% below `min_share`, so
    there are no false negatives, but a few sizes just under it may be included.
    """
    threshold = 0.75 * min_share
    capacity = math.ceil(10 * _FREQUENT_ITEMS_ERROR / min_share)
    top_sizes = F.expr(
        f"approx_top_k(last_size, {math.ceil(2 / threshold)}, {capacity})"
    )
    return (
        ticks.filter("last_size > 0")
        .groupBy("product_id")
        .agg(F.count("*").alias("trade_count"), top_sizes.alias("frequent"))
        .select("*", F.inline("frequent").alias("last_size", "estimated_count"))
        .filter(F.col("estimated_count") >= threshold * F.col("trade_count"))
        .select("product_id", "last_size", "trade_count", "estimated_count")
    )
