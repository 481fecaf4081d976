"""Market regime detection by clustering product-hours on price range and trading activity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import has_time_and_positive_price
from tickloom.functions.times import HOUR, floor_time
from tickloom.sources.scratch import materialize

_KEY = ("product_id", "hour_start")
_FEATURES = ("log_range", "activity")
_HOURS_PER_TASK = 200_000
_ATTEMPTS = 10


def build_hourly_features(ticks: DataFrame) -> DataFrame:
    """Compute log price range and activity for each product-hour with at least two trades.

    Activity is the tick count divided by the product's mean count over those hours.
    """
    mean_tick_count = F.avg("tick_count").over(Window.partitionBy("product_id"))
    return (
        ticks.filter(has_time_and_positive_price())
        .groupBy("product_id", floor_time("time", HOUR).alias("hour_start"))
        .agg(
            F.expr("ln(max(price) / min(price)) AS log_range"),
            F.count("*").alias("tick_count"),
        )
        .filter("tick_count >= 2")
        .select(
            *_KEY,
            "log_range",
            (F.col("tick_count") / mean_tick_count).alias("activity"),
        )
    )


def find_regimes(ticks: DataFrame, num_regimes: int = 3, seed: int = 0) -> DataFrame:
    """Assign each product-hour a k-means regime, numbered from 0 by ascending mean log_range."""
    hourly_df = materialize(build_hourly_features(ticks), "product-hours")
    stats = hourly_df.agg(
        F.count("*").alias("hours"),
        F.count_distinct(*_FEATURES).alias("points"),
        *(F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in _FEATURES),
    ).first()
    num_regimes = min(num_regimes, stats.points)
    if num_regimes < 2:
        return hourly_df.withColumn("regime", F.lit(0))

    scaled = F.array(*(_standardise(name, *stats[name]) for name in _FEATURES))
    features = hourly_df.withColumn("features", array_to_vector(scaled))
    # K-means initialisation depends on partitioning and row order, so fix both to make the
    # result deterministic for a given seed.
    num_partitions = math.ceil(stats.hours / _HOURS_PER_TASK)
    train_df = features.repartition(num_partitions, *_KEY).sortWithinPartitions(*_KEY)
    for attempt in range(_ATTEMPTS):
        model = KMeans(k=num_regimes, seed=seed + attempt, maxIter=300, tol=1e-6).fit(
            train_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_regimes:
            break
    centres = model.clusterCenters()
    ranked = sorted(range(len(centres)), key=lambda cluster: tuple(centres[cluster]))
    regime = F.get(
        F.lit([ranked.index(cluster) for cluster in range(len(centres))]), "prediction"
    )
    return model.transform(features).select(*hourly_df.columns, regime.alias("regime"))


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
