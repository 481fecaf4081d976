"""Per-product tick anomaly scoring using the Mahalanobis distance over four features."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_time_and_positive_price,
    spread_bps,
    traded_size,
)
from tickloom.functions.times import micros_between, to_micros
from tickloom.operators import running
from tickloom.operators.lookup import join_lookup
from tickloom.operators.slices import Slices
from tickloom.schemas import TICK_KEY

FEATURES = ("log_return", "spread_bps", "log_size", "log_pause")

_FEATURE_PAIRS = tuple(combinations_with_replacement(FEATURES, 2))
# Floor the eigenvalues so that nearly collinear features don't amplify tiny deviations.
_MIN_EIGENVALUE = 0.05


def tick_features(ticks: DataFrame) -> DataFrame:
    """Compute each trade's return, spread, size and inter-arrival time features; null if unknown."""
    trades_df = ticks.filter(has_time_and_positive_price()).select(
        *TICK_KEY,
        "time",
        "price",
        spread_bps().alias("spread_bps"),
        F.ln(traded_size()).alias("log_size"),
    )
    interarrival_s = micros_between("before.time", "time") / to_micros(1)
    return (
        Slices.fit(trades_df, ["product_id"], TRADE_ORDER, ticks.count())
        .scan(trades_df, before=running.previous(TRADE_ORDER, "price"))
        .withColumn("log_return", F.expr("ln(price / before.price)"))
        .withColumn("log_pause", F.log1p(interarrival_s))
        .select(*TICK_KEY, "time", *FEATURES)
    )


def fit_profiles(features_df: DataFrame) -> DataFrame:
    """Compute per-product feature means, standard deviations and inverse correlation matrices."""
    correlations = (
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        for a, b in _FEATURE_PAIRS
    )
    return (
        features_df.groupBy("product_id")
        .agg(
            F.array(*map(F.avg, FEATURES)).alias("means"),
            F.array(*map(F.stddev_pop, FEATURES)).alias("deviations"),
            F.array(*correlations).alias("weights"),
        )
        .withColumn(
            "weights", F.arrow_udf(_invert_correlations, "array<double>")("weights")
        )
    )


def score_ticks(features_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Score each tick by its Mahalanobis distance from its product's profile.

    `main_feature` has the largest absolute z-score. Null or constant features get a z-score of 0.
    """
    z_scores = {
        name: F.expr(
            f"coalesce(try_divide({name} - means[{index}], deviations[{index}]), 0D)"
        )
        for index, name in enumerate(FEATURES)
    }
    squared_distance = " + ".join(
        f"{1 if a == b else 2} * weights[{index}] * {a} * {b}"
        for index, (a, b) in enumerate(_FEATURE_PAIRS)
    )
    top_feature = F.greatest(
        *(F.struct(F.abs(name), F.lit(name).alias("name")) for name in FEATURES)
    )
    return (
        join_lookup(features_df, profiles_df, ["product_id"])
        .withColumns(z_scores)
        .select(
            *TICK_KEY,
            "time",
            F.expr(f"sqrt(greatest({squared_distance}, 0D)) AS score"),
            top_feature["name"].alias("main_feature"),
        )
    )


def _invert_correlations(triangles: pa.Array) -> pa.Array:
    """Invert correlation matrices, each passed and returned as a flattened upper triangle."""
    num_features = len(FEATURES)
    rows, columns = np.triu_indices(num_features)
    matrices = np.zeros((len(triangles), num_features, num_features))
    matrices[:, rows, columns] = (
        triangles.flatten().fill_null(0).to_numpy().reshape(-1, len(rows))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrices, UPLO="U")
    inverses = (
        eigenvectors / np.maximum(eigenvalues, _MIN_EIGENVALUE)[:, None, :]
    ) @ eigenvectors.mT
    return pa.array(list(inverses[:, rows, columns]), pa.list_(pa.float64()))
