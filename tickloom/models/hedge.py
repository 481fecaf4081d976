"""Hedge ratios from a linear regression of each product's aligned price on the lead product's."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.moments import centre
from tickloom.operators.panel import Block, Panel
from tickloom.schemas import LEAD_PRODUCT

_LOCAL_FIT_SCHEMA = (
    "product_id string, is_train boolean, n bigint, mean_x double, mean_y double,"
    " squares_x double, local_slope double, local_error double"
)


def fit_hedges(
    panel: Panel, cutoff: datetime, lead_product: str = LEAD_PRODUCT
) -> DataFrame:
    """Fit least squares on the anchor times before `cutoff` and report train and test RMSE.

    Each panel block is fitted separately, and the local fits are merged into a global fit. Its
    squared error in a block is the local error plus one term for the difference in slope and
    one for the difference in level. This needs only one pass, and because all three terms are
    squares, it avoids catastrophic cancellation when the fit is near-perfect.
    """

    def compute_local_fits(block: Block) -> Iterator[pa.RecordBatch]:
        lead_index = block.products.index(lead_product).as_py()
        test_start = np.searchsorted(block.times, np.datetime64(cutoff))
        for is_train, prices in zip(
            (True, False), np.split(block.prices, [test_start], axis=1)
        ):
            if lead_index >= 0 and prices.size:
                yield _fit_block(block.products, prices, lead_index, is_train)

    product_window = Window.partitionBy("product_id")
    n = F.col("n")

    def train_only(value: Column) -> Column:
        return F.when(F.col("is_train"), value)

    def train_sum(value: Column) -> Column:
        return F.sum(train_only(value)).over(product_window)

    def train_mean(name: str) -> Column:
        min_value = F.min(train_only(F.col(name))).over(product_window)
        means_differ = min_value < F.max(train_only(F.col(name))).over(product_window)
        return F.when(
            means_differ, train_sum(n * F.col(name)) / train_sum(n)
        ).otherwise(min_value)

    def rmse(in_split: Column) -> Column:
        return F.sqrt(
            F.sum(F.when(in_split, F.col("error"))) / F.sum(F.when(in_split, n))
        )

    sum_xy = train_sum(F.expr("local_slope * squares_x + n * shift_x * shift_y"))
    sum_xx = train_sum(F.expr("squares_x + n * shift_x * shift_x"))
    error_sql = """
        local_error + squares_x * pow(local_slope - slope, 2)
                    + n * pow(shift_y - slope * shift_x, 2)
    """
    return (
        panel.reduce(compute_local_fits, _LOCAL_FIT_SCHEMA)
        .filter(F.col("product_id") != lead_product)
        .withColumns(
            {"centre_x": train_mean("mean_x"), "centre_y": train_mean("mean_y")}
        )
        .selectExpr("*", "mean_x - centre_x AS shift_x", "mean_y - centre_y AS shift_y")
        .withColumn("slope", F.try_divide(sum_xy, sum_xx))
        .withColumn("error", F.expr(error_sql))
        .groupBy("product_id")
        .agg(
            F.expr("sum(IF(is_train, n, 0)) AS train_count"),
            F.expr("sum(IF(is_train, 0, n)) AS test_count"),
            F.max("slope").alias("slope"),
            F.expr("max(centre_y - slope * centre_x) AS intercept"),
            rmse(F.col("is_train")).alias("train_rmse"),
            rmse(~F.col("is_train")).alias("test_rmse"),
        )
    )


def _fit_block(
    products: pa.Array, prices: np.ndarray, lead_index: int, is_train: bool
) -> pa.RecordBatch:
    means, centred = centre(prices)
    x = centred[lead_index]
    slopes = centred @ x / (x @ x) if x.any() else np.zeros(len(products))
    return pa.record_batch(
        {
            "product_id": products,
            "is_train": np.full(len(products), is_train),
            "n": np.full(len(products), len(x)),
            "mean_x": np.full(len(products), means[lead_index]),
            "mean_y": means,
            "squares_x": np.full(len(products), x @ x),
            "local_slope": slopes,
            "local_error": ((centred - np.outer(slopes, x)) ** 2).sum(axis=1),
        }
    )
