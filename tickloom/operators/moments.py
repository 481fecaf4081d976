"""Correlation matrices from mergeable moments.

Observations are never self-joined. Each task reduces a block of them to a matrix of centred
moments, and Spark merges the matrices, so shuffle size depends on the number of blocks and the
size of the result but not on the number of observations. Centring keeps the sums numerically
stable for large prices with low variance, and makes them exactly zero for a constant series.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.columns import pearson
from tickloom.schemas import schema_of

# One row per cell of the lower triangle, including the diagonal. The last three columns are sums
# over centred values.
MOMENTS_SCHEMA = schema_of(
    {
        "product_a": "string",
        "product_b": "string",
        "sample_count": "long",
        "mean_a": "double",
        "mean_b": "double",
        "squares_a": "double",
        "squares_b": "double",
        "cross_products": "double",
    }
)


def centre(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row means and centred values. A constant row centres to exactly zero."""
    offsets = values - values[:, :1]
    mean_offset = offsets.mean(axis=1)
    return values[:, 0] + mean_offset, offsets - mean_offset[:, None]


def dense_moments(products: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    """Compute moments from the Gram matrix, given one row per product and no missing values."""
    means, centred = centre(values)
    gram = centred @ centred.T
    a, b = np.tril_indices(len(products))
    counts = np.full(len(a), values.shape[1])
    moments = [counts, means[a], means[b], gram[a, a], gram[b, b], gram[a, b]]
    return pa.record_batch(
        [products.take(a), products.take(b), *moments], MOMENTS_SCHEMA.names
    )


def pairwise_moments(
    df: DataFrame, by: Sequence[str], on: str, value_col: str
) -> DataFrame:
    """Compute moments for each product pair over the `on` values present for both products.

    `df` must have at most one row per product_id and `on` in each `by` group. Each group runs in
    one task, so it should cover a bounded range of a regular grid, such as one day of minutes.
    """

    def compute_group_moments(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        products = pc.unique(table["product_id"]).sort()
        grid, grid_idx = np.unique(table[on].to_numpy(), return_inverse=True)
        values = np.full((len(products), len(grid)), np.nan)
        values[pc.index_in(table["product_id"], products).to_numpy(), grid_idx] = table[
            value_col
        ].to_numpy()
        moments = pa.Table.from_batches(
            _pairwise_moments_row(products, values, a) for a in range(len(values))
        )
        for name, key_value in zip(by, key):
            moments = moments.append_column(
                name, pa.repeat(key_value, moments.num_rows)
            )
        return moments

    schema = StructType([*MOMENTS_SCHEMA, *(df.schema[name] for name in by)])
    projected_df = df.select(*by, "product_id", on, value_col)
    return projected_df.groupBy(*by).applyInArrow(compute_group_moments, schema)


def correlations_from_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge moments into sample_count and corr for each `by`, product_a and product_b.

    corr is null if either series is constant, including when there is only one observation.
    """
    pair_keys = [*by, "product_a", "product_b"]
    pair_window = Window.partitionBy(*pair_keys)
    weight = F.col("sample_count")
    shifts = {}
    for side in "ab":
        mean = F.col(f"mean_{side}")
        pooled_mean = F.sum(weight * mean).over(pair_window) / F.sum(weight).over(
            pair_window
        )
        means_differ = F.min(mean).over(pair_window) < F.max(mean).over(pair_window)
        shifts[f"shift_{side}"] = F.when(means_differ, mean - pooled_mean).otherwise(
            0.0
        )
    corr = pearson(
        F.expr("sum(cross_products + sample_count * shift_a * shift_b)"),
        F.expr("sum(squares_a + sample_count * shift_a * shift_a)"),
        F.expr("sum(squares_b + sample_count * shift_b * shift_b)"),
    )
    return (
        moments.withColumns(shifts)
        .groupBy(*pair_keys)
        .agg(F.sum(weight).alias("sample_count"), corr.alias("corr"))
    )


def _pairwise_moments_row(
    products: pa.Array, values: np.ndarray, a: int
) -> pa.RecordBatch:
    """Compute row `a` of the lower triangle, treating NaN values as missing."""
    candidates = values[: a + 1, ~np.isnan(values[a])]
    (b,) = np.nonzero(~np.isnan(candidates).all(axis=1))
    overlap = ~np.isnan(candidates[b])
    mean_a, centred_a = _centre_masked(
        np.broadcast_to(candidates[a], overlap.shape), overlap
    )
    mean_b, centred_b = _centre_masked(candidates[b], overlap)
    sums = [
        (centred_a**2).sum(1),
        (centred_b**2).sum(1),
        (centred_a * centred_b).sum(1),
    ]
    pair_ids = [products.take(np.full(len(b), a)), products.take(b)]
    return pa.record_batch(
        [*pair_ids, overlap.sum(1), mean_a, mean_b, *sums], MOMENTS_SCHEMA.names
    )


def _centre_masked(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Centre each row over the cells where `mask` is true, setting the other deviations to 0."""
    first = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    offsets = np.where(mask, values - first, 0.0)
    mean_offset = offsets.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    return (first + mean_offset)[:, 0], np.where(mask, offsets - mean_offset, 0.0)
