"""Correlation matrices of aligned prices, with clustering and principal component analysis."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickloom.operators.graph import connected_components
from tickloom.operators.moments import (
    MOMENTS_SCHEMA,
    dense_moments,
    correlations_from_moments,
)
from tickloom.operators.panel import Block, Panel
from tickloom.sources.scratch import materialize

# Loadings this close in magnitude count as tied when an eigenvector's sign is chosen.
_LOADING_TIE_TOLERANCE = 1e-12


def _moments(block: Block) -> Iterator[pa.RecordBatch]:
    yield dense_moments(block.products, block.prices)


def _moments_by_date(block: Block) -> Iterator[pa.RecordBatch]:
    dates, start_indices = np.unique(
        block.times.astype("datetime64[D]"), return_index=True
    )
    for date, prices in zip(dates, np.split(block.prices, start_indices[1:], axis=1)):
        moments = dense_moments(block.products, prices)
        yield moments.append_column(
            "trade_date", pa.array(np.full(moments.num_rows, date))
        )


def level_correlations(panel: Panel) -> DataFrame:
    """Compute the Pearson correlation of aligned price levels for each product_a >= product_b."""
    return correlations_from_moments(panel.reduce(_moments, MOMENTS_SCHEMA))


def daily_level_correlations(panel: Panel) -> DataFrame:
    """Compute `level_correlations` over the anchor times of each UTC trade_date."""
    schema = StructType([*MOMENTS_SCHEMA, StructField("trade_date", DateType())])
    return correlations_from_moments(
        panel.reduce(_moments_by_date, schema), ["trade_date"]
    )


def filter_below_diagonal(pairs: DataFrame) -> DataFrame:
    """Keep the strict lower triangle shown in a heatmap: one row per pair of distinct products."""
    return pairs.filter("product_a > product_b")


def to_symmetric_matrix(pairs: DataFrame) -> DataFrame:
    """Mirror a lower triangle into the full symmetric matrix."""
    mirror_expr = """
        inline(array_distinct(array(struct(product_a, product_b),
                                    struct(product_b AS product_a, product_a AS product_b))))
    """
    return pairs.selectExpr(mirror_expr, "corr", "sample_count")


def build_heatmap(pairs: DataFrame) -> DataFrame:
    """Return the cells below the diagonal with zero-based row and column indices."""
    row_window = Window.partitionBy("product_a")
    indexed_pairs = pairs.select(
        "product_a",
        "product_b",
        (F.count("*").over(row_window) - 1).cast("int").alias("row_index"),
        (F.row_number().over(row_window.orderBy("product_b")) - 1).alias(
            "column_index"
        ),
        "corr",
    )
    return filter_below_diagonal(indexed_pairs)


def cluster_products(pairs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster products into connected components, using correlations >= `threshold` as edges."""
    correlated = pairs.filter(
        (F.col("corr") >= threshold) | F.expr("product_a = product_b")
    )
    edges = to_symmetric_matrix(correlated).selectExpr(
        "product_a AS node", "product_b AS neighbour"
    )
    edges = materialize(edges, "links")
    degrees = edges.groupBy("node").agg((F.count("*") - 1).alias("link_count"))
    components = connected_components(edges)
    cluster_sizes = components.groupBy("component").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        components.join(cluster_sizes, "component")
        .join(degrees, "node")
        .selectExpr(
            "node AS product_id",
            "component AS cluster_id",
            "cluster_size",
            "link_count",
        )
    )


def leading_components(pairs: DataFrame, n_components: int = 3) -> DataFrame:
    """Return the eigenvectors of the correlation matrix with the largest eigenvalues.

    Constant-price products are excluded. Each vector is signed so that its largest-magnitude
    loading is positive. `pairs` already aggregates the ticks, so a single task decomposes the
    product-by-product matrix.
    """

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = pa.Table.from_batches(batches)
        products = pc.unique(cells["product_a"]).sort()
        i, j = (
            pc.index_in(cells[f"product_{side}"], products).to_numpy() for side in "ab"
        )
        matrix = np.zeros((len(products), len(products)))
        matrix[i, j] = cells["corr"].to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(matrix, UPLO="L")
        for component in range(1, min(n_components, len(products)) + 1):
            eigenvalue = eigenvalues[-component]
            vector = eigenvectors[:, -component]
            max_index = np.argmax(
                np.abs(vector) >= np.abs(vector).max() - _LOADING_TIE_TOLERANCE
            )
            yield pa.record_batch(
                {
                    "component": np.full(len(products), component, np.int32),
                    "product_id": products,
                    "loading": vector * np.sign(vector[max_index]),
                    "eigenvalue": np.full(len(products), eigenvalue),
                    "explained_share": np.full(
                        len(products), eigenvalue / len(products)
                    ),
                }
            )

    schema = (
        "component int, product_id string, loading double, eigenvalue double,"
        " explained_share double"
    )
    return pairs.filter("corr IS NOT NULL").groupBy().applyInArrow(decompose, schema)
