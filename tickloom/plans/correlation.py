"""Time alignment and correlation queries across products.

Products trade at different times, so each is aligned to the timestamps of an anchor product (by
default the smallest product_id) with a nearest as-of join. Ties resolve to the earlier price.
The correlation is null if either series is constant.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import alignment, correlation, returns
from tickloom.operators.panel import Panel
from tickloom.schemas import LEAD_PRODUCT
from tickloom.sources.datasets import TickSource, read_ticks


def asof_nearest(
    spark: SparkSession, source: TickSource, lead: str = LEAD_PRODUCT
) -> DataFrame:
    """As-of join each non-lead tick to the lead product's nearest price in time.

    The match may be earlier or later, with no tolerance limit. Ticks with a null time get nulls.
    """
    return alignment.match_lead_prices(read_ticks(spark, source), lead)


def asof_align(
    spark: SparkSession, source: TickSource, anchor: str | None = None
) -> DataFrame:
    """Return each product's nearest price at every anchor timestamp.

    This is the dense panel used to compute the correlations. matched_time is the time at which
    each price was actually observed.
    """
    return alignment.align(read_ticks(spark, source), anchor).cells()


def alignment_distance(spark: SparkSession, source: TickSource) -> DataFrame:
    """Report the time offset and direction of each product's matches from the anchor timestamps.

    Thinly traded products have large offsets, which makes their correlations less reliable.
    """
    return alignment.match_distances(_build_panel(spark, source))


def price_correlation(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute the full Pearson correlation matrix of all products' aligned price levels.

    Returns one row per cell, including the diagonal. sample_count is the number of anchor
    timestamps.
    """
    return correlation.to_symmetric_matrix(_pairs(spark, source))


def corr_lower_triangle(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return the correlation matrix's strict lower triangle, one row per pair, for a heatmap."""
    return correlation.filter_below_diagonal(_pairs(spark, source))


def daily_correlation(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute correlations per UTC day, to check their stability over time.

    Only anchor timestamps are grouped by day, so a matched price may come from another day.
    """
    return correlation.filter_below_diagonal(
        correlation.daily_level_correlations(_build_panel(spark, source))
    )


def sampled_correlation(
    spark: SparkSession, source: TickSource, sample_size: int = 5_000, seed: int = 0
) -> DataFrame:
    """Estimate correlations from a seeded sample of the anchor timestamps.

    Only ticks near the sampled timestamps are shuffled, which is cheaper on very large tables.
    """
    panel = alignment.align_sample(read_ticks(spark, source), sample_size, seed)
    return correlation.filter_below_diagonal(correlation.level_correlations(panel))


def correlation_clusters(
    spark: SparkSession, source: TickSource, threshold: float = 0.9
) -> DataFrame:
    """Cluster products into connected components linked by high correlations.

    Products in the same cluster offer little diversification. Each cluster is labelled with its
    smallest product_id, and link_count is a product's number of direct links.
    """
    return correlation.cluster_products(_pairs(spark, source), threshold)


def principal_components(
    spark: SparkSession, source: TickSource, count: int = 3
) -> DataFrame:
    """Compute the top principal components and each product's loadings.

    The components are the leading eigenvectors of the correlation matrix, excluding products with
    constant prices. explained_share is a component's explained variance ratio.
    """
    return correlation.leading_components(_pairs(spark, source), count)


def return_correlation(spark: SparkSession, source: TickSource) -> DataFrame:
    """Correlate 1-minute, 15-minute and hourly log returns, which removes shared trends.

    Gaps are not filled: a return requires closes in two consecutive periods, and a product pair
    requires at least three periods in which both have a return.
    """
    return returns.return_correlations(read_ticks(spark, source))


def rolling_beta(
    spark: SparkSession, source: TickSource, lead: str = LEAD_PRODUCT
) -> DataFrame:
    """Compute each product's beta and correlation against the lead over a trailing 24 hours.

    Both use hourly log returns and require at least three observations. A beta of 2 means the
    product has recently moved twice as much as the lead.
    """
    return returns.rolling_betas(read_ticks(spark, source), lead)


def lead_lag(
    spark: SparkSession, source: TickSource, lead: str = LEAD_PRODUCT
) -> DataFrame:
    """Measure which products lag the lead product, and by how many minutes.

    Cross-correlates each product's minute returns with the lead's at lags of -5 to +5 minutes.
    Minutes without trades have a return of 0. Products that follow the lead peak at a positive lag.
    """
    return returns.lagged_correlations(read_ticks(spark, source), lead)


def _build_panel(spark: SparkSession, source: TickSource) -> Panel:
    return alignment.align(read_ticks(spark, source))


def _pairs(spark: SparkSession, source: TickSource) -> DataFrame:
    return correlation.level_correlations(_build_panel(spark, source))
