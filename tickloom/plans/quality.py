"""Data quality checks for the stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import quality
from tickloom.jobs.reports import split_price_outliers
from tickloom.sources.datasets import TickSource, read_ticks
from tickloom.sources.scratch import create_scratch_folder


def trade_id_gaps(spark: SparkSession, source: TickSource) -> DataFrame:
    """Find the ranges of trade IDs that are missing from the tick table and need backfilling.

    Trade IDs are sequential within a product, so a gap indicates missing trades. The timestamps
    of the ticks on either side give the time range to search in an archive.
    """
    return quality.missing_trade_ids(read_ticks(spark, source))


def ingest_outages(
    spark: SparkSession, source: TickSource, min_gap_s: float = 600
) -> DataFrame:
    """Find intervals longer than `min_gap_s` seconds with no stored ticks for any product.

    A single product may be inactive, but a gap across all products suggests an ingestion outage.
    """
    return quality.detect_outages(read_ticks(spark, source), min_gap_s)


def out_of_order_ticks(spark: SparkSession, source: TickSource) -> DataFrame:
    """Find ticks whose timestamps are out of order relative to trade_id.

    latest_before is the maximum timestamp among the product's lower trade IDs. Around these
    ticks, ordering by ID and ordering by time give different results.
    """
    return quality.find_out_of_order_ticks(read_ticks(spark, source))


def price_spikes(
    spark: SparkSession, source: TickSource, tolerance: float = 0.02
) -> DataFrame:
    """Write price outliers and the remaining ticks to separate tables, and return the outliers.

    Outliers are labeled 'not_positive', or 'spike' if the price deviates by more than `tolerance`
    from the centered rolling median (the tick plus five on either side). A single outlier can
    distort a mean or a correlation.
    """
    output_path = create_scratch_folder(spark, "bad-prints")
    return split_price_outliers(read_ticks(spark, source), output_path, tolerance)


def rolling_24h_check(spark: SparkSession, source: TickSource) -> DataFrame:
    """Recompute each tick's rolling 24-hour low, high and volume from the stored trades.

    outside_reported flags ticks where stored prices fall outside the range reported by the feed,
    meaning either a trade price or the reported range is wrong.
    """
    return quality.recompute_24h_stats(read_ticks(spark, source))
