"""Price chart datasets and their intermediate transformations.

Products trade at very different prices, so they are rebased to a common scale: price_norm is the
price divided by price_earliest, the price at the product's lowest trade_id. It is null if that
baseline is zero or missing. Means are unweighted, and timestamps are rounded half to even.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import prices
from tickloom.functions.times import HOUR, MINUTE
from tickloom.jobs.reports import write_price_report
from tickloom.schemas import DEFAULT_PRODUCTS, LEAD_PRODUCT, TICK_KEY
from tickloom.sources.datasets import TickSource, read_ticks
from tickloom.sources.scratch import create_scratch_folder


def product_prices(
    spark: SparkSession, source: TickSource, product: str = LEAD_PRODUCT
) -> DataFrame:
    """Select the time and price of one product's ticks as input for its chart."""
    return prices.filter_by_product(read_ticks(spark, source), product).select(
        "time", "price"
    )


def all_prices(spark: SparkSession, source: TickSource) -> DataFrame:
    """Select the product, time and price of every tick as input for the price report."""
    return read_ticks(spark, source).select("product_id", "time", "price")


def distinct_products(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return the distinct products that have ticks, one per chart series."""
    return read_ticks(spark, source).select("product_id").distinct()


def earliest_price(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return each product's first tick, used as the baseline for rebasing.

    Ticks are ordered by trade_id, which is never null. min_time shows whether another tick has an
    earlier timestamp, and tick_count is the product's total number of ticks.
    """
    return prices.baselines(read_ticks(spark, source))


def join_earliest(spark: SparkSession, source: TickSource) -> DataFrame:
    """Join each tick with the time and price of its product's first tick."""
    ticks = _prices(spark, source)
    return prices.with_baseline(
        ticks, prices.baselines(ticks), "time_earliest", "price_earliest"
    )


def price_normalize(spark: SparkSession, source: TickSource) -> DataFrame:
    """Rebase each tick to its product's first price and add a global rank by time.

    time_rank is 1-based and follows the order of `sort_by_time`, so that order can be restored
    after a shuffle or write.
    """
    ticks = _prices(spark, source)
    rebased = prices.rebase(
        prices.rank_in_time(ticks), prices.baselines(ticks), "time_earliest"
    )
    added_columns = ("time_earliest", "price_earliest", "price_norm", "time_rank")
    return rebased.select(*ticks.columns, *added_columns)


def sort_by_time(spark: SparkSession, source: TickSource) -> DataFrame:
    """Sort ticks by ascending time with nulls last, breaking ties by product_id and trade_id."""
    return prices.in_time_order(_prices(spark, source))


def head_ticks(spark: SparkSession, source: TickSource, count: int = 5) -> DataFrame:
    """Return the first `count` ticks in key order as a preview of the table."""
    return prices.head(_prices(spark, source), count)


def tail_ticks(spark: SparkSession, source: TickSource, count: int = 5) -> DataFrame:
    """Return the latest `count` ticks, rebased and sorted by ascending time."""
    ticks = _prices(spark, source)
    latest_ticks = prices.rebase(
        prices.tail(ticks, count), prices.baselines(ticks), "time_earliest"
    )
    return prices.tail(latest_ticks, count)


def tick_previews(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return the first five and latest five ticks as rebased, numbered preview rows.

    `preview` is 'head' or 'tail', and line_no is the display order within each preview.
    """
    return prices.build_previews(read_ticks(spark, source))


def time_round(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return each tick's time, both raw and rounded to the nearest second (half to even)."""
    return read_ticks(spark, source).select(*TICK_KEY, "time", prices.nearest_second())


def second_mean(
    spark: SparkSession, source: TickSource, product: str = LEAD_PRODUCT
) -> DataFrame:
    """Compute one product's mean price per rounded second, sorted by ascending time.

    This downsamples the ticks for charting. Seconds without ticks are omitted, and tick_count
    includes ticks with a null price.
    """
    return prices.product_chart(read_ticks(spark, source), product)


def product_second_means(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute each product's tick count and mean price per rounded second, without rebasing."""
    means = prices.mean_prices_by_second(read_ticks(spark, source))
    return means.select("product_id", "time_s", "tick_count", "price")


def second_mean_normalized(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute per-second mean prices rebased to each product's first tick.

    Rows are sorted by product, then ascending time, so each chart series is contiguous.
    """
    return prices.rebased_chart(read_ticks(spark, source))


def chart_series(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return rebased chart points (series, x, y) in plot order, dropping missing values."""
    chart = prices.rebased_chart(read_ticks(spark, source))
    return chart.selectExpr(
        "product_id AS series", "time_s AS x", "price_norm AS y"
    ).dropna()


def multi_width_mean(spark: SparkSession, source: TickSource) -> DataFrame:
    """Downsample prices to means at the nearest 10 seconds, minute and hour for zoomable charts.

    Each resolution rounds the raw tick timestamps, which avoids averaging averages.
    """
    return prices.downsample_prices(read_ticks(spark, source), (10, MINUTE, HOUR))


def timestamp_mean(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute the rebased mean price for each product and exact timestamp.

    An order that sweeps several quotes produces multiple ticks with the same timestamp, but
    pivoting and alignment require a single price per timestamp.
    """
    ticks = read_ticks(spark, source)
    means = prices.mean_prices(ticks, "time").select(
        "product_id", "time", "tick_count", "price"
    )
    return prices.rebase(means, prices.baselines(ticks))


def price_pivot(
    spark: SparkSession, source: TickSource, products: Sequence[str] = DEFAULT_PRODUCTS
) -> DataFrame:
    """Pivot prices to one row per timestamp and one column per product, such as btc_usd.

    A value is null if the product has no trade at that exact timestamp.
    """
    return prices.wide_prices(read_ticks(spark, source), products)


def series_dropna(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return the lead product's series from the pivoted prices, dropping missing values."""
    column = prices.column_names(DEFAULT_PRODUCTS)[LEAD_PRODUCT]
    return prices.observed_series(price_pivot(spark, source), column)


def filled_price_grid(spark: SparkSession, source: TickSource) -> DataFrame:
    """Resample each product to a one-minute grid, forward-filling prices for up to 15 minutes.

    Unlike nearest-time alignment, this has no lookahead bias, so use it for backtesting.
    source_time indicates how stale each price is.
    """
    return prices.forward_fill_prices(read_ticks(spark, source))


def price_report(spark: SparkSession, source: TickSource) -> DataFrame:
    """Write all price report tables and return the lower triangle of the correlation heatmap.

    The report includes both charts, the previews, the pivoted prices, the aligned panel and the
    correlation matrix. row_index and column_index are each cell's 0-based coordinates.
    """
    return write_price_report(
        read_ticks(spark, source), create_scratch_folder(spark, "price-report")
    )


def _prices(spark: SparkSession, source: TickSource) -> DataFrame:
    return read_ticks(spark, source).select(*TICK_KEY, "time", "price")
