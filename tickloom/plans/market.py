"""Market analytics: OHLCV bars, trends, risk, liquidity and USD conversion.

First and last ticks are determined by time, then trade_id. Days and hours are in UTC.
Calculations involving price ratios or logarithms use only ticks with a non-null time and a
positive price.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    bars,
    currencies,
    distributions,
    liquidity,
    returns,
    trends,
)
from tickloom.sources.datasets import TickSource, read_listed_products, read_ticks


def price_candles(spark: SparkSession, source: TickSource) -> DataFrame:
    """Aggregate ticks into minute, hourly and daily OHLCV bars.

    width_s is the bar duration in seconds, and vwap is the volume-weighted average price.
    Intervals without trades are omitted.
    """
    return bars.candles(read_ticks(spark, source))


def time_weighted_price(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) and the unweighted mean price.

    The unweighted mean is biased towards periods of high activity. covered_us is the time from
    the day's first tick to midnight.
    """
    return bars.time_weighted_prices(read_ticks(spark, source))


def top_movers(spark: SparkSession, source: TickSource, count: int = 3) -> DataFrame:
    """Return the top gainers ('up') and losers ('down') for each hour.

    growth is the hour's last price divided by its first. Rank 1 is the largest move.
    """
    return bars.hourly_movers(read_ticks(spark, source), count)


def moving_average_bands(
    spark: SparkSession, source: TickSource, window_s: int = 900
) -> DataFrame:
    """Compute Bollinger Bands (rolling mean +/- two standard deviations) on per-second prices.

    A price outside the bands is unusual relative to the last `window_s` seconds. Seconds with a
    price are weighted equally, and point_count is the number of such seconds in the window.
    """
    return trends.bollinger_bands(read_ticks(spark, source), window_s)


def price_ema(
    spark: SparkSession, source: TickSource, half_life_s: float = 300
) -> DataFrame:
    """Compute the exponential moving average (EMA) of each price series.

    Weights decay with elapsed time rather than tick count, so earlier prices retain their weight
    through a burst of ticks but lose it over a long gap.
    """
    return trends.exponential_moving_average(read_ticks(spark, source), half_life_s)


def strategy_backtest(
    spark: SparkSession,
    source: TickSource,
    fast: int = 5,
    slow: int = 20,
    fee: float = 0.001,
) -> DataFrame:
    """Backtest a moving-average crossover strategy against buy-and-hold for each day.

    The strategy is long while the mean of the last `fast` minute closes exceeds that of the last
    `slow`. It has no lookahead and pays `fee` per position change. A growth of 1 means no change.
    """
    return returns.crossover_backtest(read_ticks(spark, source), fast, slow, fee)


def max_drawdown(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute each product's maximum drawdown and recovery time.

    drawdown is the decline as a fraction of the peak price: the worst possible loss from buying
    and later selling. recovered_at is null if the price has not returned to the peak.
    """
    return trends.max_drawdowns(read_ticks(spark, source))


def market_index(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute a per-second, equal-weighted index of all rebased USD prices.

    Each product's level is forward-filled between trades, so the index doesn't jump depending on
    which products traded. member_count is the number of constituents so far.
    """
    return trends.equal_weighted_index(read_ticks(spark, source))


def realized_volatility(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute each product's daily realized volatility.

    Volatility is the square root of the sum of squared minute log returns and is not annualized.
    Returns skip empty minutes and never span midnight.
    """
    return returns.daily_volatility(read_ticks(spark, source))


def spread_and_flow(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute hourly bid-ask spreads, crossed quote counts, and buy and sell volume.

    The spread is the round-trip cost in basis points of the midpoint. Crossed quotes are counted
    separately and excluded from the spread. Volume without a valid side is reported as 'unknown'.
    """
    return liquidity.hourly_liquidity(read_ticks(spark, source))


def trade_markouts(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute midpoint markouts 1, 10 and 60 seconds after buys and sells.

    mean_ratio is the later midpoint divided by the trade price. A ratio that rises after buys and
    falls after sells indicates adverse selection: takers are better informed than makers.
    """
    return liquidity.markouts(read_ticks(spark, source))


def trade_bursts(
    spark: SparkSession, source: TickSource, pause_s: float = 2
) -> DataFrame:
    """Sessionize each product's trades into bursts, split at gaps longer than `pause_s` seconds.

    This is the batch equivalent of `stream_trade_bursts`, used to backfill or validate that view.
    """
    return liquidity.detect_bursts(read_ticks(spark, source), pause_s)


def price_size_quantiles(spark: SparkSession, source: TickSource) -> DataFrame:
    """Estimate the quartiles and 1st/99th percentiles of each product's prices and trade sizes.

    Each estimate is an observed value within 0.02% of the target rank.
    """
    return distributions.quantiles(read_ticks(spark, source))


def common_trade_sizes(spark: SparkSession, source: TickSource) -> DataFrame:
    """Return sizes that account for about 2% or more of a product's trades, with estimated counts.

    These reveal round lots and the fixed clip sizes of trading algorithms.
    """
    return distributions.frequent_trade_sizes(read_ticks(spark, source))


def usd_turnover(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute daily turnover in USD so products can be compared across quote currencies.

    Each trade is converted at its quote currency's latest USD price as of the trade time. Trades
    with no such rate, or for an unlisted product, are counted as unconverted.
    """
    listed_products = read_listed_products(spark, source)
    return currencies.dollar_turnover(read_ticks(spark, source), listed_products)


def cross_rate_deviation(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compare cross-pair trade prices with the rate implied by their two USD legs.

    A ratio far from 1 indicates a triangular arbitrage gap, unless leg_age_us shows that one of
    the USD prices was stale. Only prices available as of the trade time are used.
    """
    listed_products = read_listed_products(spark, source)
    return currencies.cross_rate_deviations(read_ticks(spark, source), listed_products)


def usd_conversion_routes(spark: SparkSession, source: TickSource) -> DataFrame:
    """Compute each listed currency's USD value using the shortest path through traded pairs.

    This covers currencies with no direct USD pair. hops is the path length and via_product is the
    first pair on the path. Unreachable currencies have null values.
    """
    listed_products = read_listed_products(spark, source)
    return currencies.find_dollar_conversion_paths(
        read_ticks(spark, source), listed_products
    )
