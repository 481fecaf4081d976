"""Log return analytics.

Each analysis first aggregates ticks to closing prices. That leaves at most one row per product
and period, so window sizes depend on the time range rather than on trading activity.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.analytics.correlation import filter_below_diagonal
from tickloom.analytics.prices import filter_by_product
from tickloom.functions.columns import pearson
from tickloom.functions.ticks import closing, has_time_and_positive_price
from tickloom.functions.times import DAY, HOUR, MINUTE, period_number, period_start
from tickloom.operators.moments import correlations_from_moments, pairwise_moments
from tickloom.schemas import LEAD_PRODUCT
from tickloom.sources.scratch import materialize

MIN_SAMPLES = 3
_PERIODS_PER_BLOCK = 720
# Moving averages of a constant price can differ by rounding error, which must not trigger a signal.
_CROSSOVER_THRESHOLD_RATIO = 1.000000001


def closing_prices(ticks: DataFrame, width_s: int) -> DataFrame:
    """Return each product's last price per period with trades; periods count from the Unix epoch."""
    period = period_number("time", width_s).alias("period")
    return (
        ticks.filter(has_time_and_positive_price())
        .groupBy(period, "product_id")
        .agg(closing().alias("close"))
    )


def log_return(window: WindowSpec) -> Column:
    """Compute the log return relative to the previous close in `window`."""
    return F.ln(F.col("close") / F.lag("close").over(window))


def crossover_backtest(
    ticks: DataFrame, fast: int = 5, slow: int = 20, fee: float = 0.001
) -> DataFrame:
    """Compute daily growth per product for a moving-average crossover strategy and buy-and-hold.

    The strategy is long while the mean of the last `fast` minute closes exceeds that of the last
    `slow`. A position only earns from the next close on, and each position change costs `fee`.
    """
    window = Window.partitionBy("product_id").orderBy("period")
    fast_ma, slow_ma = (
        F.avg("close").over(window.rowsBetween(1 - n, 0)) for n in (fast, slow)
    )
    is_long = (F.row_number().over(window) >= slow) & (
        fast_ma > _CROSSOVER_THRESHOLD_RATIO * slow_ma
    )
    price_ratio = F.coalesce(F.col("close") / F.lag("close").over(window), F.lit(1.0))
    position_changed = F.col("holds") != F.col("held")
    growth_factor = F.expr("IF(held, ratio, 1)") * F.when(
        position_changed, 1 - fee
    ).otherwise(1.0)
    return (
        closing_prices(ticks, MINUTE)
        .withColumns({"holds": is_long, "ratio": price_ratio})
        .withColumn("held", F.lag("holds", default=False).over(window))
        .groupBy(
            "product_id",
            period_start("period", MINUTE).cast("date").alias("trade_date"),
        )
        .agg(
            F.count("*").alias("close_count"),
            F.count_if(position_changed).alias("switch_count"),
            F.product(growth_factor).alias("strategy_growth"),
            F.product("ratio").alias("hold_growth"),
        )
    )


def daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realised volatility (root sum of squared minute returns) per product and day."""
    daily_window = Window.partitionBy("product_id", "trade_date").orderBy("period")
    return (
        closing_prices(ticks, MINUTE)
        .withColumn("trade_date", period_start("period", MINUTE).cast("date"))
        .withColumn("change", log_return(daily_window))
        .groupBy("product_id", "trade_date")
        .agg(
            F.count("change").alias("return_count"),
            F.expr("sqrt(sum(change * change)) AS volatility"),
        )
    )


def return_correlations(
    ticks: DataFrame, widths_s: Sequence[int] = (MINUTE, 15 * MINUTE, HOUR)
) -> DataFrame:
    """Compute pairwise return correlations per width, over the periods both products share."""
    base_width_s = gcd(*widths_s)
    resampled_period = F.floor(F.col("period") * base_width_s / F.col("width_s"))
    resampled_closes = (
        closing_prices(ticks, base_width_s)
        .withColumn("width_s", F.explode(F.lit(list(widths_s))))
        .groupBy("width_s", "product_id", resampled_period.alias("wider"))
        .agg(F.max_by("close", "period").alias("close"))
        .withColumnRenamed("wider", "period")
    )
    returns = _adjacent_returns(resampled_closes, "width_s").withColumn(
        "block", F.floor(F.col("period") / _PERIODS_PER_BLOCK)
    )
    moments = pairwise_moments(returns, ["width_s", "block"], "period", "change")
    pairs = correlations_from_moments(filter_below_diagonal(moments), ["width_s"])
    return pairs.filter(F.col("sample_count") >= MIN_SAMPLES)


def rolling_betas(
    ticks: DataFrame, lead_product: str = LEAD_PRODUCT, window_hours: int = 24
) -> DataFrame:
    """Compute each product's rolling beta and correlation to the lead product's hourly returns."""
    returns = materialize(
        _adjacent_returns(closing_prices(ticks, HOUR)), "hourly-returns"
    )
    lead_returns = filter_by_product(returns, lead_product).selectExpr(
        "period", "change AS lead_change"
    )
    window = (
        Window.partitionBy("product_id")
        .orderBy("period")
        .rangeBetween(1 - window_hours, 0)
    )
    covariance = F.covar_pop("change", "lead_change").over(window)
    lead_variance = F.var_pop("lead_change").over(window)
    return (
        returns.filter(F.col("product_id") != lead_product)
        .join(lead_returns, "period")
        .select(
            "product_id",
            period_start("period", HOUR).alias("hour_start"),
            F.count("*").over(window).alias("sample_count"),
            F.try_divide(covariance, lead_variance).alias("beta"),
            pearson(covariance, lead_variance, F.var_pop("change").over(window)).alias(
                "corr"
            ),
        )
        .filter(F.col("sample_count") >= MIN_SAMPLES)
    )


def lagged_correlations(
    ticks: DataFrame, lead_product: str = LEAD_PRODUCT, max_lag: int = 5
) -> DataFrame:
    """Correlate the lead product's minute returns with each other product's, `lag_minutes` later.

    A peak at a positive lag means that the product follows the lead product.
    """
    minute_closes = materialize(closing_prices(ticks, MINUTE), "minute-closes")
    returns = _zero_filled_returns(minute_closes)
    is_other_product = F.col("product_id") != lead_product
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag)))
    shifted_lead = (
        filter_by_product(returns, lead_product)
        .withColumn("lag_minutes", lags)
        .selectExpr(
            "period + lag_minutes AS period", "lag_minutes", "change AS lead_change"
        )
    )
    corr = pearson(
        F.covar_pop("change", "lead_change"),
        F.var_pop("change"),
        F.var_pop("lead_change"),
    )
    correlations = (
        returns.filter(is_other_product)
        .join(shifted_lead, "period")
        .groupBy("product_id", "lag_minutes")
        .agg(F.count("*").alias("sample_count"), corr.alias("corr"))
    )
    products = minute_closes.filter(is_other_product).select("product_id").distinct()
    return (
        products.withColumn("lag_minutes", lags)
        .join(correlations, ["product_id", "lag_minutes"], "left")
        .fillna({"sample_count": 0})
    )


def _adjacent_returns(period_closes: DataFrame, *partition_keys: str) -> DataFrame:
    """Compute log returns (`change`) for periods whose immediate predecessor also has a close."""
    window = Window.partitionBy("product_id", *partition_keys).orderBy("period")
    is_adjacent = F.lag("period").over(window) == F.col("period") - 1
    returns = period_closes.withColumn(
        "change", F.when(is_adjacent, log_return(window))
    )
    return returns.filter("change IS NOT NULL")


def _zero_filled_returns(minute_closes: DataFrame) -> DataFrame:
    """Compute a log return (`change`) for each minute after a product's first, zero-filling gaps."""
    window = Window.partitionBy("product_id").orderBy("period")
    minutes_per_day = DAY // MINUTE
    observed_returns = minute_closes.select(
        "product_id",
        (F.lag("period").over(window) + 1).alias("since"),
        F.col("period").alias("traded"),
        log_return(window).alias("step"),
    )
    # Fill gaps one day at a time so that array and task sizes don't grow with the gap length.
    days = F.expr(f"sequence(since, traded, {minutes_per_day})")
    minutes = F.expr(f"sequence(day, least(day + {minutes_per_day - 1}, traded))")
    return (
        observed_returns.withColumn("day", F.explode(days))
        .repartition(
            observed_returns.sparkSession.sparkContext.defaultParallelism,
            "product_id",
            "day",
        )
        .withColumn("period", F.explode(minutes))
        .selectExpr("product_id", "period", "IF(period = traded, step, 0D) AS change")
    )
