"""Value currency pairs in USD using exchange rates from other pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import closing, has_time_and_positive_price, trade_date
from tickloom.functions.times import micros_between
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import broadcast_if_small, join_lookup
from tickloom.schemas import TICK_KEY
from tickloom.sources.scratch import materialize

USD = "USD"


def dollar_turnover(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's daily turnover in USD, using the latest rate as of each trade.

    Trades of unlisted products, or that precede the first rate, are counted as unconverted.
    """
    amounts = ticks.filter(
        has_time_and_positive_price() & (F.col("last_size") > 0)
    ).selectExpr(*TICK_KEY, "time", "price * last_size AS amount")
    quote_currencies = products.select("product_id", "quote_currency")
    trades = join_lookup(amounts, quote_currencies, ["product_id"], "left")
    quote_currency = F.col("quote_currency")
    usd_or_unlisted = trades.filter(
        quote_currency.isNull() | (quote_currency == USD)
    ).withColumn("rate", F.when(quote_currency == USD, 1.0))
    converted = _with_dollar_rate(
        trades.filter(quote_currency != USD).withColumnRenamed(
            "quote_currency", "currency"
        ),
        ticks,
        products.select(quote_currency.alias("currency")),
    )
    return (
        usd_or_unlisted.unionByName(converted, allowMissingColumns=True)
        .groupBy("product_id", trade_date())
        .agg(
            F.count("*").alias("trade_count"),
            F.expr("count_if(rate IS NULL) AS unconverted_count"),
            F.expr("sum(amount * rate) AS usd_turnover"),
        )
    )


def cross_rate_deviations(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each cross-pair trade with the price implied by its two legs' latest USD rates."""
    legs = products.filter(F.col("quote_currency") != USD).selectExpr(
        "product_id",
        "stack(2, true, base_currency, false, quote_currency) AS (is_base, currency)",
    )
    trades = join_lookup(_traded_prices(ticks), legs, ["product_id"])
    implied_price_expr = (
        "max(rate) FILTER (WHERE is_base) / max(rate) FILTER (WHERE NOT is_base)"
    )
    return (
        _with_dollar_rate(trades, ticks, legs.select("currency"))
        .groupBy(*TICK_KEY, "price")
        .agg(
            F.expr(implied_price_expr).alias("implied_price"),
            F.max(micros_between("matched_time", "time")).alias("leg_age_us"),
        )
        .filter("implied_price IS NOT NULL")
        .withColumn("ratio", F.try_divide("price", "implied_price"))
        .select(*TICK_KEY, "implied_price", "ratio", "leg_age_us")
    )


def find_dollar_conversion_paths(ticks: DataFrame, products: DataFrame) -> DataFrame:
    """Value each listed currency in USD via the shortest conversion path, at last traded prices.

    Runs a breadth-first search from USD with one join per hop. Ties between paths of equal
    length are broken by the smallest product_id. Unreachable currencies have null values.
    """
    bidirectional_expr = """
        stack(2, base_currency, quote_currency, true, quote_currency, base_currency, false)
        AS (reaches, currency, reaches_base)
    """
    edges = broadcast_if_small(
        _last_prices(ticks)
        .join(products, "product_id")
        .selectExpr("product_id", "rate", bidirectional_expr)
    )
    root_columns = (
        f"'{USD}' AS currency, 0 AS hops, string(NULL) AS via_product, 1D AS usd_value"
    )
    visited = frontier = ticks.sparkSession.sql(f"SELECT {root_columns}")
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        candidates = frontier.join(edges, "currency").selectExpr(
            "reaches AS currency",
            "hops + 1 AS hops",
            "product_id AS via_product",
            "IF(reaches_base, usd_value * rate, usd_value / rate) AS usd_value",
        )
        shortest_route = F.min(F.struct("hops", "via_product", "usd_value")).alias(
            "route"
        )
        routes = visited.unionByName(candidates).groupBy("currency").agg(shortest_route)
        visited = materialize(routes.select("currency", "route.*"), "routes")
        frontier = visited.filter(F.col("hops") == hops)
    currencies = products.selectExpr(
        "explode(array(base_currency, quote_currency)) AS currency"
    )
    return currencies.distinct().join(visited, "currency", "left")


def _traded_prices(ticks: DataFrame) -> DataFrame:
    return ticks.filter(has_time_and_positive_price()).select(
        *TICK_KEY, "time", "price"
    )


def _last_prices(ticks: DataFrame) -> DataFrame:
    """Return each product's last price as `rate`, joining on its max time to avoid a full sort."""
    trades = _traded_prices(ticks)
    last_times = trades.groupBy("product_id").agg(F.max("time").alias("time"))
    last_trades = join_lookup(trades, last_times, ["product_id", "time"])
    return last_trades.groupBy("product_id").agg(closing().alias("rate"))


def _with_dollar_rate(
    df: DataFrame, ticks: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add `rate`: the latest USD price of each row's `currency` as of the row's time."""
    usd_product_id = F.concat("currency", F.lit(f"-{USD}")).alias("product_id")
    usd_pairs = currencies.distinct().select("currency", usd_product_id)
    rates = join_lookup(_traded_prices(ticks), usd_pairs, ["product_id"]).drop(
        "product_id"
    )
    # Materialize both sides: the join reads each several times, and both are small subsets of
    # the ticks.
    df = materialize(df, "unconverted")
    rates = materialize(rates, "dollar-rates")
    aggs = {"rate": F.max_by("price", "trade_id")}
    return asof_join(df, rates, aggs, by=["currency"], direction="backward")
