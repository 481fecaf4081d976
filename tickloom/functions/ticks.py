"""Column expressions for ticks: filters, derived values and trade ordering."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName

# Sort key for a product's ticks: time, with trade_id as the tiebreaker.
TRADE_ORDER = ("time", "trade_id")


def has_time() -> Column:
    """Match ticks with a non-null time."""
    return F.expr("time IS NOT NULL")


def has_time_and_price() -> Column:
    """Match ticks with a non-null time and price, including zero and negative prices."""
    return F.expr("time IS NOT NULL AND price IS NOT NULL")


def has_time_and_positive_price() -> Column:
    """Match ticks with a time and a positive price, so ratios and logarithms are defined."""
    return F.expr("time IS NOT NULL AND price > 0")


def matches_products_and_dates(
    products: Collection[str] | None, dates: Collection[date] | None
) -> Column:
    """Match ticks for the given products and UTC dates; None disables that filter."""
    product_filter = (
        F.lit(True) if products is None else F.col("product_id").isin(list(products))
    )
    return (
        product_filter
        if dates is None
        else product_filter & trade_date().isin(list(dates))
    )


def has_valid_quotes() -> Column:
    """Match ticks whose bid and ask are positive and not crossed."""
    return F.expr("best_bid > 0 AND best_bid <= best_ask")


def midpoint() -> Column:
    """Return the midpoint of the best bid and best ask."""
    return F.expr("(best_bid + best_ask) / 2")


def spread_bps() -> Column:
    """Return the quoted spread in basis points of the midpoint, or null for invalid quotes."""
    return F.when(
        has_valid_quotes(), F.expr("10000 * (best_ask - best_bid)") / midpoint()
    )


def traded_size() -> Column:
    """Return the trade size if positive, otherwise null."""
    return F.expr("CASE WHEN last_size > 0 THEN last_size END")


def normalised_side() -> Column:
    """Return the trimmed, lowercased side if it is 'buy' or 'sell', otherwise null."""
    return F.expr(
        "CASE lower(trim(side)) WHEN 'buy' THEN 'buy' WHEN 'sell' THEN 'sell' END"
    )


def trade_date(time_col: str = "time") -> Column:
    """Return the UTC date of a timestamp column, aliased as trade_date."""
    return F.col(time_col).cast("date").alias("trade_date")


def trade_order() -> Column:
    """Return the trade sort key as a single comparable struct."""
    return F.struct(*TRADE_ORDER)


def opening(column: ColumnOrName = "price") -> Column:
    """Return the value from a group's first tick in trade order."""
    return F.min_by(column, trade_order())


def closing(column: ColumnOrName = "price") -> Column:
    """Return the value from a group's last tick in trade order."""
    return F.max_by(column, trade_order())
