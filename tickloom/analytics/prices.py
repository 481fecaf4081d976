"""Price charts: resample irregular ticks and rebase products so they share one axis."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import closing, has_time_and_price, has_time
from tickloom.functions.times import MINUTE, ceil_time, plus_seconds, round_time
from tickloom.operators import running
from tickloom.operators.lookup import join_lookup
from tickloom.operators.slices import SLICE_COL, Slices
from tickloom.schemas import DEFAULT_PRODUCTS, TICK_KEY

# Time order across all products; the tick key breaks ties to keep it deterministic.
TIME_ORDER = ("time", *TICK_KEY)

# A pivot task holds a cell for every time and product, including nulls.
_CELLS_PER_SLICE = 10_000_000


def filter_by_product(ticks: DataFrame, product_id: str) -> DataFrame:
    """Return the ticks that match `product_id` exactly."""
    return ticks.filter(F.col("product_id") == product_id)


def baselines(ticks: DataFrame, order: Sequence[str] = ("trade_id",)) -> DataFrame:
    """Return each product's first tick (its rebasing baseline), minimum time and tick count.

    Ticks are ordered by `order`, which defaults to trade_id and must not have ties. The first
    tick is used even if its time or price is null.
    """
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    return ticks.groupBy("product_id").agg(
        F.min_by("trade_id", sort_key).alias("trade_id"),
        F.min_by("time", sort_key).alias("time_earliest"),
        F.min_by("price", sort_key).alias("price_earliest"),
        F.min("time").alias("min_time"),
        F.count("*").alias("tick_count"),
    )


def with_baseline(df: DataFrame, firsts: DataFrame, *columns: str) -> DataFrame:
    """Join the given columns of `firsts`, the output of `baselines`, to `df` on product_id."""
    return join_lookup(df, firsts.select("product_id", *columns), ["product_id"])


def price_norm() -> Column:
    """Return the price divided by the baseline price, or null if the baseline is null or zero."""
    return F.try_divide("price", "price_earliest").alias("price_norm")


def rebase(df: DataFrame, firsts: DataFrame, *extra_columns: str) -> DataFrame:
    """Add price_earliest, price_norm and any extra columns from `baselines`."""
    return with_baseline(df, firsts, *extra_columns, "price_earliest").select(
        "*", price_norm()
    )


def mean_prices(ticks: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute the mean price and tick count per product and group, excluding null timestamps."""
    return (
        ticks.filter(has_time())
        .groupBy("product_id", *group_keys)
        .agg(F.avg("price").alias("price"), F.count("*").alias("tick_count"))
    )


def price_sums(ticks: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute additive aggregates (tick_count, price_sum, price_count) per product and group."""
    return ticks.groupBy("product_id", *group_keys).agg(
        F.count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def nearest_second() -> Column:
    """Return the tick time rounded to the nearest second, aliased as time_s."""
    return round_time("time").alias("time_s")


def mean_prices_by_second(ticks: DataFrame) -> DataFrame:
    """Compute the mean price per product and nearest second, omitting seconds with no ticks."""
    return mean_prices(ticks, nearest_second())


def product_chart(ticks: DataFrame, product_id: str) -> DataFrame:
    """Return one product's mean price per nearest second, in ascending time order."""
    return (
        mean_prices_by_second(filter_by_product(ticks, product_id))
        .drop("product_id")
        .orderBy("time_s")
    )


def rebased_chart(ticks: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Return per-second prices rebased to each product's first tick, sorted by product and time."""
    means = mean_prices_by_second(ticks).drop("tick_count")
    return rebase(means, firsts or baselines(ticks)).orderBy("product_id", "time_s")


def downsample_prices(ticks: DataFrame, widths_s: Sequence[int]) -> DataFrame:
    """Compute mean prices at the nearest multiple of each bucket width, given in whole seconds.

    Rounding boundaries always fall on multiples of half a second. Ticks are therefore
    pre-aggregated on and between those boundaries, and only the sums are exploded per width.
    """
    on_boundary = ceil_time("time", 0.5) == F.col("time")
    interval_midpoint = plus_seconds(ceil_time("time", 0.5), -0.25)
    bucket_time = F.when(on_boundary, F.col("time")).otherwise(interval_midpoint)
    rounded_time = round_time("time", F.col("width_s")).alias("rounded_time")
    return (
        price_sums(ticks.filter(has_time()), bucket_time.alias("time"))
        .withColumn("width_s", F.explode(F.lit(list(widths_s))))
        .groupBy("width_s", "product_id", rounded_time)
        .agg(
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("price"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def in_time_order(ticks: DataFrame) -> DataFrame:
    """Sort ticks by time, nulls last."""
    return ticks.orderBy(*map(F.asc_nulls_last, TIME_ORDER))


def rank_in_time(ticks: DataFrame) -> DataFrame:
    """Add time_rank, a global 1-based row number in time order, with null timestamps last."""
    flagged = ticks.withColumn("_untimed", ~has_time())
    slices = Slices.fit(flagged, [], ["_untimed", *TIME_ORDER])
    return slices.scan(flagged, time_rank=running.row_number()).drop("_untimed")


def head(ticks: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` ticks in key order."""
    return ticks.orderBy(*TICK_KEY).limit(count)


def tail(ticks: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest `count` ticks in ascending time order."""
    latest = ticks.filter(has_time()).orderBy(*map(F.desc, TIME_ORDER)).limit(count)
    return latest.orderBy(*TIME_ORDER)


def build_previews(
    ticks: DataFrame, count: int = 5, firsts: DataFrame | None = None
) -> DataFrame:
    """Union and rebase the head and tail previews, numbering the rows of each from 1."""
    preview_columns = (*TICK_KEY, "time", "price")

    def number_rows(label: str, df: DataFrame, order: Sequence[str]) -> DataFrame:
        row_struct = F.struct(
            *order, *(name for name in preview_columns if name not in order)
        )
        return (
            df.agg(F.sort_array(F.collect_list(row_struct)).alias("lines"))
            .select(F.lit(label).alias("preview"), F.posexplode("lines"))
            .selectExpr("preview", "pos + 1 AS line_no", "col.*")
        )

    previews = number_rows("head", head(ticks, count), TICK_KEY).unionByName(
        number_rows("tail", tail(ticks, count), TIME_ORDER)
    )
    rebased = rebase(previews, firsts or baselines(ticks))
    return rebased.select(
        "preview", "line_no", *preview_columns, "price_earliest", "price_norm"
    )


def column_names(products: Sequence[str]) -> dict[str, str]:
    """Map each product to its column name in a wide table, e.g. BTC-USD to btc_usd.

    Name collisions are resolved by appending underscores.
    """
    names, used_names = {}, {"", "time"}
    for product in products:
        name = re.sub(r"\W", "_", product.lower())
        while name in used_names:
            name += "_"
        names[product] = name
        used_names.add(name)
    return names


def wide_prices(
    ticks: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS, averaged: bool = False
) -> DataFrame:
    """Pivot mean prices to one row per trade time and one column per product, null where missing.

    The result is very sparse, so rows are shuffled before the pivot, into time slices sized by
    output cell count. Set `averaged` to skip a shuffle if the input already has just one row
    per product and time.
    """
    names = column_names(products)
    selected_ticks = ticks.filter(has_time() & F.col("product_id").isin(list(names)))
    slices = Slices.fit(
        selected_ticks, [], ["time"], max_rows=_CELLS_PER_SLICE / (len(names) + 1)
    )
    points = selected_ticks if averaged else mean_prices(selected_ticks, "time")
    return (
        slices.shuffle(slices.assign(points))
        .groupBy(SLICE_COL, "time")
        .pivot("product_id", list(names))
        .agg(F.avg("price"))
        .toDF("slice number", "time", *names.values())
        .drop("slice number")
    )


def observed_series(wide_df: DataFrame, column: str) -> DataFrame:
    """Extract one column of a wide table as (time, price), dropping nulls."""
    return wide_df.select("time", F.col(column).alias("price")).dropna()


def forward_fill_prices(
    ticks: DataFrame, step_s: int = MINUTE, max_age_s: int = 15 * MINUTE
) -> DataFrame:
    """Forward-fill each product's latest price onto a regular grid for up to `max_age_s` seconds.

    No future data is used, so the grid is safe to backtest on without look-ahead bias.
    """
    latest = (
        ticks.filter(has_time_and_price())
        .groupBy(ceil_time("time", step_s).alias("grid_time"), "product_id")
        .agg(closing().alias("price"), F.max("time").alias("source_time"))
    )
    return (
        latest.withColumn(
            "ahead_s", F.explode(F.expr(f"sequence(0, {max_age_s}, {step_s})"))
        )
        .withColumn("grid_time", plus_seconds("grid_time", F.col("ahead_s")))
        .filter(F.col("grid_time") <= plus_seconds("source_time", max_age_s))
        .groupBy("product_id", "grid_time")
        .agg(
            F.max_by("price", "source_time").alias("price"),
            F.max("source_time").alias("source_time"),
        )
    )
