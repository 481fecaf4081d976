"""Live views: results that are maintained incrementally as ticks stream in, in any order.

Late ticks must be included however late they arrive, so a watermark could never evict state.
These views therefore keep no streaming state. Their tables hold mergeable partial aggregates, and
a batch rewrites at most the dates it affects. The stream must deliver each trade exactly once.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.analytics import bars, liquidity, prices
from tickloom.analytics.correlation import filter_below_diagonal
from tickloom.analytics.returns import MIN_SAMPLES
from tickloom.functions.ticks import (
    has_time_and_price,
    has_time,
    has_time_and_positive_price,
    trade_date,
)
from tickloom.functions.times import MINUTE, floor_time, plus_seconds
from tickloom.operators import spans
from tickloom.operators.moments import (
    MOMENTS_SCHEMA,
    correlations_from_moments,
    pairwise_moments,
)
from tickloom.operators.placement import cached
from tickloom.sources.tables import Batch, Table, partition_by_date
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.batches import EVERY_SECOND, Trigger, start_foreach_batch


class LiveView(ABC):
    """A materialized view in a warehouse, kept up to date by a streaming query."""

    # Set by views that aggregate in `prepare`. Ticks are pre-aggregated before the state store.
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, trigger: Trigger = EVERY_SECOND
    ) -> StreamingQuery:
        """Start the view's query, or resume it from its checkpoint."""
        return start_foreach_batch(
            self.prepare(stream_df),
            self.update,
            checkpoint_dir,
            trigger,
            tables=self.tables,
            state_partitions=self.state_partitions,
        )

    @property
    def tables(self) -> list[Table]:
        """The tables that the view maintains."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `update`."""
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Process one micro-batch. Retrying the most recent batch is idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current result."""


def merge_partial_aggregates(
    table: Table,
    partial_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Merge a batch's partial aggregates into the stored ones, exactly once."""
    table.merge(
        partial_df,
        lambda stored_df, new_df: merge_fn(stored_df.unionByName(new_df)),
        batch,
    )


def _sum_columns(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


class RebasedChart(LiveView):
    """Per-second mean prices, rebased to the price at each product's lowest trade_id so far.

    Rewriting a day of per-second rows in every batch is too expensive, so each batch appends its
    partial sums, which are aggregated on read. Baselines are also applied on read, so an earlier
    trade that arrives late updates one row instead of the product's whole history.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.seconds = warehouse.table(
            "second_sums",
            "product_id string, time_s timestamp_ntz, tick_count bigint, price_sum double,"
            " price_count bigint, micro_batch bigint",
            key=["product_id", "time_s", "micro_batch"],
            layout=partition_by_date("time_s"),
        )
        self.firsts = warehouse.table(
            "first_ticks",
            "product_id string, trade_id bigint, price double",
            key=["product_id"],
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        def get_first_ticks(ticks_df: DataFrame) -> DataFrame:
            return ticks_df.groupBy("product_id").agg(
                F.min("trade_id").alias("trade_id"),
                F.min_by("price", "trade_id").alias("price"),
            )

        sums_df = prices.price_sums(
            batch_df.filter(has_time()), prices.nearest_second()
        )
        merge_partial_aggregates(
            self.firsts, get_first_ticks(batch_df), get_first_ticks, batch
        )
        self.seconds.append(
            sums_df.withColumn("micro_batch", F.lit(batch.number)), batch
        )

    def read(self) -> DataFrame:
        mean_prices_df = (
            self.seconds.read()
            .groupBy("product_id", "time_s")
            .agg(*_sum_columns("tick_count", "price_sum", "price_count"))
            .withColumn("price", F.try_divide("price_sum", "price_count"))
        )
        baselines_df = self.firsts.read().withColumnRenamed("price", "price_earliest")
        rebased_df = prices.rebase(mean_prices_df, baselines_df)
        return rebased_df.select(
            "product_id", "time_s", "tick_count", "price", "price_norm"
        )


class MinuteCandles(LiveView):
    """One-minute candles, stored with their first and last tick so late ticks can be merged in."""

    def __init__(self, warehouse: Warehouse) -> None:
        tick_ddl = "struct<time: timestamp_ntz, trade_id: bigint, price: double>"
        self.candles = warehouse.table(
            "minute_candles",
            f"product_id string, bar_start timestamp_ntz, first_tick {tick_ddl}, last_tick {tick_ddl},"
            " high double, low double, volume double, turnover double, tick_count bigint",
            key=["product_id", "bar_start"],
            layout=partition_by_date("bar_start"),
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        key_cols = self.candles.key
        merge_partial_aggregates(
            self.candles,
            bars.minute_bars(batch_df),
            lambda df: bars.merge_bars(df, *key_cols),
            batch,
        )

    def read(self) -> DataFrame:
        output_cols = [*self.candles.key, *bars.bar_prices(), "volume", "tick_count"]
        return self.candles.read().select(*output_cols)


class PriceAlerts(LiveView):
    """Sliding windows in which a product's high-to-low price ratio exceeds `ratio`.

    Windows slide by `step_s` and span `steps_per_window` steps. Each step's price range is stored
    in a table, and a batch recomputes only the windows containing its ticks. A window's range can
    only widen, so an alert may be updated but is never retracted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        ratio: float = 1.02,
        steps_per_window: int = 5,
        step_s: int = MINUTE,
    ) -> None:
        def get_range_table(name: str, start_col: str) -> Table:
            columns_ddl = (
                f"product_id string, {start_col} timestamp_ntz, low double, high double"
            )
            key_cols = ["product_id", start_col]
            return warehouse.table(
                name,
                f"{columns_ddl}, tick_count bigint",
                key_cols,
                partition_by_date(start_col),
            )

        self.ratio = ratio
        self.steps = steps_per_window
        self.step_s = step_s
        self.ranges = get_range_table("price_ranges", "step")
        self.alerts = get_range_table("price_alerts", "window_start")

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        def merge_ranges(ranges_df: DataFrame, start_col: str = "step") -> DataFrame:
            min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
            return ranges_df.groupBy("product_id", start_col).agg(
                *min_max_aggs, *_sum_columns("tick_count")
            )

        tick_ranges_df = batch_df.filter(has_time_and_positive_price()).select(
            "product_id",
            floor_time("time", self.step_s).alias("step"),
            F.lit(1).alias("tick_count"),
            *(F.col("price").alias(name) for name in ("low", "high")),
        )
        join_keys = list(self.alerts.key)
        with cached(merge_ranges(tick_ranges_df)) as batch_ranges_df:
            merge_partial_aggregates(self.ranges, batch_ranges_df, merge_ranges, batch)
            date_partitions = self.ranges.partitions_of(
                self._shifted(batch_ranges_df, "step", self.steps - 1)
            )
            affected_keys_df = self._shifted(batch_ranges_df, "window_start", 0).select(
                *join_keys
            )
            window_steps_df = self._shifted(
                self.ranges.read(date_partitions), "window_start", 0
            )
            windows_df = merge_ranges(
                window_steps_df.join(affected_keys_df, join_keys, "left_semi"),
                "window_start",
            )
            self.alerts.upsert(
                windows_df.filter(F.col("high") / F.col("low") > self.ratio)
            )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _shifted(
        self, ranges_df: DataFrame, output_col: str, steps_ahead: int
    ) -> DataFrame:
        """Explode each range into one row per step, with the shifted time in `output_col`.

        Steps run from the start of the range's first window to `steps_ahead` past its own step.
        """
        offsets_s = [
            offset * self.step_s for offset in range(1 - self.steps, steps_ahead + 1)
        ]
        exploded_df = ranges_df.withColumn("shift_s", F.explode(F.lit(offsets_s)))
        return exploded_df.withColumn(
            output_col, plus_seconds("step", F.col("shift_s"))
        )


class TradeBursts(LiveView):
    """Each product's trades, sessionized into bursts. A late tick may merge two bursts into one.

    Bursts are partitioned by date; those that span midnight are merged on read.
    """

    def __init__(self, warehouse: Warehouse, pause_s: float = 2) -> None:
        self.pause_s = pause_s
        self.daily = warehouse.table(
            "daily_bursts",
            "product_id string, first_time timestamp_ntz, last_time timestamp_ntz,"
            " tick_count bigint, volume double",
            key=["product_id", "first_time"],
            layout=partition_by_date("first_time"),
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        def merge_bursts(bursts_df: DataFrame) -> DataFrame:
            return spans.merge_within_dates(bursts_df, ["product_id"], self.pause_s)

        merge_partial_aggregates(
            self.daily,
            liquidity.preaggregate_bursts(batch_df, self.pause_s),
            merge_bursts,
            batch,
        )

    def read(self) -> DataFrame:
        return spans.merge_across_dates(self.daily.read(), ["product_id"], self.pause_s)


class MinuteCorrelations(LiveView):
    """Correlations between products' mean prices per minute, published after every batch.

    Moments are stored per date. A batch updates the affected minutes, recomputes the moments for
    their dates, and merges moments across dates, so its cost doesn't grow with the total tick count.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.levels = warehouse.table(
            "minute_levels",
            "product_id string, minute timestamp_ntz, price_sum double, price_count bigint,"
            " low double, high double",
            key=["product_id", "minute"],
            layout=partition_by_date("minute"),
        )
        self.moments = warehouse.table(
            "daily_moments",
            f"day date, {MOMENTS_SCHEMA.toDDL()}",
            key=["day", "product_a", "product_b"],
            layout={"month": "trunc(day, 'month')"},
        )
        self.published = warehouse.table(
            "minute_correlations",
            "product_a string, product_b string, sample_count bigint, corr double",
            key=["product_a", "product_b"],
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        def merge_levels(levels_df: DataFrame) -> DataFrame:
            return levels_df.groupBy(*self.levels.key).agg(
                *_sum_columns("price_sum", "price_count"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
            )

        tick_levels_df = batch_df.filter(has_time_and_price()).select(
            "product_id",
            floor_time("time", MINUTE).alias("minute"),
            F.lit(1).alias("price_count"),
            *(F.col("price").alias(name) for name in ("price_sum", "low", "high")),
        )
        merge_partial_aggregates(
            self.levels, merge_levels(tick_levels_df), merge_levels, batch
        )
        updated_levels_df = self.levels.read(
            self.levels.partitions_of(tick_levels_df)
        ).select(
            "*",
            trade_date("minute").alias("day"),
            F.expr("IF(low = high, low, price_sum / price_count) AS level"),
        )
        self.moments.upsert(
            filter_below_diagonal(
                pairwise_moments(updated_levels_df, ["day"], "minute", "level")
            )
        )
        correlations_df = correlations_from_moments(self.moments.read())
        self.published.overwrite(
            correlations_df.filter(F.col("sample_count") >= MIN_SAMPLES)
        )

    def read(self) -> DataFrame:
        return self.published.read()


# Views whose `update` accepts plain ticks, so an ingest job can feed them directly.
TICK_VIEWS: Mapping[str, Callable[[Warehouse], LiveView]] = {
    "chart": RebasedChart,
    "candles": MinuteCandles,
    "alerts": PriceAlerts,
    "bursts": TradeBursts,
    "correlations": MinuteCorrelations,
}
