"""Expire old ticks by downsampling them to per-second mean prices."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.prices import nearest_second
from tickloom.functions.times import time_literal
from tickloom.schemas import TICK_KEY
from tickloom.sources.tables import Batch, partition_by_date
from tickloom.sources.warehouse import Warehouse

_WRITER = "retention"


class TickHistory:
    """A warehouse's tick table combined with per-second aggregates of its expired ticks.

    Each expiry run has a batch number. Its aggregates are written first, but become visible only
    when the tick table records that number in the same commit that deletes the ticks. Ticks are
    therefore never missing or double-counted.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.ticks = warehouse.ticks()
        self.seconds = warehouse.table(
            "expired_seconds",
            "product_id string, time_s timestamp_ntz, trade_id long, tick_count long,"
            " price_sum double, price_count long, expiry long",
            key=["product_id", "time_s", "expiry"],
            layout=partition_by_date("time_s"),
        )

    def expire(self, cutoff: datetime, grace_s: float = 0) -> None:
        """Replace ticks whose nearest second is before `cutoff` (UTC) with per-second aggregates.

        The table is then vacuumed, which deletes unused files written by this process. Files from
        earlier runs remain and can be listed with the tick table's `unused_files`.
        """
        batch = Batch(_WRITER, self.ticks.version().batches.get(_WRITER, -1) + 1)
        # The first predicate is implied by the second, but lets the scan skip newer row groups.
        pushdown_filter = F.col("time") < time_literal(cutoff + timedelta(seconds=1))
        is_expired = pushdown_filter & (nearest_second() < time_literal(cutoff))
        aggregates = (
            self.ticks.read()
            .filter(is_expired)
            .groupBy("product_id", nearest_second())
            .agg(
                F.min("trade_id").alias("trade_id"),
                F.count("*").alias("tick_count"),
                F.sum("price").alias("price_sum"),
                F.count("price").alias("price_count"),
            )
        )
        self.seconds.delete(F.col("expiry") >= batch.number)
        self.seconds.append(aggregates.withColumn("expiry", F.lit(batch.number)))
        self.ticks.delete(is_expired, batch)
        self.ticks.vacuum(grace_s)

    def read(self) -> DataFrame:
        """Return retained ticks (tier 'tick') and downsampled expired ticks (tier 'second')."""
        version = self.ticks.version()
        downsampled = (
            self.seconds.read()
            .filter(F.col("expiry") <= version.batches.get(_WRITER, -1))
            .groupBy("product_id", F.col("time_s").alias("time"))
            .agg(
                F.min("trade_id").alias("trade_id"),
                F.lit("second").alias("tier"),
                F.sum("tick_count").alias("tick_count"),
                F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("price"),
            )
        )
        tick_exprs = (*TICK_KEY, "'tick' AS tier", "time", "1L AS tick_count", "price")
        return (
            self.ticks.scan(version.segments)
            .selectExpr(*tick_exprs)
            .unionByName(downsampled)
        )
