"""Live views over typed batches from an ingester's buffer, which arrive in batch_id order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed import constraints
from tickloom.functions.times import (
    MINUTE,
    epoch_micros,
    micros_between,
    time_sql,
    to_micros,
)
from tickloom.jobs.loading import select_new_ticks, quarantine_table
from tickloom.operators import running
from tickloom.operators.placement import cached
from tickloom.operators.slices import Slices
from tickloom.schemas import STAGED_TICKS_SCHEMA, TICK_FIELDS, TICK_KEY, schema_of
from tickloom.sources.tables import Batch
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.views import LiveView


class DeduplicatingAppend(LiveView):
    """Appends staged ticks with new keys to the tick table; `read` returns the inserted rows."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.ticks = warehouse.ticks()
        self.refused = quarantine_table(warehouse)
        self.added = warehouse.table(
            "added_ticks", schema_of({"batch_id": "long", **TICK_FIELDS})
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        self.refused.append(constraints.refused(batch_df), batch)
        with cached(select_new_ticks(self.ticks, batch_df)) as new_ticks_df:
            self.added.append(new_ticks_df, batch)
            self.ticks.append(new_ticks_df)

    def read(self) -> DataFrame:
        return self.added.read()


class LateTickMonitor(LiveView):
    """Passes all rows through and reports those far behind the high watermark of earlier flushes.

    It shows what a watermark of `allowance_s` would drop, without dropping anything.
    """

    def __init__(self, warehouse: Warehouse, allowance_s: float = 10 * MINUTE) -> None:
        self.allowance_s = allowance_s
        self.passed = warehouse.table("passed_ticks", STAGED_TICKS_SCHEMA)
        self.progress = warehouse.table("progress", "high_mark timestamp_ntz")
        self.late = warehouse.table(
            "late_ticks",
            "batch_id bigint, product_id string, trade_id bigint, time timestamp_ntz,"
            " high_mark timestamp_ntz, behind_us bigint",
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        watermark_row = (
            self.progress.read().dropna().select(epoch_micros("high_mark")).first()
        )
        previous_watermark = F.expr(
            time_sql(watermark_row[0]) if watermark_row else "NULL"
        )
        late_df = (
            _with_high_watermark(batch_df)
            .withColumn("high_mark", F.greatest("high_mark", previous_watermark))
            .withColumn("behind_us", micros_between("time", "high_mark"))
            .filter(F.col("behind_us") > to_micros(self.allowance_s))
        )
        self.passed.append(batch_df, batch)
        self.late.append(late_df, batch)
        self.progress.overwrite(
            batch_df.agg(
                F.greatest(F.max("time"), previous_watermark).alias("high_mark")
            )
        )

    def read(self) -> DataFrame:
        return self.late.read()


def _with_high_watermark(staged_df: DataFrame) -> DataFrame:
    """Return timestamped rows with `high_mark`, the maximum time of lower batch_ids in the input.

    Each flush gets a sentinel row holding its maximum time. The sentinel sorts after the flush's
    own rows, so it only affects later flushes.
    """
    timestamped_df = staged_df.filter("time IS NOT NULL").select(
        "batch_id", *TICK_KEY, "time", F.lit(False).alias("closes")
    )
    sentinels_df = timestamped_df.groupBy("batch_id").agg(
        F.max("time").alias("time"), F.lit(True).alias("closes")
    )
    return (
        Slices.fit(timestamped_df, [], ["batch_id", "closes", "time", "trade_id"])
        .scan(
            timestamped_df.unionByName(sentinels_df, allowMissingColumns=True),
            high_mark=running.highest(F.when(F.col("closes"), F.col("time"))),
        )
        .filter("NOT closes")
    )
