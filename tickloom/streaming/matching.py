"""A nearest-time join of two live streams, either of which may lag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import has_time_and_price
from tickloom.functions.times import DAY, period_number, to_micros
from tickloom.operators.asof import asof_join
from tickloom.operators.lookup import join_lookup
from tickloom.operators.placement import cached
from tickloom.operators.ranges import Range, time_range_filter, time_ranges
from tickloom.schemas import TICK_KEY
from tickloom.sources.tables import Batch, Table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.views import LiveView

_TICK_COLUMNS = (*TICK_KEY, "time", "price")
_TICK_SCHEMA = "product_id string, trade_id bigint, time timestamp_ntz, price double, revision bigint"
_MATCH_SCHEMA = f"{_TICK_SCHEMA}, matched_time timestamp_ntz, matched_price double"
_PARTITION_BY_DAY = {"day": "unix_date(CAST(time AS DATE))"}
_BUCKET_EXPR = "trade_id & 7"
_MICROSECOND_S = 1e-6


def union_tick_streams(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both streams' ticks that have a time and price, tagged by side for `NearestTimeJoin`."""

    def tag_side(ticks: DataFrame, is_right: bool) -> DataFrame:
        return ticks.filter(has_time_and_price()).select(
            *_TICK_COLUMNS, F.lit(is_right).alias("is_right")
        )

    return tag_side(left, False).unionByName(tag_side(right, True))


class NearestTimeJoin(LiveView):
    """Joins each left tick to the right-side price nearest in time, within `tolerance_s`.

    A stream-stream join would need a watermark and would drop late data. Instead, each left tick
    is matched immediately against the right ticks seen so far (revision 0), and revised whenever
    a new right tick changes its match. Matches are append-only; reads return the latest revision.
    """

    def __init__(self, warehouse: Warehouse, tolerance_s: float = 10) -> None:
        self.tolerance_s = tolerance_s
        key = ["time", *TICK_KEY, "revision"]
        self.right = warehouse.table(
            "right_ticks", _TICK_SCHEMA, key, _PARTITION_BY_DAY, _BUCKET_EXPR
        )
        self.matches = warehouse.table(
            "nearest_matches", _MATCH_SCHEMA, key, _PARTITION_BY_DAY, _BUCKET_EXPR
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        base = self.matches.version()
        if base.has(batch):
            return
        revision_expr = f"{base.number} AS revision"
        new_right = batch_df.filter("is_right").selectExpr(
            *_TICK_COLUMNS, revision_expr
        )
        self.right.append(new_right, batch)

        left = batch_df.filter("NOT is_right").selectExpr(
            *_TICK_COLUMNS, "0 AS revision"
        )
        if base.segments:
            ticks_to_rematch = self.near(self.matches, new_right).filter("revision = 0")
            left = left.union(
                ticks_to_rematch.selectExpr(*_TICK_COLUMNS, revision_expr)
            )
        right_aggs = {
            "matched_price": F.avg("price"),
            "last_changed": F.max("revision"),
        }
        with cached(left), cached(self.near(self.right, left)) as right:
            matched = asof_join(left, right, right_aggs, tolerance_s=self.tolerance_s)
            self.matches.append(matched.filter("revision IN (0, last_changed)"), batch)

    def near(self, table: Table, ticks: DataFrame) -> DataFrame:
        """Return all rows within the tolerance of any tick, and none beyond twice the tolerance."""
        period = period_number("time", max(self.tolerance_s, _MICROSECOND_S))
        candidate_periods = (
            ticks.select(period.alias("period"))
            .distinct()
            .selectExpr("explode(sequence(period - 1, period + 1)) AS period")
        )
        existing = _read_time_ranges(table, time_ranges(ticks, self.tolerance_s))
        return join_lookup(
            existing.withColumn("period", period),
            candidate_periods,
            ["period"],
            "left_semi",
        )

    def read(self) -> DataFrame:
        value_columns = ("time", "price", "matched_time", "matched_price")
        latest_values = (
            F.max_by(name, "revision").alias(name) for name in value_columns
        )
        return self.matches.read().groupBy(*TICK_KEY).agg(*latest_values)


def _read_time_ranges(table: Table, ranges: Sequence[Range]) -> DataFrame:
    """Read a superset of the rows in the time ranges, scanning only overlapping day partitions."""
    micros_per_day = to_micros(DAY)
    day_partitions = {
        str(day)
        for start, end in ranges
        for day in range(start // micros_per_day, end // micros_per_day + 1)
    }
    return table.read(day_partitions).filter(time_range_filter("time", ranges))
