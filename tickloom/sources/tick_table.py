"""The Parquet tick table, unique on (product_id, trade_id)."""

import re
from collections.abc import Collection
from datetime import date
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import matches_products_and_dates
from tickloom.operators.lookup import fits_broadcast
from tickloom.operators.ranges import range_filter
from tickloom.schemas import MATCH_KEY
from tickloom.session import override_setting
from tickloom.sources.tables import (
    PartitionSpec,
    Table,
    partition_by_date,
    get_partition_value,
)

# Partitioning by key makes a trade's location independent of its timestamp, so a lookup or update
# touches one partition. Ids increase with time, so time filters still skip row groups.
# Block numbers wrap around, which bounds the partition count for any range of ids.
PARTITION_BY_KEY: PartitionSpec = {"id_block": "shiftright(trade_id, 24) & 65535"}

# For tables queried by product and date. Product ids that aren't path-safe are hex-encoded.
_SAFE_PRODUCT_ID_PATTERN = "[A-Z0-9-]+"
PARTITION_BY_PRODUCT_AND_DATE: PartitionSpec = {
    "product": rf"IF(product_id RLIKE r'^{_SAFE_PRODUCT_ID_PATTERN}\z', product_id, '_' || hex(product_id))",
    **partition_by_date("time"),
}

# Id ranges are bucketed round-robin, so a high-volume product is written by many tasks and a
# low-volume product by one.
TRADE_ID_BUCKET_EXPR = "shiftright(trade_id, 15) & 15"

# Id ranges are collected per product hash bucket, so unexpected product ids can't inflate the
# number of ranges.
_PRODUCT_GROUPS = 64

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TickStore(Protocol):
    """The storage interface required to load ticks."""

    def reset(self) -> Self:
        """Drop the table and recreate it empty."""

    def around(self, ticks: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose key appears in `ticks`."""

    def append(self, df: DataFrame, *, write_size: int | None = None) -> None:
        """Append rows with new, distinct keys, in writes of at most `write_size` rows."""


class TickTable(Table):
    """A table of the 15 tick columns. The first partition column must depend only on the key."""

    def select(
        self,
        products: Collection[str] | None = None,
        dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read ticks for the given products and UTC dates. None disables that filter.

        If the table is partitioned by product and date, other partitions are pruned before listing.
        """
        segments = self.version().segments
        for column, values, format_value in (
            ("product", products, _product_partition_value),
            ("trade_date", dates, str),
        ):
            if values is not None and column in self.layout:
                partition_values = set(map(format_value, values))
                segments = [
                    segment
                    for segment in segments
                    if get_partition_value(segment, column) in partition_values
                ]
        return self.scan(segments).filter(matches_products_and_dates(products, dates))

    def around(self, ticks: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose key appears in `ticks`.

        Only the trade id ranges covered by `ticks` are read. A small batch also filters the scan
        with a broadcast semi join, so very little is shuffled even if its keys are scattered.
        """
        version = self.version()
        if not version.segments:
            return self.scan(())
        product_bucket = F.expr(f"pmod(hash(product_id), {_PRODUCT_GROUPS})")
        range_aggs = (
            "min(trade_id) AS low",
            "max(trade_id) AS high",
            "count(*) AS size",
        )
        partition = self.partition_value().alias("partition")
        id_ranges = (
            ticks.groupBy(partition, product_bucket)
            .agg(*map(F.expr, range_aggs))
            .collect()
        )
        in_range = range_filter("trade_id", [(row.low, row.high) for row in id_ranges])
        segments = version.segments_of({row.partition for row in id_ranges})
        parallelism = self.spark.sparkContext.defaultParallelism
        # By default, every batch would launch one listing task per folder from earlier batches.
        with override_setting(self.spark, _LISTING_TASKS_SETTING, parallelism):
            existing = self.scan(segments).filter(in_range)
        if not fits_broadcast(self.spark, sum(row.size for row in id_ranges)):
            return existing
        return existing.join(
            F.broadcast(ticks.select(*MATCH_KEY)), list(MATCH_KEY), "left_semi"
        )


def filter_new_ticks(ticks: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ticks whose key isn't in `existing`."""
    return ticks.join(existing, list(MATCH_KEY), "left_anti").select(*ticks.columns)


def _product_partition_value(product: str) -> str:
    return (
        product
        if re.fullmatch(_SAFE_PRODUCT_ID_PATTERN, product)
        else f"_{product.encode().hex().upper()}"
    )
