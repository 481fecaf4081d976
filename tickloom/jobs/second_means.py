"""Materialized view of rebased per-second mean prices, refreshed incrementally for late data."""

from pyspark.sql import DataFrame

from tickloom.analytics import prices
from tickloom.feed import constraints
from tickloom.functions.ticks import has_time
from tickloom.jobs.loading import select_new_ticks, quarantine_table
from tickloom.operators.lookup import broadcast_if_small
from tickloom.operators.ranges import time_range_filter, time_ranges
from tickloom.schemas import TICK_KEY
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import partition_by_date
from tickloom.sources.warehouse import Warehouse

_MEANS_KEY = ["time_s", "product_id"]
_INPUT_COLUMNS = (*TICK_KEY, "time", "price")
_MEANS_SCHEMA = "product_id string, time_s timestamp_ntz, tick_count long, price double, price_norm double"
_MAX_REVISED_SHARE = 0.25


class SecondMeansView:
    """Per-second mean prices for a warehouse's tick table, and the baselines used to rebase them.

    Late ticks span many days, so revised rows go to a small separate table that overrides the
    main table. They are merged into it once they exceed a quarter of its row count.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.ticks = warehouse.ticks()
        self.refused = quarantine_table(warehouse)
        self.means = warehouse.table(
            "second_means", _MEANS_SCHEMA, _MEANS_KEY, partition_by_date("time_s")
        )
        self.revised = warehouse.table(
            "revised_second_means", _MEANS_SCHEMA, _MEANS_KEY
        )
        self.baselines = warehouse.table(
            "baselines",
            "product_id string, trade_id bigint, price_earliest double",
            ["product_id"],
        )

    def build(self) -> None:
        """Compute the means and baselines from all stored ticks."""
        ticks = self.ticks.read()
        self.baselines.overwrite(prices.baselines(ticks))
        self.means.overwrite(
            prices.rebase(prices.mean_prices_by_second(ticks), self.baselines.read())
        )
        self.revised.clear()

    def refresh(self, staged: DataFrame) -> None:
        """Append new staged ticks and recompute only the affected means.

        This covers seconds with new ticks and all rows of products with a new earliest trade.
        Ticks are appended last, so retrying an interrupted refresh still treats them as new.
        """
        self.refused.append_missing(constraints.refused(staged))
        new_ticks = materialize(select_new_ticks(self.ticks, staged), "added-ticks")
        if not new_ticks.isEmpty():
            self._revise(new_ticks)
            self.ticks.append(new_ticks)
            if (
                self.revised.read().count()
                > _MAX_REVISED_SHARE * self.means.read().count()
            ):
                self.means.upsert(self.revised.read())
                self.revised.clear()

    def read(self) -> DataFrame:
        """Return the current means, with revised rows overriding the main table."""
        revised = self.revised.read()
        return revised.unionByName(
            self.means.read().join(revised, _MEANS_KEY, "left_anti")
        )

    def _revise(self, new_ticks: DataFrame) -> None:
        stored_baselines = self.baselines.read()
        changed_baselines = broadcast_if_small(
            prices.baselines(new_ticks)
            .join(
                stored_baselines.selectExpr("product_id", "trade_id AS known_id"),
                "product_id",
                "left",
            )
            .filter("known_id IS NULL OR trade_id < known_id")
            .select(*stored_baselines.columns)
        )
        merged_baselines = stored_baselines.join(
            changed_baselines, "product_id", "left_anti"
        ).unionByName(changed_baselines)

        new_tick_seconds = new_ticks.filter(has_time()).select(
            "product_id", prices.nearest_second()
        )
        affected_keys = broadcast_if_small(new_tick_seconds.distinct())
        existing_ticks = (
            self.ticks.read()
            .filter(time_range_filter("time", time_ranges(new_ticks, margin_s=1)))
            .select(*_INPUT_COLUMNS, prices.nearest_second())
            .join(affected_keys, _MEANS_KEY, "left_semi")
        )
        recomputed = prices.mean_prices_by_second(
            existing_ticks.select(*_INPUT_COLUMNS).union(
                new_ticks.select(*_INPUT_COLUMNS)
            )
        )
        means_to_rebase = (
            self.read()
            .drop("price_norm")
            .join(changed_baselines, "product_id", "left_semi")
            .join(affected_keys, _MEANS_KEY, "left_anti")
        )
        self.revised.upsert(
            prices.rebase(recomputed.unionByName(means_to_rebase), merged_baselines)
        )
        self.baselines.overwrite(merged_baselines)
