"""Alignment of irregular price series to a shared set of anchor times.

A panel has a cell for every anchor time and product, often several times more cells than input
points. Building it from as-of joins would shuffle and sort every cell. Instead, only the points
are shuffled, once, into time slices. Each slice also receives every product's closest point on
either side, which makes it self-contained. The cells exist only as matrix blocks inside the
task, where they can be reduced immediately.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.slices import SLICE_COL, Slices

_CELLS_PER_BLOCK = 1_000_000
# A Python worker sorts its entire slice in memory and can't spill to disk.
_POINTS_PER_SLICE = 250_000


class Block(NamedTuple):
    """Consecutive anchor times, with matrices of one row per product and one column per time."""

    products: pa.Array
    times: np.ndarray
    matched_times: np.ndarray
    prices: np.ndarray


@dataclass(frozen=True)
class Panel:
    """The prices of all products, aligned to the anchor times.

    `points` has one row per product_id and time, with a price and an is_anchor flag that marks
    the anchor times. `slices` must be ordered by time only. Each cell uses the product's nearest
    point at any distance, with ties going to the earlier. With `past_only`, it uses the last
    point at or before its time instead, and the price is NaN before the product's first point.
    """

    points: DataFrame
    slices: Slices
    past_only: bool = False

    def reduce(
        self,
        reducer: Callable[[Block], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `reducer` to each block within its partition. Products are in code point order."""
        past_only = self.past_only

        def reduce_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if slice_batches := list(batches):
                for block in _iter_blocks(
                    pa.Table.from_batches(slice_batches), past_only
                ):
                    yield from reducer(block)

        sliced_df = self.slices.assign(
            self.points.select("product_id", "time", "price", "is_anchor")
        )
        padded_df = sliced_df.unionByName(
            _boundary_points(sliced_df, len(self.slices.cuts))
        )
        return (
            self.slices.shuffle(padded_df)
            .drop(SLICE_COL)
            .mapInArrow(reduce_slice, schema)
        )

    def cells(self) -> DataFrame:
        """Return the panel in long format: time, product_id, matched_time and price."""
        schema = "time timestamp_ntz, product_id string, matched_time timestamp_ntz, price double"
        return self.reduce(_to_long_format, schema)


def time_slices(points: DataFrame, row_bound: int) -> Slices:
    """Fit panel slices for at most `row_bound` points. Slice count, not size, grows with input."""
    return Slices.fit(points, [], ["time"], row_bound, _POINTS_PER_SLICE)


def prune_ticks_for_times(ticks: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Prune ticks without a shuffle, keeping all those needed for a panel at the sorted `anchors`.

    Between consecutive anchor times, only a product's first and last timestamps can match. A
    tick that is neither first nor last within its batch can't be first or last globally.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch["time"].to_numpy()
            codes = (
                batch["product_id"]
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
            group_keys = codes * (len(anchors) + 1) + anchors.searchsorted(times)
            _, first_idx, group_idx = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            min_times = times[first_idx]
            max_times = times[first_idx]
            np.minimum.at(min_times, group_idx, times)
            np.maximum.at(max_times, group_idx, times)
            yield batch.filter(
                (times == min_times[group_idx]) | (times == max_times[group_idx])
            )

    return ticks.mapInArrow(prune_batches, ticks.schema)


def _boundary_points(sliced_df: DataFrame, last_slice: int) -> DataFrame:
    """Return each product's last point before and first point after every slice."""
    endpoints = sliced_df.groupBy(SLICE_COL, "product_id").agg(
        F.expr("struct(min(time) AS time, min_by(price, time) AS price) AS first"),
        F.expr("struct(max(time) AS time, max_by(price, time) AS price) AS last"),
    )
    window = Window.partitionBy("product_id").orderBy(SLICE_COL)
    slice_id = F.col(SLICE_COL)
    # Replicate each endpoint to all slices up to the nearest one with points for that product.
    endpoint_targets = endpoints.select(
        "*",
        F.sequence(F.lag(slice_id, 1, 0).over(window), slice_id).alias("earlier"),
        F.sequence(slice_id, F.lead(slice_id, 1, last_slice).over(window)).alias(
            "later"
        ),
    ).selectExpr(
        SLICE_COL,
        "product_id",
        "stack(2, first, earlier, last, later) AS (point, targets)",
    )
    return (
        endpoint_targets.withColumn("target", F.explode("targets"))
        .filter(F.col("target") != slice_id)
        .selectExpr(
            "product_id", "point.*", "false AS is_anchor", f"target AS {SLICE_COL}"
        )
    )


def _iter_blocks(points: pa.Table, past_only: bool) -> Iterator[Block]:
    times = points["time"].to_numpy()
    prices = points["price"].to_numpy()
    all_anchors = np.unique(times[points["is_anchor"].to_numpy()])
    products = pc.unique(points["product_id"]).sort()
    codes = pc.index_in(points["product_id"], products).to_numpy()
    order = np.lexsort((times, codes))
    groups = np.split(order, np.cumsum(np.bincount(codes))[:-1])
    anchors_per_block = max(1, _CELLS_PER_BLOCK // len(products))
    for start in range(0, len(all_anchors), anchors_per_block):
        anchors = all_anchors[start : start + anchors_per_block]
        match_idx = np.stack(
            [idx[_match_indices(times[idx], anchors, past_only)] for idx in groups]
        )
        block = Block(products, anchors, times[match_idx], prices[match_idx])
        if past_only:
            block.prices[block.matched_times > anchors] = np.nan
        yield block


def _match_indices(
    times: np.ndarray, anchors: np.ndarray, past_only: bool
) -> np.ndarray:
    """Return the index of each anchor time's match in the sorted `times`."""
    after = np.searchsorted(times, anchors, side="right")
    before = np.maximum(after - 1, 0)
    if past_only:
        return before
    after = np.minimum(after, len(times) - 1)
    return np.where(times[after] - anchors < anchors - times[before], after, before)


def _to_long_format(block: Block) -> Iterator[pa.RecordBatch]:
    product_idx, time_idx = np.nonzero(~np.isnan(block.prices))
    yield pa.record_batch(
        {
            "time": block.times[time_idx],
            "product_id": block.products.take(product_idx),
            "matched_time": block.matched_times[product_idx, time_idx],
            "price": block.prices[product_idx, time_idx],
        }
    )
