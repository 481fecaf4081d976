"""Replay order books frame by frame to compute best quotes and simulate fills.

A book must be replayed in order, and the data is skewed: one book may hold a third of all frames.
Entries are therefore split into equal-sized slices. An aggregation computes the active levels at
each slice boundary, and each task replays its slice from that state.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickloom.feed.books import BOOK_KEY, book_entries
from tickloom.feed.decode import TICKER, decode_frames_of_type
from tickloom.operators.lookup import materialise_if_small
from tickloom.operators.slices import SLICE_COL, Slices
from tickloom.sources.scratch import materialize

# Entry type for restoring book state: a synthetic snapshot that sorts before all real frames.
RESTORED = "restored"
MIN_FRAME_ID = -(2**63)

_FRAME_KEY_SCHEMA = "frame_id long, connection_id long, product_id string"
QUOTES_SCHEMA = f"{_FRAME_KEY_SCHEMA}, best_bid double, bid_size double, best_ask double, ask_size double"
FILLS_SCHEMA = f"{_FRAME_KEY_SCHEMA}, side string, price double, last_size double, filled_size double, book_price double"


def best_quotes(entries: DataFrame) -> DataFrame:
    """Return the best bid and ask after each `book_entries` frame, from a book's first snapshot."""
    return _replay(entries, _get_top_of_book, QUOTES_SCHEMA)


def simulate_fills(frames: DataFrame) -> DataFrame:
    """Compute each trade's filled size and average fill price against the book at its arrival."""
    fields = {
        "product_id": "string",
        "side": "string",
        "price": "double",
        "last_size": "double",
    }
    trades = (
        decode_frames_of_type(frames, [TICKER], fields)
        .where(
            "product_id IS NOT NULL AND side IN ('buy', 'sell') AND price > 0 AND last_size > 0"
        )
        .selectExpr(
            *BOOK_KEY,
            "frame_id",
            "type",
            "0 AS place",
            "side",
            "price",
            "last_size AS size",
        )
    )
    return _replay(
        materialize(book_entries(frames).unionByName(trades), "entries"),
        _simulate_fill,
        FILLS_SCHEMA,
    )


def to_restore_entries(levels: DataFrame) -> DataFrame:
    """Convert price levels to restore entries. A row with a null side restores an empty book."""
    restore_columns = {
        "frame_id": F.lit(MIN_FRAME_ID),
        "type": F.lit(RESTORED),
        "place": F.lit(0),
    }
    return levels.withColumns(restore_columns)


class _BookSide:
    """Sorted price levels for one side of an order book."""

    def __init__(self, best_is_highest: bool) -> None:
        self._order = reversed if best_is_highest else iter
        self._prices: list[float] = []
        self._sizes: dict[float, float] = {}

    def set(self, price: float, size: float) -> None:
        if self._sizes.pop(price, None):
            del self._prices[bisect_left(self._prices, price)]
        if size > 0:
            self._sizes[price] = size
            insort(self._prices, price)

    def best_first(self) -> Iterator[tuple[float, float]]:
        return ((price, self._sizes[price]) for price in self._order(self._prices))


def _get_top_of_book(book: dict[str, _BookSide], kind: str, *_: object) -> tuple | None:
    bid, ask = (next(book[side].best_first(), (None, None)) for side in ("buy", "sell"))
    return None if kind == RESTORED else (*bid, *ask)


def _simulate_fill(
    book: dict[str, _BookSide], kind: str, side: str, price: float, size: float
) -> tuple | None:
    if kind != TICKER:
        return None
    filled = cost = 0.0
    for level_price, level_size in book[
        "sell" if side == "buy" else "buy"
    ].best_first():
        cost += level_price * min(level_size, size - filled)
        filled = min(filled + level_size, size)
        if filled == size:
            break
    return side, price, size, filled, cost / filled if filled else None


def _replay(entries: DataFrame, observe: Callable, schema_ddl: str) -> DataFrame:
    """Replay books, emitting the result of `observe` per frame. `entries` is read several times."""
    slices = Slices.fit(entries, BOOK_KEY, ["frame_id"])
    schema = StructType.fromDDL(schema_ddl)
    sliced_entries = slices.assign(entries)
    if slices.cuts:
        sliced_entries = sliced_entries.unionByName(
            _levels_at_slice_boundaries(sliced_entries)
        )
    return (
        slices.shuffle(sliced_entries)
        .sortWithinPartitions(*BOOK_KEY, "frame_id", "place")
        .select("frame_id", *BOOK_KEY, "type", "side", "price", "size")
        .mapInArrow(partial(_replay_slice, observe, to_arrow_type(schema)), schema)
    )


def _levels_at_slice_boundaries(sliced_entries: DataFrame) -> DataFrame:
    """Build restore entries for books that span a slice boundary (at most one per boundary)."""
    preceding_window = (
        Window.partitionBy(*BOOK_KEY)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    snapshot_id = F.when(F.col("type").isin("snapshot", RESTORED), F.col("frame_id"))
    spanning_books = materialise_if_small(
        sliced_entries.groupBy(*BOOK_KEY, SLICE_COL)
        .agg(F.max(snapshot_id).alias("start_id"))
        .withColumn("start_id", F.max("start_id").over(preceding_window))
        .withColumnRenamed(SLICE_COL, "into")
        .where("start_id IS NOT NULL")
    )
    level_key = [*BOOK_KEY, "side", "price"]
    active_levels = (
        sliced_entries.where((F.col("type") != TICKER) & F.isnotnull("side"))
        .join(F.broadcast(spanning_books), list(BOOK_KEY), "left_semi")
        .groupBy(*level_key, SLICE_COL)
        .agg(F.max(F.struct("frame_id", "place", "size")).alias("last"))
        .withColumn(
            "until",
            F.lead(SLICE_COL).over(Window.partitionBy(*level_key).orderBy(SLICE_COL)),
        )
        .join(F.broadcast(spanning_books), list(BOOK_KEY))
        .where(F.col("into").between(F.col(SLICE_COL) + 1, F.coalesce("until", "into")))
        .where("last.size > 0 AND last.frame_id >= start_id")
        .select(*level_key, "into", "last.size")
    )
    levels = active_levels.unionByName(
        spanning_books.drop("start_id"), allowMissingColumns=True
    )
    return to_restore_entries(levels.withColumnRenamed("into", SLICE_COL))


def _replay_slice(
    observe: Callable, row_type: pa.StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    results = _replay_entries(observe, entries)
    while rows := list(islice(results, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _replay_entries(observe: Callable, entries: Iterable[tuple]) -> Iterator[tuple]:
    for _, book_rows in groupby(entries, itemgetter(1, 2)):
        book = None
        for (*frame_key, kind), frame_rows in groupby(
            book_rows, itemgetter(0, 1, 2, 3)
        ):
            if kind in ("snapshot", RESTORED):
                book = {
                    "buy": _BookSide(best_is_highest=True),
                    "sell": _BookSide(best_is_highest=False),
                }
            if book is None:
                continue
            for *_, side, price, size in frame_rows:
                if side and kind != TICKER:
                    book[side].set(price, size)
            if result := observe(book, kind, side, price, size):
                yield *frame_key, *result
