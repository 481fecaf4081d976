"""Order books from the level2 channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.decode import decode_frames_of_type
from tickloom.functions.parsing import parse_number
from tickloom.operators import running
from tickloom.operators.lookup import join_large_lookup
from tickloom.operators.placement import with_column_once
from tickloom.operators.slices import Slices
from tickloom.sources.scratch import materialize

BOOK_KEY = ("connection_id", "product_id")


def final_books(frames: DataFrame) -> DataFrame:
    """Return each connection's final order books as side, depth_rank, price and size.

    Every entry overwrites its price level, so no ordered replay is needed. A level is active if
    its latest entry has a positive size and is no older than the book's latest snapshot. A book
    with no snapshot has unknown state and produces no rows.
    """
    latest_entries = (
        book_entries(frames)
        .groupBy(*BOOK_KEY, "side", "price")
        .agg(
            F.max("frame_id").alias("frame_id"),
            F.max_by("size", F.struct("frame_id", "place")).alias("size"),
            F.expr("max(frame_id) FILTER (WHERE type = 'snapshot') AS snapshot_id"),
        )
    )
    latest_entries = materialize(latest_entries, "book-levels")
    latest_snapshots = (
        latest_entries.filter("snapshot_id IS NOT NULL")
        .groupBy(*BOOK_KEY)
        .agg(F.max("snapshot_id").alias("start_id"))
    )
    levels = latest_entries.filter("side IS NOT NULL AND size > 0").withColumn(
        "remoteness", F.expr("IF(side = 'buy', -price, price)")
    )
    slices = Slices.fit(levels, [*BOOK_KEY, "side"], ["remoteness"])
    active_levels = join_large_lookup(levels, latest_snapshots, BOOK_KEY).filter(
        "frame_id >= start_id"
    )
    ranked = slices.scan(active_levels, depth_rank=running.row_number())
    return ranked.select(
        *BOOK_KEY, "side", F.col("depth_rank").cast("int"), "price", "size"
    )


def book_entries(frames: DataFrame) -> DataFrame:
    """Explode snapshots and updates into one row per entry.

    An invalid entry or an empty list produces a row with null side and price, so that an empty
    snapshot still resets its book.
    """
    decoded = decode_frames_of_type(
        frames,
        ["snapshot", "l2update"],
        {"product_id": "string"},
        ["bids", "asks", "changes"],
    ).filter("product_id IS NOT NULL")
    entry_lists_sql = """
        inline(IF(type = 'snapshot',
                  array(struct('buy' AS list_side, bids AS entries),
                        struct('sell' AS list_side, asks AS entries)),
                  array(struct(string(NULL) AS list_side, changes AS entries))))
    """
    frame_columns = [*BOOK_KEY, "frame_id", "type"]
    entries = decoded.selectExpr(*frame_columns, entry_lists_sql).select(
        *frame_columns,
        "list_side",
        F.posexplode_outer("entries").alias("place", "entry")
    )
    # Prepend the side to snapshot entries so that they match the layout of update entries.
    parts = F.expr("""
        concat(IF(list_side IS NULL, array(), array(list_side)), from_json(entry, 'array<string>'))
    """)
    parsed_columns = {
        "side": F.expr("get(parts, 0)"),
        "price": parse_number("get(parts, 1)"),
        "size": parse_number("get(parts, 2)"),
    }
    is_valid = F.expr(
        "side IN ('buy', 'sell') AND price IS NOT NULL AND size IS NOT NULL"
    )
    return (
        with_column_once(entries, "parts", parts)
        .withColumns(parsed_columns)
        .withColumns(
            {name: F.when(is_valid, F.col(name)) for name in ("side", "price")}
        )
        .select(*frame_columns, "place", "side", "price", "size")
    )
