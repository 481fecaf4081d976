"""Tests for replaying one high-volume synthetic order book across tasks and after failures."""

import json
import random

import pytest

from tests.builders import make_frames_df, make_frame_rows, make_ticker_json, to_frame
from tests.compare import collect_sorted
from tests.faults import InjectedFailure, interrupt_commit
from tests.probes import ReadCounter
from tickloom.feed.book_replay import best_quotes, simulate_fills
from tickloom.feed.books import book_entries
from tickloom.schemas import FRAMES_SCHEMA
from tickloom.sources.tables import Batch, Table
from tickloom.streaming.books import LiveOrderBooks


def generate_book_history():
    """Yield each frame's JSON payload with the resulting bids and asks, best price first."""
    rng, book = random.Random(0), {}
    for i in range(120):
        changes = [
            [rng.choice(["buy", "sell"]), rng.randint(1, 30), rng.randint(0, 2)]
        ] * 2
        frame = {"type": "l2update", "changes": changes}
        book |= {(side, price): size for side, price, size in changes}
        if i in (0, 39):
            frame, book = {"type": "snapshot"}, {}
        bids, asks = (
            sorted(
                (price, size)
                for (level_side, price), size in book.items()
                if level_side == side and size
            )
            for side in ("buy", "sell")
        )
        yield json.dumps({"product_id": "BTC-USD", **frame}), bids[::-1], asks


def test_quotes_are_written_exactly_once_across_batches_and_retries(spark, warehouse):
    payloads, *sides = zip(*generate_book_history())
    books = LiveOrderBooks(warehouse)
    batches = [
        books.prepare(make_frames_df(spark, payloads[start : start + 40], start))
        for start in (0, 40, 80)
    ]
    books.update(batches[0], Batch("stream", 0))
    with pytest.raises(InjectedFailure), interrupt_commit("book_levels"):
        books.update(batches[1], Batch("stream", 1))
    for batch_id in (1, 1, 2):
        books.update(batches[batch_id], Batch("stream", batch_id))

    best_levels = (
        [levels[0] if levels else (None, None) for levels in side] for side in sides
    )
    expected = [
        (n, 1, "BTC-USD", *bid, *ask) for n, (bid, ask) in enumerate(zip(*best_levels))
    ]
    assert collect_sorted(books.read()) == expected
    assert collect_sorted(books.latest()) == expected[-1:]


def test_buys_fill_at_lowest_asks_across_partitions(spark):
    payloads, expected = [], []
    for payload, _, asks in generate_book_history():
        payloads += [payload, make_ticker_json(last_size=4)]
        fill_prices = [price for price, size in asks for _ in range(size)][:4]
        expected.append(
            (
                len(payloads),
                len(fill_prices),
                sum(fill_prices) / len(fill_prices) if fill_prices else None,
            )
        )
    fills_df = simulate_fills(make_frames_df(spark, payloads))
    actual = collect_sorted(
        fills_df, "frame_id", "filled_size", "book_price", "spark_partition_id()"
    )
    assert [row[:3] for row in actual] == expected
    assert len({row[3] for row in actual}) > 1


def test_reads_stored_levels_once_and_skips_committed_batch(
    spark, warehouse, monkeypatch
):
    payloads = [payload for payload, *_ in generate_book_history()]
    books = LiveOrderBooks(warehouse)
    original_scan = Table.scan
    books.update(
        books.prepare(make_frames_df(spark, payloads[:20], 0)), Batch("stream", 0)
    )
    stored_count = books.levels.read().count()
    level_reads = ReadCounter(spark)
    frame_reads = ReadCounter(spark)
    monkeypatch.setattr(
        Table, "scan", lambda *args: level_reads.watch(original_scan(*args))
    )
    for _ in range(2):
        batch = books.prepare(
            frame_reads.watch(make_frames_df(spark, payloads[20:30], 20))
        )
        books.update(batch, Batch("stream", 1))
    assert (level_reads.rows, frame_reads.rows) == (stored_count, 10)


def test_books_spanning_partitions_are_identified_once(spark):
    entries_df = book_entries(
        make_frames_df(spark, [payload for payload, *_ in generate_book_history()])
    )
    entry_reads = ReadCounter(spark)
    assert len(best_quotes(entry_reads.watch(entries_df)).collect()) == 120
    # Five passes: count, sample, find books spanning partitions, find their levels, and replay.
    assert entry_reads.rows <= 5 * entries_df.count()


def test_book_state_survives_malformed_duplicate_and_empty_input(spark, warehouse):
    snapshot = json.dumps({"type": "snapshot", "product_id": "A"})
    update = json.dumps(
        {"type": "l2update", "product_id": "A", "changes": [["buy", 1, 2], []]}
    )
    batches = [
        make_frame_rows([update, None, ""]),
        make_frame_rows([snapshot], 4) * 2
        + make_frame_rows([snapshot], 5, connection_id=None),
        [],
        make_frame_rows([update], 6) * 2
        + make_frame_rows([update], 7, connection_id=None),
    ]
    books = LiveOrderBooks(warehouse)
    for batch_id, frames in enumerate(batches):
        books.update(
            books.prepare(to_frame(spark, frames, FRAMES_SCHEMA)),
            Batch("stream", batch_id),
        )
    assert collect_sorted(
        books.read(), "frame_id", "connection_id", "best_bid", "bid_size"
    ) == [
        (4, 1, None, None),
        (5, None, None, None),
        (6, 1, 1, 2),
        (7, None, 1, 2),
    ]
