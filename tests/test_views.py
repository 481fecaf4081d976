"""Streaming views incorporate late ticks and handle replayed batches idempotently."""

from pathlib import Path

import pytest

from tests.builders import at, make_staged_batch, make_staged_df, make_tick, to_frame
from tests.compare import collect_sorted
from tickloom.sources.tables import Batch
from tickloom.streaming import monitors, views
from tickloom.streaming.matching import NearestTimeJoin, union_tick_streams
from tickloom.streaming.replay import (
    write_ordered_waves,
    replay_into,
    split_into_hash_waves,
)
from tickloom.streaming.staged import DeduplicatingAppend, LateTickMonitor


def update_with_replay(view, *batches):
    """Apply each batch, replay the last one to simulate crash recovery, and read the view."""
    for batch_id in (*range(len(batches)), len(batches) - 1):
        view.update(batches[batch_id], Batch("stream", batch_id))
    return view.read()


def test_earlier_trade_rebases_entire_series(spark, warehouse):
    chart = update_with_replay(
        views.RebasedChart(warehouse),
        to_frame(spark, [make_tick("A", 5, 0, 10.0), make_tick("A", 7, 86_400, 30.0)]),
        to_frame(
            spark,
            [
                make_tick("A", 4, None, 5.0),
                make_tick("A", 6, 0.5, 20.0),
                make_tick("A", 8, 0),
            ],
        ),
    )
    assert collect_sorted(chart) == [
        ("A", at(0), 3, 15.0, 3.0),
        ("A", at(86_400), 1, 30.0, 6.0),
    ]


def test_late_tick_merges_bursts_across_midnight(spark, warehouse):
    bursts = update_with_replay(
        views.TradeBursts(warehouse),
        to_frame(
            spark,
            [
                make_tick("A", 1, -3, last_size=1.0),
                make_tick("A", 3, 1),
                make_tick("A", 4, 3.5),
            ],
        ),
        to_frame(spark, [make_tick("A", 2, -1, last_size=2.0)]),
    )
    assert collect_sorted(bursts) == [
        ("A", at(-3), at(1), 3, 3.0),
        ("A", at(3.5), at(3.5), 1, 0.0),
    ]


def test_late_tick_updates_minute_price_and_correlation(spark, warehouse):
    times = (0, 60, 86_400)
    prices = {"A": (1.0, 2.0, 3.0), "B": (2.0, 1.0, 6.0)}
    initial_ticks = [
        make_tick(p, t, t, price) for p in prices for t, price in zip(times, prices[p])
    ]
    pairs = update_with_replay(
        views.MinuteCorrelations(warehouse),
        to_frame(spark, initial_ticks),
        to_frame(spark, [make_tick("B", 61, 61, 7.0)]),
    )
    assert collect_sorted(pairs) == [("B", "A", 3, pytest.approx(1.0))]


def test_nearest_time_join_handles_late_ticks_on_either_side(spark, warehouse):
    def make_batch(left, right):
        return union_tick_streams(
            to_frame(
                spark, [make_tick("L", seconds, seconds, 1.0) for seconds in left]
            ),
            to_frame(
                spark, [make_tick("R", 0, seconds, price) for seconds, price in right]
            ),
        )

    view = NearestTimeJoin(warehouse, tolerance_s=10)
    matches = update_with_replay(
        view,
        make_batch(left=[1, 100, 200, 300], right=[(5, 1.0), (100, 2.0), (400, 3.0)]),
        make_batch(
            left=[410], right=[(-3, 4.0), (100, 6.0), (210, 7.0), (310.000001, 8.0)]
        ),
    )
    assert collect_sorted(matches, "trade_id", "matched_time", "matched_price") == [
        (1, at(-3), 4.0),
        (100, at(100), 4.0),
        (200, at(210), 7.0),
        (300, None, None),
        (410, at(400), 3.0),
    ]
    assert collect_sorted(view.matches.read().filter("revision > 0"), "trade_id") == [
        (1,),
        (100,),
        (200,),
    ]


def test_only_ticks_near_new_right_ticks_are_reprocessed(spark, warehouse):
    view = NearestTimeJoin(warehouse, tolerance_s=10)
    left = to_frame(
        spark, [make_tick("L", seconds, seconds, 1.0) for seconds in range(0, 3000, 5)]
    )
    view.update(union_tick_streams(left, left.limit(0)), Batch("stream"))
    right = to_frame(spark, [make_tick("R", 1, 100, 1.0), make_tick("R", 2, 2900, 1.0)])
    candidates = collect_sorted(view.near(view.matches, right), "trade_id")
    distances = [
        min(abs(seconds - 100), abs(seconds - 2900)) for (seconds,) in candidates
    ]
    assert sum(distance <= 10 for distance in distances) == 10 and max(distances) < 20


def test_alerts_are_stateless_span_midnight_and_ignore_replayed_batches(
    spark, warehouse
):
    view = views.PriceAlerts(warehouse)
    batches = (
        [make_tick("A", 1, 239, 100.0)],
        [make_tick("A", 2, -1, 110.0)],
        [make_tick("A", 3, 180, 120.0)],
    )
    alerts = update_with_replay(view, *(to_frame(spark, ticks) for ticks in batches))
    first, *rest = collect_sorted(alerts, "window_start", "tick_count")
    assert (first, rest) == ((at(-60), 3), [(at(60 * n), 2) for n in range(4)])
    assert view.state_partitions is None


def test_lateness_is_measured_against_earlier_flushes_only(spark, warehouse):
    view = LateTickMonitor(warehouse, allowance_s=10)
    late_ticks = update_with_replay(
        view,
        make_staged_df(
            spark, make_staged_batch(1, make_tick("A", 1, 100), make_tick("A", 2, 0))
        ),
        make_staged_df(
            spark,
            make_staged_batch(
                2,
                make_tick("A", 3, 90),
                make_tick(None, 4, 89),
                make_tick("A", 5, 500),
                make_tick("A", 6),
            ),
            make_staged_batch(3, make_tick("B", 7, 100)),
        ),
    )
    assert collect_sorted(late_ticks, "trade_id", "high_mark") == [
        (4, at(100)),
        (7, at(500)),
    ]
    assert view.passed.read().count() == 7


def test_deduplicating_append_logs_each_inserted_trade_once(spark, warehouse):
    warehouse.ticks().append(to_frame(spark, [make_tick("A", 1)]))
    inserted = update_with_replay(
        DeduplicatingAppend(warehouse),
        make_staged_df(
            spark, make_staged_batch(1, make_tick("A", 1), make_tick("A", 2))
        ),
        make_staged_df(
            spark,
            make_staged_batch(
                2, make_tick("A", 2), make_tick("A", 3), make_tick("A", None)
            ),
        ),
    )
    assert collect_sorted(inserted, "batch_id", "trade_id") == [(1, 2), (2, 3)]
    assert collect_sorted(warehouse.ticks().read(), "trade_id") == [(1,), (2,), (3,)]


def test_ticker_board_keeps_highest_trade_id_across_restart(spark, warehouse):
    waves = [
        to_frame(
            spark, [make_tick("A", 2, 9, None, best_bid=1.0), make_tick("B", 1, 0, 1.0)]
        ),
        to_frame(
            spark,
            [
                make_tick("A", 1, 10, 5.0, best_ask=2.0),
                make_tick("B", 2, 1, 3.0, open_24h=2.0),
            ],
        ),
    ]
    board = replay_into(
        monitors.TickerBoard(warehouse), waves, warehouse.path("replay")
    )
    assert collect_sorted(board) == [
        ("A", 2, at(9), None, 1.0, None, None, 2),
        ("B", 2, at(1), 3.0, None, None, 1.5, 2),
    ]
    state_store_dirs = Path(warehouse.path("replay")).glob("checkpoint/state/0/[0-9]*")
    assert len(list(state_store_dirs)) == monitors.TickerBoard.state_partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_late_ticks_trigger_alerts_and_update_them_in_place(spark, warehouse):
    waves = [
        to_frame(
            spark,
            [
                make_tick("A", 1, 0, 100.0),
                make_tick("A", 3, 240, 103.0),
                make_tick("A", 9, 9e4, 1.0),
            ],
        ),
        to_frame(spark, [make_tick("A", 2, 299, 102.0), make_tick("A", 4, 480, 100.0)]),
    ]
    alerts = replay_into(views.PriceAlerts(warehouse), waves, warehouse.path("replay"))
    assert collect_sorted(alerts) == [
        ("A", at(0), 100.0, 103.0, 3),
        ("A", at(240), 100.0, 103.0, 3),
    ]


def test_waves_contain_each_row_once_and_ordered_waves_do_not_split_ties(
    spark, tmp_path
):
    df = spark.range(100).selectExpr("id div 7 AS flush", "id")
    hash_waves = [collect_sorted(wave) for wave in split_into_hash_waves(df, ["id"], 3)]
    ordered_waves = []
    landing_dir = str(tmp_path / "landing")
    for _ in write_ordered_waves(df, "flush", landing_dir, max_rows=20, ties=True):
        ordered_waves.append(
            collect_sorted(spark.read.parquet(landing_dir))[
                sum(map(len, ordered_waves)) :
            ]
        )
    assert all(hash_waves) and len(hash_waves) == 3 and len(ordered_waves) == 4
    assert sorted(row for wave in hash_waves for row in wave) == collect_sorted(df)
    assert [row for wave in ordered_waves for row in wave] == collect_sorted(df)
    assert all(
        wave[-1][0] < next_wave[0][0]
        for wave, next_wave in zip(ordered_waves, ordered_waves[1:])
    )
