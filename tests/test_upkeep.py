"""Gap repair and tick expiry are idempotent and safe to retry after an interruption."""

from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import at, make_tick, make_ticker_json, to_frame
from tests.compare import collect_sorted
from tests.faults import InjectedFailure, interrupt_commit
from tests.probes import ReadCounter
from tickloom.analytics.quality import missing_trade_ids
from tickloom.jobs import repair
from tickloom.jobs.backfill import archive_quarantine_table
from tickloom.jobs.retention import TickHistory
from tickloom.sources.tables import Table


def test_repair_fills_only_gaps_and_is_idempotent(spark, warehouse, tmp_path):
    warehouse.ticks().append(
        to_frame(spark, [make_tick("BTC-USD", n, 0, 1.0) for n in (2, 7)])
    )
    # Synthetic archive: one stored trade, two outside the stored ID range, two versions of a
    # missing trade, and a truncated line.
    lines = [make_ticker_json(trade_id=n, price=5) for n in (1, 2, 4, 8)]
    lines += [make_ticker_json(trade_id=4, sequence=1, price=6), "{"]
    (archive := tmp_path / "archive.txt").write_text("\n".join(lines))
    with pytest.raises(InjectedFailure), interrupt_commit("ticks"):
        repair.fill_gaps(warehouse, str(archive))
    for _ in range(2):
        repair.fill_gaps(warehouse, str(archive))

    assert collect_sorted(warehouse.ticks().read(), "trade_id", "price") == [
        (2, 1),
        (4, 6),
        (7, 1),
    ]
    assert collect_sorted(
        repair.gap_report(warehouse), "first_id", "id_count", "status", "price"
    ) == [
        (3, 1, "missing", None),
        (4, 1, "filled", 6),
        (5, 2, "missing", None),
    ]
    assert archive_quarantine_table(warehouse).read().count() == 1


def test_repair_skips_empty_table_comparison_and_empty_writes(
    spark, warehouse, tmp_path
):
    stored = to_frame(spark, [make_tick("BTC-USD", n) for n in (1, 3)])
    warehouse.ticks().append(stored)
    # Synthetic archive: the missing trade and a truncated line, both duplicated.
    (archive := tmp_path / "archive.txt").write_text(
        "\n".join([make_ticker_json(trade_id=2), "{"] * 2)
    )
    with patch.object(type(stored), "exceptAll", side_effect=AssertionError):
        repair.fill_gaps(warehouse, str(archive))
    with patch.object(Table, "write", side_effect=AssertionError):
        repair.fill_gaps(warehouse, str(archive))
    assert collect_sorted(warehouse.ticks().read(), "trade_id") == [(1,), (2,), (3,)]
    assert (
        collect_sorted(archive_quarantine_table(warehouse).read())
        == [("{", "malformed")] * 2
    )


def test_gap_detection_scans_ticks_twice(spark):
    read_counter = ReadCounter(spark)
    ticks = to_frame(spark, [make_tick("A", n**3) for n in range(1, 101)])
    assert len(missing_trade_ids(read_counter.watch(ticks)).collect()) == 99
    assert read_counter.rows == 200


def test_gap_detection_handles_edge_case_ids(spark):
    boundary_ids = {
        s * 2**bits + n for s in (1, -1) for bits in range(12, 18) for n in (-1, 0, 2)
    }
    ids = sorted({-(2**63), -2, 0, 1, 2**40 + 1, 2**63 - 2, *boundary_ids})
    seconds = {trade_id: n if n % 4 else None for n, trade_id in enumerate(ids)}
    products = ("A", "", None)
    ticks = [
        make_tick(product, n, seconds.get(n))
        for product in products
        for n in (*ids, None)
    ] * 2
    gaps = missing_trade_ids(to_frame(spark, [*ticks, make_tick("ALONE", 5)])).collect()
    expected = [
        (
            product,
            low + 1,
            high - 1,
            high - low - 1,
            at(seconds[low]),
            at(seconds[high]),
        )
        for product in products
        for low, high in pairwise(ids)
        if low + 1 < high
    ]
    assert sorted(map(tuple, gaps), key=repr) == sorted(expected, key=repr)
    assert missing_trade_ids(to_frame(spark, [])).isEmpty()


def test_expiry_counts_each_tick_once_and_deletes_expired_files(spark, warehouse):
    history = TickHistory(warehouse)
    ticks = [
        make_tick("A", 1, 0, 2.0),
        make_tick("A", 2, 0.5),
        make_tick("A", 3, 1.5, 9.0),
        make_tick("A", 4),
    ]
    history.ticks.append(to_frame(spark, ticks), write_size=2)
    with pytest.raises(InjectedFailure), interrupt_commit("ticks"):
        history.expire(at(100))
    assert collect_sorted(history.read(), "tier") == [("tick",)] * 4

    history.expire(at(1))
    history.ticks.append(to_frame(spark, [make_tick("A", 0, 0.2, 4.0)]))
    for _ in range(2):
        history.expire(at(2))
    assert collect_sorted(history.read()) == [
        ("A", 0, "second", at(0), 3, 3.0),
        ("A", 3, "tick", at(1.5), 1, 9.0),
        ("A", 4, "tick", None, 1, None),
    ]
    assert len(list(Path(history.ticks.location).rglob("*.parquet"))) == 1
