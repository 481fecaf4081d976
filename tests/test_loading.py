"""Tests for batch load idempotency and failure recovery."""

from pathlib import Path

import pytest

from tests.builders import (
    at,
    make_staged_batch,
    make_staged_df,
    make_tick,
    make_ticker_json,
    to_frame,
)
from tests.compare import collect_sorted
from tests.faults import InjectedFailure, interrupt_commit
from tickloom.feed.constraints import DuplicateKeyError
from tickloom.jobs import loading
from tickloom.jobs.backfill import backfill, archive_quarantine_table
from tickloom.jobs.second_means import SecondMeansView
from tickloom.sources.tables import Batch


@pytest.fixture
def filled(spark, warehouse):
    existing_ticks = [
        make_tick("A", 5, 0, 10.0),
        make_tick("A", 6, 86_400, 20.0),
        make_tick("B", 5, 172_800, 4.0),
    ]
    warehouse.ticks().append(to_frame(spark, existing_ticks))
    return warehouse


@pytest.fixture
def staged(spark):
    return make_staged_df(
        spark,
        make_staged_batch(
            1,
            make_tick("A", 5, 0, 11.0),
            make_tick("A", 4, 0.2, 40.0, sequence=9),
            make_tick("A", None),
        ),
        make_staged_batch(
            2, make_tick("A", 4, 0.2, None, sequence=1), make_tick("B", 5, 172_800, 4.0)
        ),
    )


def read_product_a_prices(warehouse):
    return collect_sorted(
        warehouse.ticks().read().filter("product_id = 'A'"), "trade_id", "price"
    )


def test_append_preserves_existing_rows_and_prefers_earliest_batch(filled, staged):
    for _ in range(2):
        loading.append_staged(filled, staged)
        assert read_product_a_prices(filled) == [(4, 40), (5, 10), (6, 20)]
    quarantined_df = loading.quarantine_table(filled).read()
    assert collect_sorted(quarantined_df, "batch_id", "bad_column", "reason") == [
        (1, "trade_id", "missing_key")
    ]


def test_append_rerun_quarantines_only_new_invalid_rows(spark, filled, staged):
    loading.append_staged(filled, staged)
    new_batch_df = make_staged_df(
        spark,
        make_staged_batch(
            3, make_tick("A", 9, 1, 1.0), make_tick(None, 1), make_tick(None, 1)
        ),
    )
    loading.append_staged(filled, staged.union(new_batch_df))
    assert read_product_a_prices(filled)[-1] == (9, 1)
    assert collect_sorted(loading.quarantine_table(filled).read(), "batch_id") == [
        (1,),
        (3,),
        (3,),
    ]


def test_strict_append_raises_on_duplicates_before_writing(filled, staged):
    with pytest.raises(DuplicateKeyError, match="3 ticks"):
        loading.append_staged(filled, staged, strict=True)
    assert read_product_a_prices(filled) == [(5, 10), (6, 20)]


def test_interrupted_upsert_preserves_data_and_can_be_retried(filled, staged):
    with pytest.raises(InjectedFailure), interrupt_commit("ticks"):
        loading.upsert_staged(filled, staged)
    assert read_product_a_prices(filled) == [(5, 10), (6, 20)]

    changes_df = loading.upsert_staged(filled, staged)
    assert collect_sorted(changes_df) == [("A", 4, "inserted"), ("A", 5, "updated")]
    assert loading.upsert_staged(filled, staged).isEmpty()
    assert read_product_a_prices(filled) == [(4, None), (5, 11), (6, 20)]


def test_reset_allows_reusing_keys_and_batch_ids(filled, staged):
    filled.ticks().append(staged.limit(0), Batch("load"))
    loading.reset_ticks(filled)
    assert not filled.ticks().version().has(Batch("load"))
    loading.append_staged(filled, staged)
    assert read_product_a_prices(filled) == [(4, 40), (5, 11)]


@pytest.mark.parametrize("interrupted_at", ["baselines", "ticks"])
def test_refresh_recomputes_only_data_affected_by_late_ticks(
    filled, staged, interrupted_at
):
    view = SecondMeansView(filled)
    view.build()
    initial_files = set(view.read().inputFiles())
    with pytest.raises(InjectedFailure), interrupt_commit(interrupted_at):
        view.refresh(staged)

    for _ in range(2):
        view.refresh(staged)
        assert collect_sorted(view.read()) == [
            ("A", at(0), 2, 25.0, 25 / 40),
            ("A", at(86_400), 1, 20.0, 20 / 40),
            ("B", at(172_800), 1, 4.0, 1.0),
        ]
    assert len(initial_files & set(view.read().inputFiles())) == 1


def test_late_tick_does_not_rewrite_existing_means(spark, warehouse):
    warehouse.ticks().append(
        to_frame(spark, [make_tick("A", n, n, 2.0) for n in range(50)])
    )
    view = SecondMeansView(warehouse)
    view.build()
    initial_version = view.means.version()
    for trade_id in (50, 51, 51):
        view.refresh(
            make_staged_df(
                spark, make_staged_batch(1, make_tick("A", trade_id, 7, 5.0))
            )
        )
    assert view.means.version() == initial_version
    assert collect_sorted(view.revised.read()) == [("A", at(7), 3, 4.0, 2.0)]
    assert collect_sorted(view.read(), "tick_count") == [(1,)] * 49 + [(3,)]


def test_backfill_rerun_loads_new_archive_files(warehouse, tmp_path):
    # Synthetic archive files, each with a truncated line.
    (archive := tmp_path / "archive").mkdir()
    for file_id in (1, 2, 2):
        (archive / f"{file_id}.txt").write_text(
            f"{make_ticker_json(trade_id=file_id)}\n{{{file_id}"
        )
        table = backfill(warehouse, str(archive))
    assert collect_sorted(table.read(), "trade_id") == [(1,), (2,)]
    assert collect_sorted(archive_quarantine_table(warehouse).read(), "value") == [
        ("{1",),
        ("{2",),
    ]


def test_backfill_partitions_by_product_and_date_and_deduplicates(warehouse, tmp_path):
    # Synthetic archives: the first has a truncated line, the second repeats a trade with a new date.
    archives = {
        "first": [
            make_ticker_json(sequence=2),
            make_ticker_json(sequence=1),
            make_ticker_json()[:9],
        ],
        "second": [
            make_ticker_json(time="2024-03-05T00:00:00Z"),
            make_ticker_json(trade_id=2, time=None),
        ],
    }
    for name, lines in archives.items():
        (tmp_path / name).write_text("\n".join(lines))
        table = backfill(warehouse, str(tmp_path / name))
    backfill(warehouse, str(tmp_path / "second"))

    assert collect_sorted(table.read(), "trade_id", "sequence") == [
        (1, 1),
        (2, 10_000_000_001),
    ]
    assert list(
        Path(table.location).glob("data/*/product=BTC-USD/trade_date=2024-02-29")
    )
    assert collect_sorted(archive_quarantine_table(warehouse).read()) == [
        (make_ticker_json()[:9], "malformed")
    ]
