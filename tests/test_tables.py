"""Tables commit atomically, write batches idempotently, and delete only files they own."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, make_edge_case_ticks, make_tick, to_frame
from tests.compare import collect_sorted
from tests.faults import InjectedFailure, interrupt_commit
from tickloom.jobs import compaction
from tickloom.sources import files, scratch
from tickloom.sources.tables import Batch, partition_by_date
from tickloom.sources.warehouse import Warehouse

SCHEMA = "id bigint, time timestamp_ntz, note string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", SCHEMA, ["id"], partition_by_date("time"))


def make_notes_df(spark, *rows):
    """Build a notes DataFrame from (id, day, note) tuples."""
    timestamped_rows = [
        (id_, day and at(86_400 * day), note) for id_, day, note in rows
    ]
    return to_frame(spark, timestamped_rows, SCHEMA)


def parquet_files(location) -> set[Path]:
    return set(Path(location).rglob("*.parquet"))


def test_missing_table_is_empty_and_reset_is_idempotent(table):
    assert table.read().isEmpty()
    assert table.reset().reset().read().schema == table.schema


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, table):
    table.append(spark.sql("SELECT 'a' AS note, 1 AS extra, NULL AS time, 7 AS id"))
    assert table.read().schema == table.schema
    assert collect_sorted(table.read()) == [(7, None, "a")]


def test_schema_mismatch_is_rejected_until_reset(spark, warehouse, table):
    table.append(make_notes_df(spark, (1, 1, "a")))
    id_only_table = warehouse.table("notes", "id bigint")
    with pytest.raises(ValueError, match="holds struct<id:bigint,time"):
        id_only_table.append(spark.range(1))
    id_only_table.reset().append(spark.range(1))
    assert collect_sorted(id_only_table.read()) == [(0,)]


def test_batch_append_is_idempotent_per_writer(spark, table):
    for batch in (
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ):
        table.append(make_notes_df(spark, (batch.number, 1, batch.writer)), batch)
    assert collect_sorted(table.read(), "note", "id") == [("a", 0), ("a", 1), ("b", 0)]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(
        make_notes_df(
            spark, (1, 1, "old"), (2, 2, "old"), (3, 2, "old"), (4, None, "old")
        )
    )
    original_files = set(table.read().inputFiles())
    table.upsert(make_notes_df(spark, (2, 2, None), (4, None, "new"), (5, 3, "new")))
    assert dict(collect_sorted(table.read(), "id", "note")) == {
        1: "old",
        2: None,
        3: "old",
        4: "new",
        5: "new",
    }
    assert table.read().count() == 5
    assert len(original_files & set(table.read().inputFiles())) == 1


def test_upsert_rewrites_one_file_on_update_and_none_on_insert(spark, warehouse):
    table = warehouse.ticks()
    table.append(
        to_frame(spark, [make_tick("A", n, n, 1.0) for n in range(40)]), write_size=5
    )
    original_files = set(table.read().inputFiles())
    for replaced_count, trade_id in ((0, 40), (1, 7), (1, 8), (2, 33)):
        table.upsert(to_frame(spark, [make_tick("A", trade_id, trade_id, 2.0)]))
        assert len(original_files - set(table.read().inputFiles())) == replaced_count
    assert sum(path.endswith(".parquet") for path in table.unused_files()) == 2

    expected = [(n, 2.0 if n in (7, 8, 33, 40) else 1.0) for n in range(41)]
    for run_maintenance, file_count in ((Mock(), 9), (compaction.compact, 1)):
        run_maintenance(table)
        table.vacuum()
        assert len(parquet_files(table.location)) == file_count
        assert collect_sorted(table.read(), "trade_id", "price") == expected


def test_interrupted_upsert_preserves_active_files(spark, table):
    table.append(make_notes_df(spark, (1, 1, "old"), (2, 1, "old")), write_size=1)
    with pytest.raises(InjectedFailure), interrupt_commit("notes"):
        table.upsert(make_notes_df(spark, (2, 1, "new")))
    table.vacuum()
    assert collect_sorted(table.read(), "id", "note") == [(1, "old"), (2, "old")]


def test_delete_keeps_rows_where_predicate_is_null(spark, table):
    table.append(make_notes_df(spark, (1, 1, "gone"), (2, 1, None), (3, 2, "kept")))
    original_files = set(table.read().inputFiles())
    table.delete(F.col("note") == "gone")
    assert collect_sorted(table.read(), "id") == [(2,), (3,)]
    assert len(original_files & set(table.read().inputFiles())) == 1


def test_select_prunes_partitions_by_product_and_date(spark, warehouse):
    table = warehouse.archived_ticks()
    products = ["A-B", "a-b", "A-B\n", "", "é/="]
    times = (0, 86_400, None)
    table.append(
        to_frame(
            spark, [make_tick(p, n, t) for p in products for n, t in enumerate(times)]
        )
    )
    for product in products:
        selected = table.select([product], [at(86_400).date()])
        assert collect_sorted(selected, "product_id", "trade_id") == [(product, 1)]
        assert len(selected.inputFiles()) == 1
    assert len(table.select(dates=[at(0).date()]).inputFiles()) == len(products)
    assert table.select().count() == 15 and table.select([]).isEmpty()


def test_vacuum_removes_replaced_partition_and_keeps_others_from_same_write(
    spark, table
):
    table.append(make_notes_df(spark, (1, 1, "old"), (2, 2, "old")))
    table.upsert(make_notes_df(spark, (2, 2, "new")))
    assert Path(table.unused_files()[-1]).name == "trade_date=2024-03-02"
    table.vacuum()
    assert table.unused_files() == []
    assert len(parquet_files(table.location)) == 2
    assert collect_sorted(table.read(), "id", "note") == [(1, "old"), (2, "new")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(make_notes_df(spark, (1, 1, "kept")))
    note = F.when(F.col("id") < 9, "lost").otherwise(F.raise_error("made-up failure"))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.overwrite(
            spark.range(10).withColumns({"time": F.lit(None), "note": note})
        )
    assert collect_sorted(table.read(), "note") == [("kept",)]


def test_commit_from_stale_version_is_rejected(spark, table):
    base_version = table.version()
    for _ in range(2):
        table.overwrite(make_notes_df(spark, (1, 1, "first")))
    table.vacuum()
    with pytest.raises(FileExistsError):
        table.commit(base_version, added=(), removed=())
    assert collect_sorted(table.read(), "note") == [("first",)]


def test_reset_deletes_only_files_owned_by_current_run(spark, table, tmp_path):
    table.append(make_notes_df(spark, (1, 1, "a")))
    shutil.copytree(table.location, tmp_path / "earlier" / "notes")
    prior_run_table = Warehouse(spark, str(tmp_path / "earlier")).table("notes", SCHEMA)
    prior_run_files = parquet_files(prior_run_table.location)
    assert collect_sorted(prior_run_table.read(), "note") == [("a",)]

    assert table.reset().read().isEmpty()
    assert parquet_files(table.location) == set()
    assert prior_run_table.reset().read().isEmpty()
    assert parquet_files(prior_run_table.location) == prior_run_files
    assert len(prior_run_table.unused_files()) == 2
    with pytest.raises(ValueError, match="wasn't made by this process"):
        files.delete_owned_path(spark, str(tmp_path))


def test_vacuum_retains_files_for_readers_during_grace_period(
    spark, table, monkeypatch
):
    clock = Mock(**{"monotonic.return_value": 0})
    monkeypatch.setattr(files, "time", clock)
    table.append(make_notes_df(spark, (1, 1, "old")))
    old_snapshot = table.read()
    table.overwrite(make_notes_df(spark, (1, 1, "new")))

    table.vacuum(grace_s=60)
    assert collect_sorted(old_snapshot, "note") == [("old",)]
    clock.monotonic.return_value = 60
    table.vacuum(grace_s=60)
    assert table.unused_files() == []
    assert len(parquet_files(table.location)) == 1
    assert collect_sorted(table.read(), "note") == [("new",)]


def test_compaction_reduces_file_count_and_preserves_rows(spark, warehouse):
    table = warehouse.ticks()
    ticks = make_edge_case_ticks(90)
    for start in range(0, 90, 30):
        table.append(to_frame(spark, ticks[start : start + 30]), write_size=10)
    assert len(table.read().inputFiles()) >= 9

    compaction.compact(table)
    table.vacuum()
    compacted_version = table.version()
    compaction.compact(table)
    assert table.version() == compacted_version
    assert len(parquet_files(table.location)) == len(table.partitions_of(table.read()))
    assert collect_sorted(table.read()) == collect_sorted(to_frame(spark, ticks))


def test_compaction_of_recent_writes_skips_older_partitions(spark, table):
    for id_, day in enumerate((1, 1, 2, 2)):
        table.append(make_notes_df(spark, (id_, day, "a")))
    compaction.compact(table, recent_versions=1)
    assert len(table.read({"2024-03-01"}).inputFiles()) == 2
    assert len(table.read({"2024-03-02"}).inputFiles()) == 1


def test_compaction_aborts_on_row_loss(spark, table, monkeypatch):
    for id_ in range(2):
        table.append(make_notes_df(spark, (id_, 1, "a")))
    original_placed = type(table).placed
    monkeypatch.setattr(
        type(table), "placed", lambda *args: original_placed(*args).filter("id > 0")
    )
    with pytest.raises(RuntimeError, match="rewritten rows differ"):
        compaction.compact(table)
    assert collect_sorted(table.read(), "id") == [(0,), (1,)]


def test_key_lookup_reads_only_id_blocks_in_batch(spark, warehouse):
    table = warehouse.ticks()
    table.append(
        to_frame(spark, [make_tick("A", id_) for id_ in (1, 2, 9, 2**30, -(2**40) - 1)])
    )
    candidates = table.around(to_frame(spark, [make_tick("A", 2), make_tick("A", 3)]))
    assert len(candidates.inputFiles()) == 1
    assert collect_sorted(candidates, "trade_id") == [(2,)]


def test_scratch_data_is_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    (location,) = scratch.materialize(
        spark.range(1, numPartitions=1), "test"
    ).inputFiles()
    assert shared_folder in location


def test_cluster_requires_shared_folder():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(cluster_session)
