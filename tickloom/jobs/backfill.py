"""Backfill a tick table from archived text files of frames.

Lines have no arrival order, so trades are deduplicated by keeping the lowest sequence number.
Every run reads the full archive and checks it against stored data, so reruns never store or
quarantine a record twice, even after the archive has grown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed import constraints, decode
from tickloom.sources.landing import read_archive
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import Table
from tickloom.sources.tick_table import TickTable, filter_new_ticks
from tickloom.sources.warehouse import Warehouse


def archive_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for invalid archive lines and their rejection reasons."""
    return warehouse.table("rejected_lines", "value string, reason string")


def validate_archive(warehouse: Warehouse, archive_path: str) -> DataFrame:
    """Quarantine an archive's invalid lines and return its valid ticks, including duplicates."""
    validated = decode.validate_and_prune_frames(
        read_archive(warehouse.spark, archive_path)
    )
    lines = materialize(
        validated.filter(F.isnotnull("reason") | decode.is_valid_tick()), "lines"
    )
    archive_quarantine_table(warehouse).append_missing(
        decode.select_rejected_frames(lines)
    )
    return decode.select_valid_ticks(lines)


def backfill(warehouse: Warehouse, archive_path: str) -> TickTable:
    """Append the archive's new trades to archived_ticks, partitioned by product and date."""
    table = warehouse.archived_ticks()
    ticks = validate_archive(warehouse, archive_path)
    table.append(
        filter_new_ticks(constraints.deduplicate_keep_first(ticks), table.around(ticks))
    )
    return table
