"""Load typed batches from an ingester's buffer into the tick table.

Loads are idempotent: ticks are checked against the table by key, and rejected rows against the
quarantine table by content.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.feed import constraints
from tickloom.schemas import (
    MATCH_KEY,
    STAGED_TICKS_SCHEMA,
    TICK_COLUMNS,
    TICK_KEY,
    TICKS_SCHEMA,
    schema_of,
)
from tickloom.sources.scratch import materialize, save
from tickloom.sources.tables import Table
from tickloom.sources.tick_table import TickStore, filter_new_ticks
from tickloom.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = StructType(
    [*STAGED_TICKS_SCHEMA, *schema_of({"bad_column": "string", "reason": "string"})]
)


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for rows that violate a constraint, with rejection reasons."""
    return warehouse.table("refused_ticks", QUARANTINE_SCHEMA)


def select_new_ticks(table: TickStore, staged: DataFrame) -> DataFrame:
    """Return the earliest flushed valid row for each key not already in the table."""
    valid_rows = constraints.filter_valid_rows(staged)
    return filter_new_ticks(
        constraints.deduplicate_keep_first(valid_rows, "batch_id"),
        table.around(valid_rows),
    )


def append_staged(
    warehouse: Warehouse, staged: DataFrame, strict: bool = False
) -> None:
    """Append new trades, leaving existing rows unchanged.

    With `strict`, a duplicate or already stored key fails the load before any write.
    """
    table = warehouse.ticks()
    new_ticks = select_new_ticks(table, staged)
    if strict:
        constraints.require_unique_new_keys(
            constraints.filter_valid_rows(staged), new_ticks
        )
    quarantine_table(warehouse).append_missing(constraints.refused(staged))
    table.append(new_ticks)


def upsert_staged(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert the most recently flushed version of each trade.

    Returns the changed keys with their action, 'inserted' or 'updated'. Only files
    containing an updated key are rewritten.
    """
    table = warehouse.ticks()
    valid_rows = constraints.filter_valid_rows(staged)
    stored = table.around(valid_rows).select(
        *TICK_KEY, F.struct(*TICK_COLUMNS).alias("stored")
    )
    changes = (
        constraints.deduplicate_keep_last(valid_rows, "batch_id")
        .join(stored, list(MATCH_KEY), "left")
        .filter(~F.struct(*TICK_COLUMNS).eqNullSafe(F.col("stored")))
        .select(
            *TICK_COLUMNS, F.expr("IF(stored IS NULL, 'inserted', 'updated') AS action")
        )
    )
    changes = materialize(changes, "tick-changes")
    quarantine_table(warehouse).append_missing(constraints.refused(staged))
    table.upsert(changes)
    return changes.select(*TICK_KEY, "action")


def reset_ticks(warehouse: Warehouse) -> None:
    """Truncate the tick table and verify that it is empty and has the declared schema."""
    table = warehouse.ticks().reset()
    if (
        table.version().columns != TICKS_SCHEMA.simpleString()
        or not table.read().isEmpty()
    ):
        raise RuntimeError(
            "the tick table isn't empty with its declared columns after a reset"
        )


def validate_and_split_staged(
    staged: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and rejected rows to two new tables and verify the total row count."""
    valid_rows = save(constraints.filter_valid_rows(staged), f"{output_path}/admitted")
    rejected_rows = save(constraints.refused(staged), f"{output_path}/refused")
    written_count = valid_rows.select().union(rejected_rows.select()).count()
    input_count = staged.count()
    if written_count != input_count:
        raise RuntimeError(
            f"{input_count} rows were screened, but {written_count} were written"
        )
    return valid_rows, rejected_rows
