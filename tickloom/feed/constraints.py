"""Constraint validation, deduplication and type downcasting for the tick table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import finite_or_null
from tickloom.operators.dedupe import count_versions, first_per_key
from tickloom.schemas import (
    MATCH_KEY,
    MAX_TEXT_LENGTH,
    MEASURES,
    TICK_COLUMNS,
    TICK_KEY,
)

# (column, reason, violation condition) for each constraint, in evaluation order.
_CONSTRAINTS = (
    ("product_id", "missing_key", "product_id IS NULL"),
    ("trade_id", "missing_key", "trade_id IS NULL"),
    ("product_id", "too_long", f"length(product_id) > {MAX_TEXT_LENGTH}"),
    ("side", "too_long", f"length(side) > {MAX_TEXT_LENGTH}"),
)

# Break ties between duplicate trades by sequence and then by content, never by row order.
_TIEBREAK_COLUMNS = (
    "sequence",
    *(c for c in TICK_COLUMNS if c not in (*TICK_KEY, "sequence")),
)


class DuplicateKeyError(ValueError):
    """Raised when a duplicate trade key is found in strict mode."""


def first_violation() -> Column:
    """Return a typed tick's first constraint violation as (bad_column, reason), or null."""
    when_clauses = (
        f"WHEN {condition} THEN struct('{column}' AS bad_column, '{reason}' AS reason)"
        for column, reason, condition in _CONSTRAINTS
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def filter_valid_rows(ticks: DataFrame) -> DataFrame:
    """Return the rows that satisfy all constraints."""
    return ticks.filter(first_violation().isNull())


def refused(ticks: DataFrame) -> DataFrame:
    """Return the rows that violate a constraint, with bad_column and reason appended."""
    checked = ticks.withColumn("_fault", first_violation())
    return checked.filter("_fault IS NOT NULL").select(*ticks.columns, "_fault.*")


def deduplicate_keep_first(ticks: DataFrame, *arrival_columns: str) -> DataFrame:
    """Keep the first row per key, ordered by `arrival_columns`, then sequence and content."""
    order = [F.asc_nulls_last(name) for name in (*arrival_columns, *_TIEBREAK_COLUMNS)]
    return first_per_key(ticks, MATCH_KEY, order)


def deduplicate_keep_last(ticks: DataFrame, *arrival_columns: str) -> DataFrame:
    """Keep the last row per key, ordered by `arrival_columns`, then sequence and content."""
    order = [F.desc_nulls_last(name) for name in (*arrival_columns, *_TIEBREAK_COLUMNS)]
    return first_per_key(ticks, MATCH_KEY, order)


def require_unique_new_keys(incoming: DataFrame, deduplicated: DataFrame) -> None:
    """Enforce strict mode: raise DuplicateKeyError if deduplication dropped any rows."""
    duplicate_count = incoming.count() - deduplicated.count()
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} ticks repeat a (product_id, trade_id)"
        )


def count_key_conflicts(ticks: DataFrame) -> DataFrame:
    """Count the rows and distinct versions for each key."""
    keyed = ticks.select(*TICK_COLUMNS).dropna(subset=list(TICK_KEY))
    return count_versions(keyed, MATCH_KEY, _TIEBREAK_COLUMNS)


def downcast_types(ticks: DataFrame) -> DataFrame:
    """Downcast to 32-bit types and add the price rounding error. Overflows become null."""
    float_columns = {
        name: finite_or_null(F.col(name).cast("float")) for name in MEASURES
    }
    return ticks.select(
        *TICK_KEY,
        F.col("trade_id").try_cast("int").alias("trade_id_int"),
        *(value.alias(name) for name, value in float_columns.items()),
        (float_columns["price"].cast("double") - F.col("price")).alias("price_error"),
    )
