"""Helpers shared by the other column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` once however often it is referenced."""
    return F.get(F.transform(F.array(value), body), 0)


def stable_mean(column: ColumnOrName) -> Column:
    """Return a group's mean, which is exact when all values are equal.

    Summing and dividing can introduce a one-bit rounding error, which would give a constant
    series nonzero variance and a spurious correlation.
    """
    min_value = F.min(column)
    return F.when(min_value == F.max(column), min_value).otherwise(F.avg(column))


def sum_or_zero(column: ColumnOrName) -> Column:
    """Return a group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def pearson(co_moment: Column, moment_a: Column, moment_b: Column) -> Column:
    """Compute Pearson correlation from second central moments; null if either side is constant."""
    corr = F.try_divide(co_moment, F.sqrt(moment_a) * F.sqrt(moment_b))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
