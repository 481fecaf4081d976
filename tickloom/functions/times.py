"""Exact arithmetic on UTC TIMESTAMP_NTZ values.

All operations use integer microseconds and intervals, so results do not depend on the
session time zone or on floating-point precision.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(seconds: float) -> int:
    """Convert seconds to integer microseconds."""
    return round(seconds * 1_000_000)


def time_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal; `lit` would use the system time zone."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def time_sql(micros: int) -> str:
    """Return a constant SQL timestamp expression for the given epoch microseconds."""
    return f"({_EPOCH} + {_MICROSECOND} * {micros})"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def plus_seconds(time: ColumnOrName, seconds: Column | float) -> Column:
    """Add seconds to a timestamp."""
    return as_column(time) + F.expr("INTERVAL '1' SECOND") * seconds


def period_number(time: ColumnOrName, seconds: float) -> Column:
    """Return the index of the fixed-width period containing `time`, counted from the epoch."""
    micros = epoch_micros(time)
    width = F.lit(to_micros(seconds))
    return F.call_function("div", micros - F.pmod(micros, width), width)


def period_start(period_index: ColumnOrName, seconds: float) -> Column:
    """Return the start timestamp of the period with the given index and width."""
    return from_epoch_micros(as_column(period_index) * to_micros(seconds))


def floor_time(time: ColumnOrName, seconds: Column | float) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    micros = epoch_micros(time)
    return from_epoch_micros(micros - F.pmod(micros, _width_micros(seconds)))


def ceil_time(time: ColumnOrName, seconds: Column | float) -> Column:
    """Round a timestamp up to a multiple of `seconds`."""
    micros = epoch_micros(time)
    return from_epoch_micros(micros + F.pmod(-micros, _width_micros(seconds)))


def round_time(time: ColumnOrName, seconds: Column | float = 1) -> Column:
    """Round a timestamp to the nearest multiple of `seconds`, using half-even rounding."""
    micros = epoch_micros(time)
    width = _width_micros(seconds)
    remainder = F.pmod(micros, width * 2)
    steps = (
        F.when(remainder * 2 <= width, 0)
        .when(remainder * 2 < width * 3, 1)
        .otherwise(2)
    )
    return from_epoch_micros(micros - remainder + steps * width)


def _width_micros(seconds: Column | float) -> Column:
    if isinstance(seconds, Column):
        return seconds.cast("long") * to_micros(1)
    return F.lit(to_micros(seconds)).cast("long")
