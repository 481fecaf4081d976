"""Window aggregates that can be computed per slice and then merged.

Pass them to `Slices.scan`. Each is evaluated twice: over the rows within a slice, and over one
partial aggregate per slice to get the contribution of the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

# Builds a window expression from a column name, the partition columns and the sort columns.
WindowCall = Callable[[str, Sequence[str], Sequence[str]], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over an ordered series. Rows with a null `value` don't contribute."""

    value: Column
    summarise: Callable[[str], Column]
    within_slice: WindowCall
    across_slices: WindowCall
    merge: Callable[[Column, Column], Column]


def total(value: ColumnOrName, reverse: bool = False) -> RunningAggregate:
    """Return the running sum, including the current row. `reverse` accumulates from the end."""
    return _cumulative(F.sum, _null_safe_add, value, reverse)


def highest(value: ColumnOrName, reverse: bool = False) -> RunningAggregate:
    """Return the running maximum, including the current row. `reverse` accumulates from the end."""
    return _cumulative(F.max, F.greatest, value, reverse)


def minimum(value: ColumnOrName, reverse: bool = False) -> RunningAggregate:
    """Return the running minimum, including the current row. `reverse` accumulates from the end."""
    return _cumulative(F.min, F.least, value, reverse)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the series."""
    return total(F.lit(1))


def series_total(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the row's entire series."""

    def partition_sum(
        name: str, partition_cols: Sequence[str], _order_cols: Sequence[str]
    ) -> Column:
        return F.sum(name).over(Window.partitionBy(*partition_cols))

    # The cross-slice total already includes the local sum. It is null for an unsplit series.
    return RunningAggregate(
        as_column(value),
        F.sum,
        partition_sum,
        partition_sum,
        lambda local, overall: F.coalesce(overall, local),
    )


def previous(
    order_by: Sequence[str], *columns: str, where: Column | None = None
) -> RunningAggregate:
    """Return a struct of `order_by` and `columns` from the nearest preceding row matching `where`.

    `order_by` must sort the matching rows in series order, and tied rows must have equal `columns`.
    A single numeric or timestamp column allows hash aggregation instead of sort aggregation.
    """

    def lag_non_null(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.last(name, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return _neighbour(lag_non_null, F.max_by, order_by, columns, where)


def following(
    order_by: Sequence[str], *columns: str, where: Column | None = None
) -> RunningAggregate:
    """Like `previous`, but for the nearest following row."""

    # An unbounded following frame is rescanned for every row, whereas lead runs in linear time.
    def lead_non_null(
        name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return _neighbour(lead_non_null, F.min_by, order_by, columns, where)


def _neighbour(
    window_fn: WindowCall,
    agg_fn: Callable[[Column, Column], Column],
    order_by: Sequence[str],
    columns: Sequence[str],
    where: Column | None,
) -> RunningAggregate:
    fields = [*order_by, *columns]

    def get_boundary_row(name: str) -> Column:
        row = F.col(name)
        sort_key = (
            F.struct(*(row[field] for field in order_by))
            if len(order_by) > 1
            else row[order_by[0]]
        )
        field_aggs = (
            agg_fn(row[field], F.when(row.isNotNull(), sort_key)).alias(field)
            for field in fields
        )
        return F.when(F.count(row) > 0, F.struct(*field_aggs))

    value = F.struct(*fields) if where is None else F.when(where, F.struct(*fields))
    return RunningAggregate(value, get_boundary_row, window_fn, window_fn, F.coalesce)


def _cumulative(
    agg_fn: Callable[[str], Column],
    merge_fn: Callable[[Column, Column], Column],
    value: ColumnOrName,
    reverse: bool,
) -> RunningAggregate:
    def make_window_fn(frame_end: int) -> WindowCall:
        def window_fn(
            name: str, partition_cols: Sequence[str], order_cols: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(
                *(map(F.desc, order_cols) if reverse else order_cols)
            )
            return agg_fn(name).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        return window_fn

    return RunningAggregate(
        as_column(value), agg_fn, make_window_fn(0), make_window_fn(-1), merge_fn
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)
