"""As-of join: match each row to the previous, next or nearest point of another time series."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between, to_micros
from tickloom.operators import running
from tickloom.operators.slices import Slices

Direction = Literal["backward", "forward", "nearest"]


def asof_join(
    left: DataFrame,
    right: DataFrame,
    aggs: Mapping[str, Column],
    *,
    on: str = "time",
    by: Sequence[str] = (),
    direction: Direction = "nearest",
    tolerance_s: float | None = None,
    row_bound: int | None = None,
) -> DataFrame:
    """Return every left row with `matched_time` and the `aggs` columns of its right-side match.

    `aggs` are aggregates that reduce the right rows to one point per `by` key and timestamp.
    The match is the last point at or before the row's time (backward), the first at or after
    it (forward), or the closer of the two with ties going to the earlier (nearest). A nearest
    match may therefore be in the future. If there is no match, or none within `tolerance_s`
    when it is set, the new columns are null.

    Both sides are unioned into one sliced series, which avoids a range join and costs a sort
    regardless of the distance between matches. Passing `row_bound`, an upper bound on the
    combined row count of both sides, saves a counting pass.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    right = right.filter(reduce(and_, map(F.isnotnull, [*by, on])))
    # Left rows with equal timestamps can be in any order, so a hash tie-breaker lets them be
    # split across slices. Right points have a null tie-breaker and sort first.
    probes = left.withColumn("_tie", F.hash("*"))
    slices = Slices.fit(
        _union_by_name(probes, right.select(*by, on)), by, [on, "_tie"], row_bound
    )

    points = right.groupBy(*by, on).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    is_right_row = F.isnull("_tie")
    scans = {"_before": running.previous([on], *aggs, where=is_right_row)}
    if direction != "backward":
        scans["_after"] = running.following([on], *aggs, where=is_right_row)
    matched = slices.scan(_union_by_name(probes, points), **scans).filter(~is_right_row)

    match = F.when(F.col(on).isNotNull(), _select_match(on, direction))
    if tolerance_s is not None:
        match = F.when(
            F.abs(micros_between(on, match[on])) <= to_micros(tolerance_s), match
        )
    return matched.withColumn("_match", match).select(
        *left.columns,
        F.col("_match")[on].alias("matched_time"),
        *(F.col("_match")[name].alias(name) for name in aggs),
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _select_match(on: str, direction: Direction) -> Column:
    before, after = F.col("_before"), F.col("_after")
    if direction == "backward":
        return before
    if direction == "forward":
        return F.when(before[on] == F.col(on), before).otherwise(after)
    after_is_closer = micros_between(on, after[on]) < micros_between(before[on], on)
    return F.when(before.isNull() | after_is_closer, after).otherwise(before)
