"""Sliced window operations match an unsliced window, regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import to_frame
from tests.compare import collect_sorted
from tickloom.analytics.alignment import align
from tickloom.operators import running
from tickloom.operators.slices import (
    MAX_ROWS_SETTING,
    MIN_ROWS_SETTING,
    SLICE_COL,
    Slices,
)


@pytest.fixture
def series(spark):
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture
def rows(spark):
    """Build a DataFrame with skewed keys, including a null key, and mostly null values."""
    rng = random.Random(0)
    keys = rng.choices(
        ["hot", "warm", 'o"dd\\é', None, "rare"], (30, 10, 5, 5, 1), k=150
    )
    values = (rng.choice([None, None, None, rng.randrange(-50, 50)]) for _ in keys)
    return to_frame(
        spark, zip(keys, range(150), values), "key string, step int, value bigint"
    )


@pytest.fixture(params=[1, 4, 40])
def slices(request, rows, configure):
    configure(MIN_ROWS_SETTING, 150 // request.param)
    configure(MAX_ROWS_SETTING, 150 // request.param)
    return Slices.fit(rows, ["key"], ["step"])


def test_scan_matches_unsliced_window(rows, slices, series):
    forward_window = series.rowsBetween(0, Window.unboundedFollowing)
    has_value = F.isnotnull("value")
    neighbour = F.when(has_value, F.struct("step", "value"))
    actual = slices.scan(
        rows,
        place=running.row_number(),
        total=running.total("value"),
        rest=running.total("value", reverse=True),
        highest=running.highest("value"),
        lowest=running.minimum("value", reverse=True),
        whole=running.series_total("value"),
        before=running.previous(["step"], "value", where=has_value),
        after=running.following(["step"], "value", where=has_value),
    )
    expected = rows.select(
        "*",
        F.row_number().over(series),
        F.sum("value").over(series),
        F.sum("value").over(forward_window),
        F.max("value").over(series),
        F.min("value").over(forward_window),
        F.sum("value").over(Window.partitionBy("key")),
        F.last(neighbour, True).over(series.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(neighbour, True).over(series.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_nearby_matches_unsliced_window(rows, slices, series):
    def build_columns(window):
        return {"around": F.collect_list("step").over(window.rowsBetween(-3, 3))}

    assert collect_sorted(slices.nearby(rows, 3, build_columns)) == collect_sorted(
        rows.withColumns(build_columns(series))
    )


@pytest.mark.parametrize("row_bound", [None, 200_000])
def test_hot_key_is_distributed_evenly_across_partitions(spark, configure, row_bound):
    configure(MAX_ROWS_SETTING, 5_000)
    rows = spark.range(60_000).selectExpr(
        "IF(id % 5 < 4, 'hot', string(id % 100)) AS key", "id"
    )
    slices = Slices.fit(rows, ["key"], ["id"], row_bound)
    partition_counts = (
        slices.shuffle(slices.assign(rows)).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert len(sizes) >= 11
    assert max(sizes) < 7_500


@pytest.mark.parametrize("count", [1_600_000, 4_000_000])
def test_panel_slice_size_stays_bounded_as_tick_count_grows(spark, count):
    ticks = spark.range(count).selectExpr(
        "'A' AS product_id",
        "TIMESTAMP_NTZ '2024-02-29' + id * INTERVAL 1 SECOND AS time",
        "1D AS price",
    )
    sizes = align(ticks).slices.assign(ticks).groupBy(SLICE_COL).count().collect()
    assert max(size for _, size in sizes) < 320_000
