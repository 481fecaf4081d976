"""Tests for the generic operators against brute-force reference implementations."""

import random
from datetime import timedelta
from statistics import fmean, pvariance
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, to_frame
from tests.compare import sort_rows, collect_sorted
from tickloom.operators import lookup, running, spans
from tickloom.operators.asof import asof_join
from tickloom.operators.graph import connected_components
from tickloom.operators.moments import correlations_from_moments, pairwise_moments
from tickloom.operators.ranges import coalesce_ranges
from tickloom.operators.slices import MAX_ROWS_SETTING, SLICE_COL, Slices
from tickloom.operators.trailing import trailing_aggregates, trailing_moments

EVENT_SCHEMA = "id int, key string, time timestamp_ntz, value double"


def make_events(seed: int, count: int, keys: str = "aab") -> list[tuple]:
    """Generate events on whole seconds so ties are common; a third share one timestamp."""
    rng = random.Random(seed)
    times = (at(rng.randrange(40) if n % 3 else 7) for n in range(count))
    return [
        (n, rng.choice(keys), t, float(rng.randrange(100))) for n, t in enumerate(times)
    ]


@pytest.mark.parametrize(
    ("direction", "tolerance_s"),
    [
        ("nearest", None),
        ("nearest", 1),
        ("backward", None),
        ("forward", None),
        ("forward", 0),
    ],
)
def test_asof_join_matches_brute_force(spark, configure, direction, tolerance_s):
    configure(MAX_ROWS_SETTING, 8)
    left = (
        make_events(1, 90, "aabc") + [(90, "a", None, 0.0), (91, None, at(7), 0.0)] * 2
    )
    right = make_events(2, 30) + [(30, "a", None, 0.0), (31, None, at(7), 0.0)]

    def find_match(key, time):
        if key is None or time is None:
            return None, None
        offsets = [(t - time).total_seconds() for _, k, t, _ in right if k == key and t]
        excluded_sign = {"nearest": 0, "backward": 1, "forward": -1}[direction]
        candidates = [offset for offset in offsets if offset * excluded_sign <= 0]
        best_offset = min(
            candidates, key=lambda offset: (abs(offset), offset), default=None
        )
        if best_offset is None or (
            tolerance_s is not None and abs(best_offset) > tolerance_s
        ):
            return None, None
        match_time = time + timedelta(seconds=best_offset)
        return match_time, sum(
            value for _, k, t, value in right if (k, t) == (key, match_time)
        )

    joined_df = asof_join(
        to_frame(spark, left, EVENT_SCHEMA),
        to_frame(spark, right, EVENT_SCHEMA),
        {"matched": F.sum("value")},
        by=["key"],
        direction=direction,
        tolerance_s=tolerance_s,
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*row, *find_match(row[1], row[2])) for row in left
    )


def test_asof_join_rejects_unknown_direction(spark):
    df = to_frame(spark, [], EVENT_SCHEMA)
    with pytest.raises(ValueError, match="sideways"):
        asof_join(df, df, {}, direction="sideways")


def test_trailing_aggregates_match_brute_force(spark, configure):
    configure(MAX_ROWS_SETTING, 20)
    rows = make_events(3, 120)
    value_col = F.col("value")
    actual_df = trailing_aggregates(
        to_frame(spark, rows, EVENT_SCHEMA),
        ["key"],
        6,
        total=(running.total, value_col),
        low=(running.minimum, value_col),
    )

    def compute_expected(row):
        start = row[2] - timedelta(seconds=6)
        window = [
            v for _, key, time, v in rows if key == row[1] and start < time <= row[2]
        ]
        return row[0], sum(window), min(window)

    assert collect_sorted(actual_df, "id", "total", "low") == list(
        map(compute_expected, rows)
    )


@pytest.mark.parametrize("count", [1_000_000, 2_000_000])
def test_trailing_slice_size_stays_bounded_as_input_grows(spark, count):
    df = spark.range(count).selectExpr(
        "'a' AS key", "TIMESTAMP_NTZ '2024-02-29' + id * INTERVAL 1 SECOND AS time"
    )
    with patch.object(
        Slices, "scan", autospec=True, side_effect=Slices.scan
    ) as scan_spy:
        trailing_aggregates(df, ["key"], 86_400, total=(running.total, F.lit(1)))
    slices, entries_df = scan_spy.call_args.args
    sizes = [
        size
        for _, size in slices.assign(entries_df).groupBy(SLICE_COL).count().collect()
    ]
    assert sum(sizes) == 3 * count and max(sizes) < 640_000


def test_trailing_moments_are_numerically_stable_for_large_values(spark):
    rng = random.Random(4)
    series = {second: 1e9 + rng.random() for second in rng.sample(range(100), 50)}
    df = to_frame(
        spark, [(n, "a", at(n), value) for n, value in series.items()], EVENT_SCHEMA
    )
    for row in trailing_moments(df, ["key"], "value", 10, on="time").collect():
        window = [
            value for second, value in series.items() if row.id - 10 < second <= row.id
        ]
        assert row.point_count == len(window)
        assert row.moving_mean == pytest.approx(fmean(window), abs=1e-6)
        assert row.moving_variance == pytest.approx(pvariance(window), abs=1e-6)


@pytest.mark.parametrize("pause_s", [0, 2, 20_000, 100_000])
def test_spans_match_sequential_sessionization(spark, pause_s):
    rng = random.Random(5)
    anchors = [0, 50_000, 70_000, 86_400, 100_000, 172_800, 600_000]
    seconds = sorted(rng.choice(anchors) + rng.randrange(-9, 9) for _ in range(70))
    sessions = []
    for second in seconds:
        if not sessions or second - sessions[-1][-1] > pause_s:
            sessions.append([])
        sessions[-1].append(second)

    df = to_frame(
        spark, [(0, "a", at(second), 0.0) for second in seconds], EVENT_SCHEMA
    )
    partial_spans_df = spans.event_spans(
        df, ["key"], pause_s, [F.count("*").alias("n")]
    )
    daily_spans_df = spans.merge_within_dates(partial_spans_df, ["key"], pause_s)
    assert collect_sorted(
        spans.merge_across_dates(daily_spans_df, ["key"], pause_s)
    ) == [("a", at(session[0]), at(session[-1]), len(session)) for session in sessions]


def test_merged_moments_match_pairwise_complete_correlations(spark):
    rng = np.random.default_rng(6)
    wide_pdf = pd.DataFrame(
        rng.normal(size=(60, 3)).cumsum(axis=0), columns=list("abc")
    )
    wide_pdf = wide_pdf.assign(flat=0.1).mask(rng.random((60, 4)) < 0.3)
    long_rows = [
        (step // 7, step, name, 1e6 + value)
        for (step, name), value in wide_pdf.stack().items()
    ]
    series_df = to_frame(
        spark, long_rows, "block bigint, step bigint, product_id string, value double"
    )

    pairs = correlations_from_moments(
        pairwise_moments(series_df, ["block"], "step", "value")
    ).collect()
    assert len(pairs) == 10
    for a, b, count, corr in pairs:
        assert count == (wide_pdf[a].notna() & wide_pdf[b].notna()).sum()
        assert corr == (
            None if "flat" in (a, b) else pytest.approx(wide_pdf[a].corr(wide_pdf[b]))
        )


def test_connected_components_handle_long_path(spark):
    path = random.Random(7).sample(range(12), 12)
    edges = [*zip(path, path[1:]), (20, 21)]
    self_loops = [(node, node) for node in (*path, 20, 21, 30)]
    reverse_edges = [edge[::-1] for edge in edges]
    edges_df = to_frame(
        spark, edges + reverse_edges + self_loops, "node int, neighbour int"
    )
    expected = dict.fromkeys(path, 0) | {20: 20, 21: 20, 30: 30}
    assert dict(collect_sorted(connected_components(edges_df))) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("max_rows", "broadcasts"), [(2, True), (1, False)])
def test_broadcast_and_shuffle_lookup_joins_match_regular_join(
    spark, configure, capsys, how, max_rows, broadcasts
):
    configure(lookup.MAX_ROWS_SETTING, max_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = to_frame(
        spark, make_events(8, 40, "aaabc") + [(40, None, None, None)], EVENT_SCHEMA
    )
    lookup_df = to_frame(
        spark, [("a", "first"), ("b", "second")], "key string, name string"
    )
    joined_df = lookup.join_lookup(df, lookup_df, ["key"], how)
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcasts
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


def test_large_lookup_join_splits_skewed_key_without_replicating_lookup(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "if(id % 99 = 0, id, 0) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    joined_df = lookup.join_large_lookup(df, counts_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) == 4
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "skew=true" in plan and "Generate" not in plan


@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 9))), st.integers(1, 5))
def test_coalesce_ranges_covers_all_inputs_and_respects_limit(
    starts_and_lengths, limit
):
    ranges = [(start, start + length) for start, length in starts_and_lengths]
    coalesced = coalesce_ranges(ranges, limit)
    assert len(coalesced) <= limit
    assert all(
        any(a <= low and high <= b for a, b in coalesced) for low, high in ranges
    )


def test_coalesce_ranges_preserves_largest_gap():
    assert coalesce_ranges([(90, 99), (0, 5), (8, 9), (2, 3)], 2) == [(0, 9), (90, 99)]
