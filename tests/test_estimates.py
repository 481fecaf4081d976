"""Tests that sketch- and sample-based estimates stay within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.builders import at, make_tick, make_ticker_json, to_frame
from tests.compare import collect_sorted
from tickloom.analytics import distributions
from tickloom.feed import health
from tickloom.plans import correlation
from tickloom.schemas import FRAMES_SCHEMA


def test_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(0)
    prices = {
        "MANY": sorted(round(rng.gauss(0, 50), 1) for _ in range(40_000)),
        "FEW": [-1.0, 0.0, 0.0],
    }
    ticks = [
        make_tick(name, 0, price=price)
        for name in prices
        for price in (*prices[name], None)
    ]
    rng.shuffle(ticks)
    rows = distributions.quantiles(to_frame(spark, ticks)).collect()

    assert len(rows) == 10
    for product_id, measure, pct, count, estimate in rows:
        sorted_prices = prices[product_id]
        min_rank = bisect_left(sorted_prices, estimate) + 1
        max_rank = bisect_right(sorted_prices, estimate)
        tolerance = 0.0002 * count + 1
        assert (measure, count) == ("price", len(sorted_prices))
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_frequent_trade_sizes_finds_heavy_hitters(spark):
    rng = random.Random(1)
    true_counts = {1.0: 7_000, 0.5: 400, 0.25: 190}
    sizes = [
        *Counter(true_counts).elements(),
        *(2 + rng.random() for _ in range(12_410)),
    ]
    sizes += [0.0, -1.0, None] * 500
    rng.shuffle(sizes)
    ticks_df = to_frame(
        spark, [make_tick("A", n, last_size=size) for n, size in enumerate(sizes)]
    )
    actual = distributions.frequent_trade_sizes(ticks_df).collect()

    assert {row.last_size for row in actual} == {1.0, 0.5}
    for row in actual:
        assert row.trade_count == 20_000
        assert abs(row.estimated_count - true_counts[row.last_size]) <= 0.002 * 20_000


def test_distinct_trade_estimates_deduplicate_across_days(spark):
    daily_trade_ids = [
        [*range(3), "0", "abc", None],
        [*range(9_000)],
        [*range(6_000, 12_000)] * 2,
    ]
    frames = [
        (0, 1, at(day * 86_400), make_ticker_json(trade_id=trade_id))
        for day, trade_ids in enumerate(daily_trade_ids)
        for trade_id in trade_ids
    ]
    sketches_df = health.daily_trade_sketches(to_frame(spark, frames, FRAMES_SCHEMA))
    exact = [(4, 3, 3), (9_000, 9_000, 9_000), (12_000, 6_000, 12_000)]
    estimates = collect_sorted(health.estimate_distinct_trades(sketches_df))
    for (_, frame_count, daily_count, cumulative_count), expected in zip(
        estimates, exact, strict=True
    ):
        assert frame_count == expected[0]
        assert abs(daily_count - expected[1]) <= 0.03 * expected[1]
        assert abs(cumulative_count - expected[2]) <= 0.03 * expected[2]


def test_sampled_correlations_are_within_tolerance(spark, recorded_large):
    exact = collect_sorted(correlation.corr_lower_triangle(spark, recorded_large))
    sampled = collect_sorted(
        correlation.sampled_correlation(spark, recorded_large, sample_size=500)
    )
    assert [row[:2] for row in sampled] == [row[:2] for row in exact]
    assert {row[2] for row in sampled} == {500}
    errors = [abs(a[3] - b[3]) for a, b in zip(exact, sampled) if a[3] is not None]
    assert sum(error <= 0.05 for error in errors) >= 0.9 * len(errors)
