"""Tests for market analytics edge cases that are rare in recorded data."""

import pytest

from tests.builders import at, make_edge_case_ticks, make_tick, to_frame
from tests.compare import collect_sorted
from tickloom.analytics import bars, currencies, quality, trends
from tickloom.jobs.reports import split_price_outliers
from tickloom.operators.slices import MAX_ROWS_SETTING
from tickloom.schemas import LISTED_PRODUCTS_SCHEMA


def make_tick_series(product: str, *prices: float) -> list[dict]:
    """Build one tick per price, one second apart, with trade IDs starting at 0."""
    return [make_tick(product, n, n, float(price)) for n, price in enumerate(prices)]


@pytest.mark.parametrize("half_life_s", [0.01, 1, 300])
def test_ema_matches_recurrence_relation(spark, configure, half_life_s):
    configure(MAX_ROWS_SETTING, 15)
    ema_df = trends.exponential_moving_average(
        to_frame(spark, make_edge_case_ticks(300)), half_life_s
    )
    state = {}
    for product, time, price, ema in collect_sorted(ema_df):
        prev_time, prev_ema = state.get(product, (time, price))
        weight = 0.5 ** ((time - prev_time).total_seconds() / half_life_s)
        state[product] = time, weight * prev_ema + (1 - weight) * price
        assert ema == pytest.approx(state[product][1], rel=1e-11)
        assert ema == 1.25 or product != "PEG-USD"


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    ticks = (
        make_tick_series("BACK", 4, 8, 8, 4, 8, 4)
        + make_tick_series("DOWN", 4, 3)
        + make_tick_series("UP", 1, 2)
    )
    assert collect_sorted(trends.max_drawdowns(to_frame(spark, ticks))) == [
        ("BACK", at(1), 8, at(3), 4, 0.5, at(4)),
        ("DOWN", at(0), 4, at(1), 3, 0.25, None),
        ("UP", at(0), 1, at(0), 1, 0.0, None),
    ]


def test_twap_weights_only_last_price_per_timestamp(spark):
    ticks = [
        make_tick("A", 1, 0, 1.0),
        make_tick("A", 2, 64_800, 9.0),
        make_tick("A", 3, 64_800, 5.0),
    ]
    twap_df = bars.time_weighted_prices(
        to_frame(spark, [*ticks, make_tick("A", 4, 129_600, 7.0)])
    )
    assert collect_sorted(twap_df, "twap", "mean_price", "covered_us") == [
        (2.0, 5.0, 86_400 * 10**6),
        (7.0, 7.0, 43_200 * 10**6),
    ]


def test_candle_intervals_must_be_whole_minutes(spark):
    with pytest.raises(ValueError, match="whole minutes"):
        bars.candles(to_frame(spark, []), [90])


def test_gap_equal_to_threshold_is_not_an_outage(spark):
    ticks = [
        make_tick("A", n, seconds)
        for n, seconds in enumerate((1, 601, 1201.000001, 1300))
    ]
    assert collect_sorted(quality.detect_outages(to_frame(spark, ticks))) == [
        (at(601), at(1201.000001), 600_000_001)
    ]


def test_split_price_outliers_preserves_all_rows(spark, tmp_path):
    ticks = make_tick_series("A", 100, 101, 150, 100, 0, 99, 100) + [
        make_tick("A", 7),
        make_tick("A", 8, 8),
    ]
    outliers_df = split_price_outliers(to_frame(spark, ticks), str(tmp_path))
    assert collect_sorted(outliers_df, "trade_id", "reason") == [
        (2, "spike"),
        (4, "not_positive"),
    ]
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert collect_sorted(clean_df) == collect_sorted(
        to_frame(spark, ticks).filter("trade_id NOT IN (2, 4)")
    )


def test_conversion_uses_shortest_path_and_breaks_ties_by_product_id(spark):
    rates = {"A-USD": 2, "USD-B": 4, "C-A": 3, "B-C": 5, "X-Y": 1}
    ticks = [
        row for pair, rate in rates.items() for row in make_tick_series(pair, 99, rate)
    ]
    listed_products = [(pair, *pair.split("-")) for pair in (*rates, "C-USD")]
    paths_df = currencies.find_dollar_conversion_paths(
        to_frame(spark, ticks), to_frame(spark, listed_products, LISTED_PRODUCTS_SCHEMA)
    )
    assert collect_sorted(paths_df) == [
        ("A", 1, "A-USD", 2.0),
        ("B", 1, "USD-B", 0.25),
        ("C", 2, "B-C", 0.05),
        ("USD", 0, None, 1.0),
        ("X", None, None, None),
        ("Y", None, None, None),
    ]
