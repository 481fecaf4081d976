"""Tests for rebasing, resampling, alignment and correlation against known values and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import at, make_edge_case_ticks, make_tick, to_frame
from tests.compare import collect_sorted
from tickloom.analytics import alignment, correlation, prices
from tickloom.jobs.reports import write_price_report
from tickloom.operators.slices import MAX_ROWS_SETTING

# Covers half-second and duplicate timestamps, equidistant neighbours, a baseline that isn't the
# earliest tick by timestamp, and a product with a single tick.
SAMPLE_TICKS = [
    make_tick("BCH-USD", 1, 0.4, 100.0),
    make_tick("BCH-USD", 2, 0.5, 102.0),
    make_tick("BCH-USD", 3, 1.5, 104.0),
    make_tick("BCH-USD", 4, 2.5, 108.0),
    make_tick("BCH-USD", 5, 2.5, 112.0),
    make_tick("BCH-USD", 6, 6.0, 120.0),
    make_tick("BTC-USD", 10, 1.0, 200.0),
    make_tick("BTC-USD", 11, 2.0, 220.0),
    make_tick("BTC-USD", 12, 5.0, 210.0),
    make_tick("ETH-USD", 20, 3.0, 50.0),
    make_tick("ETH-USD", 21, 0.0, 40.0),
    make_tick("XRP-USD", 30, 4.0, 0.5),
]


@pytest.fixture
def hand(spark):
    return to_frame(spark, SAMPLE_TICKS)


def align_with_pandas(ticks: list[dict], anchor: str) -> pd.DataFrame:
    ticks_pdf = pd.DataFrame(ticks).dropna(subset=["time", "price"])
    means = ticks_pdf.groupby(["product_id", "time"])["price"].mean()
    times = means[anchor].index.to_frame(index=False)
    aligned = {
        product: pd.merge_asof(
            times, means[product].reset_index(), "time", direction="nearest"
        )
        for product in means.index.levels[0]
    }
    return pd.DataFrame(
        {product: pdf.set_index("time")["price"] for product, pdf in aligned.items()}
    )


def pivot_to_pandas(df, index: str, columns: str, values: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().pivot(index=index, columns=columns, values=values)


def test_chart_is_rebased_to_lowest_trade_id_and_sorted(hand):
    assert list(map(tuple, prices.rebased_chart(hand).collect())) == [
        ("BCH-USD", at(0), 101, 100, 1.01),
        ("BCH-USD", at(2), 108, 100, 1.08),
        ("BCH-USD", at(6), 120, 100, 1.2),
        ("BTC-USD", at(1), 200, 200, 1.0),
        ("BTC-USD", at(2), 220, 200, 1.1),
        ("BTC-USD", at(5), 210, 200, 1.05),
        ("ETH-USD", at(0), 40, 50, 0.8),
        ("ETH-USD", at(3), 50, 50, 1.0),
        ("XRP-USD", at(4), 0.5, 0.5, 1.0),
    ]


def test_rebasing_returns_null_for_invalid_baseline_price_but_allows_null_timestamp(
    spark,
):
    baseline_ticks = [
        make_tick("NULL", 1, 0),
        make_tick("UNTIMED", 1, None, 4.0),
        make_tick("ZERO", 1, 0, 0.0),
    ]
    later_ticks = [make_tick(tick["product_id"], 2, 9, 2.0) for tick in baseline_ticks]
    chart_df = prices.rebased_chart(
        to_frame(spark, baseline_ticks + later_ticks)
    ).where("price = 2")
    assert dict(collect_sorted(chart_df, "product_id", "price_norm")) == {
        "NULL": None,
        "UNTIMED": 0.5,
        "ZERO": None,
    }


def test_baselines_support_ordering_by_time(hand):
    baseline_df = prices.baselines(hand, order=["time", "trade_id"]).where(
        "product_id = 'ETH-USD'"
    )
    assert collect_sorted(baseline_df, "trade_id", "price_earliest") == [(21, 40)]


def test_product_column_names_do_not_collide():
    names = prices.column_names(["BTC-USD", "btc-usd", "Time", ""])
    assert list(names.values()) == ["btc_usd", "btc_usd_", "time_", "_"]


@pytest.mark.parametrize("options", [{}, {"averaged": True}])
def test_pivot_partitions_do_not_exceed_slice_size(spark, configure, options):
    configure(MAX_ROWS_SETTING, 50)
    ticks_df = to_frame(
        spark, [make_tick("AB"[n % 2], n, n, float(n)) for n in range(400)]
    )
    pivoted_df = prices.wide_prices(ticks_df, ["A", "B"], **options)
    rows = collect_sorted(pivoted_df.withColumn("task", F.spark_partition_id()))
    expected = [(at(n), None, n) if n % 2 else (at(n), n, None) for n in range(400)]
    assert [row[:3] for row in rows] == expected
    assert np.bincount([row[3] for row in rows]).max() <= 50


def test_forward_fill_max_age_is_inclusive(spark):
    ticks_df = to_frame(
        spark,
        [
            make_tick("A", 1, 0, 1.0),
            make_tick("A", 2, 301, 2.0),
            make_tick("A", 3, 301, 3.0),
        ],
    )
    filled_df = prices.forward_fill_prices(ticks_df, step_s=60, max_age_s=120)
    assert collect_sorted(filled_df, "grid_time", "price") == [
        *((at(seconds), 1.0) for seconds in (0, 60, 120)),
        *((at(seconds), 3.0) for seconds in (360, 420)),
    ]


@pytest.mark.parametrize("anchor", [None, "btc-usd"])
def test_panel_and_correlation_matrix_match_pandas(spark, configure, anchor):
    configure(MAX_ROWS_SETTING, 25)
    ticks = make_edge_case_ticks(400)
    expected = align_with_pandas(ticks, anchor or "BCH-USD")
    panel = alignment.align(to_frame(spark, ticks), anchor)
    np.testing.assert_allclose(
        pivot_to_pandas(panel.cells(), "time", "product_id", "price"), expected
    )
    matrix_df = correlation.to_symmetric_matrix(correlation.level_correlations(panel))
    np.testing.assert_allclose(
        pivot_to_pandas(matrix_df, "product_a", "product_b", "corr"), expected.corr()
    )


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 12), st.integers(-2, 9)))
)
def test_panel_matches_pandas_for_generated_ticks(spark, points):
    ticks = [
        make_tick(product, 0, t, float(price))
        for product, t, price in [("A", 6, 1), *points]
    ]
    aligned_df = alignment.align(to_frame(spark, ticks)).cells()
    actual = pivot_to_pandas(aligned_df, "time", "product_id", "price")
    np.testing.assert_allclose(actual, align_with_pandas(ticks, "A"))


def test_correlations_are_invariant_to_price_scale_and_partitioning(hand):
    def compute_corr_matrix(ticks_df):
        pairs_df = correlation.level_correlations(alignment.align(ticks_df))
        return pivot_to_pandas(
            correlation.to_symmetric_matrix(pairs_df), "product_a", "product_b", "corr"
        )

    scaled_price = F.expr("IF(product_id = 'BTC-USD', 100 * price, price)")
    actual = compute_corr_matrix(hand.withColumn("price", scaled_price).repartition(5))
    np.testing.assert_allclose(actual, compute_corr_matrix(hand).T)


def test_sampled_panel_is_reproducible_subset_of_full_panel(spark):
    ticks = make_edge_case_ticks(400)
    ticks_df = to_frame(spark, ticks)

    def sample_panel(df, seed):
        aligned_df = alignment.align_sample(df, 10, seed).cells()
        return pivot_to_pandas(aligned_df, "time", "product_id", "price")

    sample_pdf = sample_panel(ticks_df, seed=1)
    assert len(sample_pdf) == 10
    np.testing.assert_allclose(
        sample_pdf, align_with_pandas(ticks, "BCH-USD").loc[sample_pdf.index]
    )
    assert sample_panel(ticks_df.repartition(7), seed=1).index.equals(sample_pdf.index)
    assert not sample_panel(ticks_df, seed=2).index.equals(sample_pdf.index)


def test_principal_components_are_leading_eigenvectors(spark):
    ticks = make_edge_case_ticks(400)
    corr_matrix = (
        align_with_pandas(ticks, "BCH-USD").drop(columns="PEG-USD").corr().to_numpy()
    )
    pairs_df = correlation.level_correlations(alignment.align(to_frame(spark, ticks)))
    components_pdf = (
        correlation.leading_components(pairs_df)
        .toArrow()
        .to_pandas()
        .sort_values("product_id")
    )

    assert sorted(set(components_pdf["component"])) == [1, 2, 3]
    for component, group in components_pdf.groupby("component"):
        eigenvector = group["loading"].to_numpy()
        eigenvalue = np.linalg.eigvalsh(corr_matrix)[-component]
        np.testing.assert_allclose(group["eigenvalue"], eigenvalue)
        np.testing.assert_allclose(
            group["explained_share"], eigenvalue / len(corr_matrix)
        )
        np.testing.assert_allclose(
            corr_matrix @ eigenvector, eigenvalue * eigenvector, atol=1e-9
        )
        assert eigenvector @ eigenvector == pytest.approx(1)
        assert max(eigenvector, key=abs) > 0


def test_price_report_writes_all_tables(spark, hand, tmp_path):
    heatmap_df = write_price_report(hand, str(tmp_path))
    assert collect_sorted(
        heatmap_df, "row_index", "column_index", "round(corr, 6)"
    ) == [
        (1, 0, 0.636926),
        (2, 0, 0.881820),
        (2, 1, 0.918559),
        *((3, column, None) for column in range(3)),
    ]
    tables = {
        path.name: collect_sorted(spark.read.parquet(str(path)))
        for path in tmp_path.iterdir()
    }
    assert {name: len(rows) for name, rows in tables.items()} == {
        "lead_chart": 3,
        "rebased_chart": 9,
        "previews": 10,
        "wide_prices": 11,
        "aligned_panel": 5,
        "correlation_matrix": 16,
        "heatmap": 6,
    }
    assert (at(2.5), 110, None, None, None) in tables["wide_prices"]
    assert tables["aligned_panel"] == [
        (at(0.4), 100, 200, 40, 0.5),
        (at(0.5), 102, 200, 40, 0.5),
        (at(1.5), 104, 200, 40, 0.5),
        (at(2.5), 110, 220, 50, 0.5),
        (at(6.0), 120, 210, 50, 0.5),
    ]
