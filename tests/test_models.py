"""Tests for models against known parameters, brute-force results and held-out data."""

import math
import random
from itertools import accumulate, groupby, product
from statistics import fmean

import numpy as np
import pytest

from tests.builders import at, make_edge_case_ticks, make_tick, to_frame
from tests.compare import sort_rows, collect_sorted
from tickloom.models import anomalies, order_flow
from tickloom.models.garch import fit_garch
from tickloom.models.rates import RateModel
from tickloom.models.regimes import find_regimes, build_hourly_features
from tickloom.plans.models import CUTOFF
from tickloom.sources.datasets import read_ticks


def garch_loss(returns, omega, alpha, beta):
    """Return the mean GARCH(1,1) loss and the one-step-ahead variance forecast."""
    variance = fmean(r * r for r in returns)
    losses = []
    for r in returns:
        losses.append(math.log(variance) + r * r / variance)
        variance = omega + alpha * r * r + beta * variance
    return fmean(losses), variance


def test_garch_recovers_known_parameters_and_reports_loss(spark):
    rng = random.Random(0)
    variance = 0.1
    garch_returns = []
    for _ in range(6_000):
        garch_returns.append(rng.gauss(0, math.sqrt(variance)))
        variance = 0.01 + 0.15 * garch_returns[-1] ** 2 + 0.75 * variance
    returns = {
        "CLUSTERED": garch_returns,
        "ONE-JUMP": [0.0] * 20 + [5.0] + [0.0] * 20,
        "FLAT": [0.0] * 40,
        "SHORT": garch_returns[:29],
    }
    ticks = [
        make_tick(product_id, step, 120 * step, math.exp(cumulative_return / 100))
        for product_id, product_returns in returns.items()
        for step, cumulative_return in enumerate(accumulate(product_returns, initial=0))
    ]
    ticks += [
        make_tick("CLUSTERED", -1, 60, 0.0),
        make_tick("CLUSTERED", -2, None, 5.0),
    ]
    fits = {fit.product_id: fit for fit in fit_garch(to_frame(spark, ticks)).collect()}

    assert set(fits) == {"CLUSTERED", "ONE-JUMP"}
    assert fits["CLUSTERED"].alpha == pytest.approx(0.15, abs=0.04)
    assert fits["CLUSTERED"].beta == pytest.approx(0.75, abs=0.06)
    for product_id, fit in fits.items():
        assert (
            fit.omega > 0
            and fit.alpha >= 0
            and fit.beta >= 0
            and fit.alpha + fit.beta < 1
        )
        expected = garch_loss(returns[product_id], fit.omega, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_variance) == pytest.approx(expected)
        for alpha, beta in product((0, 0.05, 0.1), (0, 0.5, 0.85)):
            omega = fit.mean_square * (1 - alpha - beta)
            assert (
                fit.loss
                <= garch_loss(returns[product_id], omega, alpha, beta)[0] + 1e-9
            )


def test_rate_model_is_not_dominated_by_high_volume_product(spark):
    high_volume_df = spark.range(100_000).selectExpr(
        "'BUSY' AS product_id", "0 AS x", "0 AS label"
    )
    low_volume_df = spark.range(2_000).selectExpr(
        "string(id % 10) AS product_id", "0 AS x", "1 AS label"
    )
    model = RateModel.fit(high_volume_df.union(low_volume_df), {"x": 1})
    assert model.rates[0] > 0.8
    assert model.base_rate == 2_000 / 102_000


def test_side_model_is_as_accurate_as_midpoint_rule(spark, recorded_large, tmp_path):
    ticks_df = read_ticks(spark, recorded_large)
    scores_df = order_flow.infer_sides(ticks_df, CUTOFF, str(tmp_path))
    rows = (
        scores_df.join(ticks_df, ["product_id", "trade_id"])
        .where("label IS NOT NULL")
        .collect()
    )
    model_accuracy = fmean((row.p_buy >= 0.5) == row.label for row in rows)
    rule_accuracy = fmean(
        (row.price > (row.best_bid + row.best_ask) / 2) == row.label for row in rows
    )

    assert min(row.time for row in rows) >= CUTOFF
    assert model_accuracy >= rule_accuracy - 0.01
    (metrics,) = collect_sorted(spark.read.parquet(str(tmp_path / "metrics")))
    assert metrics == pytest.approx((len(rows), model_accuracy, rule_accuracy))


def test_side_model_has_no_label_leakage(spark, tmp_path):
    ticks = make_edge_case_ticks(400)
    masked_ticks = [
        row | {"side": None} if (row["time"] or at(0)) >= CUTOFF else row
        for row in ticks
    ]
    scores_df, masked_scores_df = (
        order_flow.infer_sides(
            to_frame(spark, rows), CUTOFF, str(tmp_path / name)
        ).drop("label")
        for name, rows in (("seen", ticks), ("unseen", masked_ticks))
    )
    assert collect_sorted(scores_df) == collect_sorted(masked_scores_df) != []


def test_direction_model_outperforms_constant_baseline(spark, recorded_large, tmp_path):
    scores_df = order_flow.predict_direction(
        read_ticks(spark, recorded_large), CUTOFF, str(tmp_path)
    )
    rows = scores_df.where("label IS NOT NULL").collect()
    brier_score = fmean((row.label - row.p_up) ** 2 for row in rows)
    base_rate = fmean(row.label for row in rows)

    assert brier_score < base_rate * (1 - base_rate)
    metrics = spark.read.parquet(str(tmp_path / "metrics")).first()
    assert metrics.model_error == pytest.approx(brier_score)
    assert metrics.model_error < metrics.constant_error


def test_direction_labels_and_default_prediction_without_training_data(spark, tmp_path):
    ticks = make_edge_case_ticks(300)
    valid_ticks = [row for row in ticks if row["time"] and (row["price"] or 0) > 0]
    valid_ticks.sort(key=lambda row: (row["product_id"], row["time"], row["trade_id"]))
    expected = []
    for product_id, rows in groupby(valid_ticks, lambda row: row["product_id"]):
        trade_ids, prices = zip(*((row["trade_id"], row["price"]) for row in rows))
        for i, price in enumerate(prices):
            label = next(
                (
                    int(future_price > price)
                    for future_price in prices[i:]
                    if future_price != price
                ),
                None,
            )
            expected.append((product_id, trade_ids[i], label, 0.5))

    scores_df = order_flow.predict_direction(
        to_frame(spark, ticks), at(-10_000), str(tmp_path)
    )
    assert collect_sorted(scores_df) == sort_rows(expected)


def test_hourly_features_require_two_trades_and_normalize_activity_per_product(spark):
    hourly_prices = {0: (1.0, math.e), 1: (2.0,) * 6, 2: (3.0, 0.0)}
    ticks = [
        make_tick("A", 0, 3600 * hour, price)
        for hour in hourly_prices
        for price in hourly_prices[hour]
    ]
    ticks += [make_tick("B", 0, 0, 1.0)] * 3
    assert collect_sorted(build_hourly_features(to_frame(spark, ticks))) == [
        ("A", at(0), 1.0, 0.5),
        ("A", at(3600), 0.0, 1.5),
        ("B", at(0), 0.0, 1.0),
    ]


def test_regime_clusters_converge_and_are_ordered_by_log_range(spark):
    ticks_df = to_frame(spark, make_edge_case_ticks(1_500))
    regimes_df = find_regimes(ticks_df, seed=3)
    regimes_pdf = regimes_df.toArrow().to_pandas()
    points = regimes_pdf[["log_range", "activity"]]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(regimes_pdf["regime"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2]
    assert centroids["log_range"].is_monotonic_increasing
    assert (distances.argmin(axis=1) == regimes_pdf["regime"]).mean() >= 0.99
    assert collect_sorted(
        find_regimes(ticks_df.repartition(5), seed=3)
    ) == collect_sorted(regimes_df)


def test_anomaly_scores_match_mahalanobis_distance_and_detect_injected_outlier(spark):
    rng = random.Random(2)
    ticks = [
        make_tick(
            "A",
            n,
            10 * n + 5 * rng.random(),
            rng.gauss(100, 0.1),
            best_bid=99.9,
            best_ask=rng.uniform(100, 100.2),
            last_size=1e6 if n == 123 else rng.uniform(1, 2),
        )
        for n in range(400)
    ]
    features_df = anomalies.tick_features(
        to_frame(spark, [*ticks, make_tick("LONE", 1, 0, 1.0)])
    )
    scores_pdf = (
        anomalies.score_ticks(features_df, anomalies.fit_profiles(features_df))
        .toArrow()
        .to_pandas()
    )
    product_scores_pdf = scores_pdf[scores_pdf["product_id"] == "A"].sort_values(
        "trade_id"
    )

    product_features_pdf = (
        features_df.where("product_id = 'A'")
        .toArrow()
        .to_pandas()
        .sort_values("trade_id")
    )
    values = product_features_pdf[list(anomalies.FEATURES)]
    centred = (values - values.mean()).fillna(0).to_numpy()
    inverse_cov = np.linalg.inv(values.cov(ddof=0))
    expected = np.sqrt((centred @ inverse_cov * centred).sum(axis=1))
    np.testing.assert_allclose(product_scores_pdf["score"], expected, rtol=1e-2)
    top_anomaly = product_scores_pdf.loc[product_scores_pdf["score"].idxmax()]
    assert (top_anomaly["trade_id"], top_anomaly["main_feature"]) == (123, "log_size")
    assert list(scores_pdf[scores_pdf["product_id"] == "LONE"]["score"]) == [0]
