"""GARCH(1,1) volatility (Bollerslev, 1986), fitted by Gaussian quasi-maximum likelihood."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.analytics.returns import closing_prices
from tickloom.functions.times import MINUTE

_SCHEMA = (
    "product_id string, return_count bigint, mean_square double, omega double, alpha double,"
    " beta double, loss double, next_variance double"
)
_START_ALPHAS = (0.0, 0.05, 0.1)
_START_BETAS = (0.0, 0.5, 0.85)
_NUM_STARTS_TO_REFINE = 2
_LOWER_BOUNDS = (1e-8, 0.0, 0.0)
_MAX_PERSISTENCE = 1 - 1e-6
_MAX_STEPS = 60
_TOLERANCE = 1e-8


def fit_garch(ticks: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit each product's one-minute percentage returns and forecast the next variance.

    Ticks are first aggregated to minute closes. The likelihood is sequential and evaluated many
    times, so each product is fitted in one task: 8 MB per year, regardless of trade volume.
    """

    def fit_product(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        prices = pa.Table.from_batches(batches).sort_by("period")["close"].to_numpy()
        sq_returns = (100 * np.log(prices[1:] / prices[:-1])) ** 2
        if len(sq_returns) >= min_returns and sq_returns.any():
            yield pa.RecordBatch.from_pylist(
                [{"product_id": key[0].as_py(), **_fit(sq_returns)}]
            )

    return (
        closing_prices(ticks, MINUTE)
        .groupBy("product_id")
        .applyInArrow(fit_product, _SCHEMA)
    )


def _fit(sq_returns: np.ndarray) -> dict[str, float]:
    """Scale squared returns to unit mean and optimise from the best points of a coarse grid."""
    mean_square = sq_returns.mean()
    scaled = sq_returns / mean_square
    grid = [
        np.array([1 - a - b, a, b]) for a, b in product(_START_ALPHAS, _START_BETAS)
    ]
    starts = sorted(grid, key=lambda start: _loss(start, scaled))[
        :_NUM_STARTS_TO_REFINE
    ]
    best = min(
        (_refine(start, scaled) for start in starts), key=lambda fit: _loss(fit, scaled)
    )
    return {
        "return_count": len(sq_returns),
        "mean_square": mean_square,
        "omega": best[0] * mean_square,
        "alpha": best[1],
        "beta": best[2],
        "loss": _loss(best, scaled) + np.log(mean_square),
        "next_variance": _variances(best, scaled)[-1] * mean_square,
    }


def _refine(params: np.ndarray, sq_returns: np.ndarray) -> np.ndarray:
    """Run damped Fisher scoring within the bounds, accepting only steps that lower the loss."""
    loss, damping = _loss(params, sq_returns), 1e-3
    for _ in range(_MAX_STEPS):
        variances = _variances(params, sq_returns)[:-1]
        inputs = np.stack([np.ones_like(sq_returns), sq_returns, variances])[:, :-1]
        grads = _decayed_sums(np.pad(inputs, ((0, 0), (1, 0))), params[2]) / variances
        score = grads @ (sq_returns / variances - 1)
        free = (params > _LOWER_BOUNDS) | (score > 0)
        fisher_info = grads[free] @ grads[free].T + damping * len(sq_returns) * np.eye(
            free.sum()
        )
        candidate = params.copy()
        candidate[free] += np.linalg.solve(fisher_info, score[free])
        candidate = np.maximum(candidate, _LOWER_BOUNDS)
        candidate[1:] *= _MAX_PERSISTENCE / max(candidate[1:].sum(), _MAX_PERSISTENCE)
        improvement = loss - _loss(candidate, sq_returns)
        if improvement > 0:
            params, loss = candidate, loss - improvement
        if abs(improvement) < _TOLERANCE:
            break
        damping = max(damping / 4, 1e-9) if improvement > 0 else damping * 10
    return params


def _loss(params: np.ndarray, sq_returns: np.ndarray) -> float:
    variances = _variances(params, sq_returns)[:-1]
    return float(np.mean(np.log(variances) + sq_returns / variances))


def _variances(params: np.ndarray, sq_returns: np.ndarray) -> np.ndarray:
    """Return the conditional variances, starting at 1, followed by the one-step-ahead forecast."""
    omega, alpha, beta = params
    return _decayed_sums(np.concatenate([[1.0], omega + alpha * sq_returns]), beta)


def _decayed_sums(inputs: np.ndarray, decay: float) -> np.ndarray:
    """Compute y[t] = inputs[t] + decay * y[t - 1] along the last axis by recursive doubling."""
    sums, offset = inputs.copy(), 1
    while offset < sums.shape[-1] and decay > 1e-30:
        sums[..., offset:] += decay * sums[..., :-offset]
        offset, decay = 2 * offset, decay * decay
    return sums
