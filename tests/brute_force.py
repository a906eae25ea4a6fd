"""Brute-force, single-series reference implementations of the models and strategy, used to verify the Spark jobs."""

import math
from decimal import Decimal
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.helpers import run_sql
from tickerframe.queries.inputs_sql import CLOSES_CTE


class PriceSeries(NamedTuple):
    dates: list
    closes: np.ndarray

    @property
    def n_train(self) -> int:
        return len(self.closes) * 4 // 5

    @property
    def train(self) -> np.ndarray:
        return self.closes[: self.n_train]


def load_price_series(query: str, data_dir: str) -> dict[str, PriceSeries]:
    """Run a query and return each ticker's closing prices in date order."""
    aggregates = "list(trade_date ORDER BY trade_date) AS dates, list(close_price ORDER BY trade_date) AS closes"
    rows = run_sql(
        f"SELECT ticker, {aggregates} FROM ({query}) GROUP BY ticker", data_dir
    ).to_pylist()
    return {
        row["ticker"]: PriceSeries(row["dates"], np.array(row["closes"]))
        for row in rows
    }


@cache
def known_closes(data_dir: str) -> dict[str, PriceSeries]:
    return load_price_series(f"WITH {CLOSES_CTE} SELECT * FROM closes", data_dir)


def fit_linear_model(closes: np.ndarray, lookback: int = 5) -> tuple[float, np.ndarray]:
    """Return the intercept and slopes, oldest lag first. Centring in exact decimals avoids inflating the rank."""
    decimals = np.array([Decimal(str(close)) for close in closes])
    samples = sliding_window_view(
        (decimals - decimals[lookback - 1]).astype(float), lookback + 1
    )
    centred = samples - samples[0]
    centred = centred - centred.mean(axis=0)
    slopes = np.linalg.lstsq(centred[:, :-1], centred[:, -1], rcond=1e-12)[0]
    means = sliding_window_view(closes, lookback + 1).mean(axis=0)
    return means[-1] - means[:-1] @ slopes, slopes


def linear_predictions(
    model: tuple[float, np.ndarray], closes: np.ndarray
) -> np.ndarray:
    """Predict one step ahead for each sliding window; the last prediction is for the next, unobserved close."""
    intercept, slopes = model
    return intercept + sliding_window_view(closes, len(slopes)) @ slopes


def fit_least_squares(
    design: np.ndarray, response: np.ndarray
) -> tuple[np.ndarray, float] | None:
    """Return the weights and residual sum of squares, or None if the fit is singular or perfect."""
    if (
        np.linalg.matrix_rank(np.column_stack([design, response]), rtol=1e-10)
        <= design.shape[1]
    ):
        return None
    weights = np.linalg.lstsq(design, response)[0]
    return weights, float(np.sum((response - design @ weights) ** 2))


def fit_autoregression(
    train: np.ndarray, order: int = 5, max_order: int = 5
) -> tuple[np.ndarray, float] | None:
    """Fit an AR model to first differences; return the weights (latest lag first) and mean squared residual."""
    if len(train) < 2 * max_order + 2:
        return None
    samples = sliding_window_view(np.diff(train), max_order + 1)[:, ::-1]
    fit = fit_least_squares(samples[:, 1 : order + 1], samples[:, 0])
    return fit and (fit[0], fit[1] / len(samples))


def forecast_autoregression(
    train: np.ndarray, weights, steps: int, first_step_offset: float = 0.0
) -> list[float]:
    diffs, closes = list(np.diff(train)), [train[-1]]
    for step in range(steps):
        next_diff = sum(
            weight * diffs[-lag] for lag, weight in enumerate(weights, start=1)
        )
        diffs.append(next_diff + (first_step_offset if step == 0 else 0))
        closes.append(closes[-1] + diffs[-1])
    return closes[1:]


def can_fit_arima_111(train: np.ndarray) -> bool:
    return len(train) >= 5 and np.ptp(np.diff(train)[1:]) > 1e-9


def arima_111_residuals(train: np.ndarray, ar, ma) -> np.ndarray:
    """Return the residuals, starting at the second differenced value. ``ar`` and ``ma`` may be arrays."""
    diffs, residuals = np.diff(train), [0 * ar]
    for t in range(1, len(diffs)):
        residuals.append(diffs[t] - ar * diffs[t - 1] - ma * residuals[-1])
    return np.array(residuals[1:])


def aic(sigma2: float, n_obs: int, n_weights: int) -> float | None:
    return (
        n_obs * (math.log(2 * math.pi * sigma2) + 1) + 2 * (n_weights + 1)
        if sigma2
        else None
    )


def log_likelihood(
    diffs: np.ndarray, weights: np.ndarray, sigma2: float | None = None
) -> float:
    """Return the exact Gaussian log-likelihood of an AR model, using the maximum-likelihood variance by default."""
    order = len(weights)
    companion = np.vstack([weights, np.eye(order)[:-1]])
    if np.abs(np.linalg.eigvals(companion)).max() >= 1:
        return -math.inf
    stationary = np.linalg.solve(
        np.eye(order**2) - np.kron(companion, companion), np.eye(order**2)[0]
    )
    covariance = stationary.reshape(order, order)
    samples = sliding_window_view(diffs, order + 1)[:, ::-1]
    sum_sq = np.sum((samples[:, 0] - samples[:, 1:] @ weights) ** 2)
    sum_sq += diffs[:order] @ np.linalg.solve(covariance, diffs[:order])
    sigma2 = sigma2 or sum_sq / len(diffs)
    return (
        -(
            len(diffs) * math.log(2 * math.pi * sigma2)
            + np.linalg.slogdet(covariance)[1]
            + sum_sq / sigma2
        )
        / 2
    )


def dickey_fuller(train: np.ndarray) -> tuple[int, float] | None:
    """Return the AIC-selected lag order and the ADF statistic, fitting one regression per candidate order."""
    if len(train) < 4:
        return None
    diffs = np.diff(train)

    def build_design_matrix(lags, start):
        return np.array(
            [
                [1, train[t] - train[0], *diffs[t - lags : t]]
                for t in range(start, len(diffs))
            ]
        )

    max_lags = min(math.ceil(12 * (len(train) / 100) ** 0.25), len(train) // 2 - 2)
    fits = [
        fit_least_squares(build_design_matrix(lags, max_lags), diffs[max_lags:])
        for lags in range(max_lags + 1)
    ]
    if None in fits:
        return None
    n_obs = len(diffs) - max_lags
    lags = min(range(max_lags + 1), key=lambda k: aic(fits[k][1] / n_obs, n_obs, k))
    regressors = build_design_matrix(lags, lags)
    weights, rss = fit_least_squares(regressors, diffs[lags:])
    variance = (
        rss
        / (len(regressors) - lags - 2)
        * np.linalg.inv(regressors.T @ regressors)[1, 1]
    )
    return lags, weights[1] / math.sqrt(variance)


def signal(predicted: float, price: float) -> str | None:
    if price > 0 and predicted > price * 1.01:
        return "BUY"
    return "SELL" if price > 0 and predicted < price * 0.99 else None


def backtest(actual, predicted) -> tuple | None:
    """Return the final value, total return, trade count and buy-and-hold return, or None if no price is positive."""
    days = [
        (price, signal(forecast, price))
        for price, forecast in zip(actual, predicted, strict=True)
        if price > 0
    ]
    if not days:
        return None
    equity, position, n_trades = 10_000.0, "SELL", 0
    for (price, target_position), (next_price, _) in zip(
        days, [*days[1:], days[-1]], strict=True
    ):
        n_trades += target_position not in (None, position)
        position = target_position or position
        equity *= next_price / price if position == "BUY" else 1
    return equity, equity / 100 - 100, n_trades, 100 * (days[-1][0] / days[0][0] - 1)
