"""Tests for arbitrary-order ARIMA against reference recursions and simulated series with known coefficients."""

import math
from itertools import product

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.helpers import collect_by_key
from tests.odd_tables import walk
from tickerframe.operators.samples import chronological_split
from tickerframe.queries import models

KNOWN_WEIGHTS = {
    "2,1,2": ([0.9, -0.5], [0.4, 0.3]),
    "1,0,1": ([0.7], [0.4]),
    "0,2,2": ([], [-0.5, 0.25]),
    "3,1,0": ([0.3, -0.2, 0.4], []),
    "0,0,3": ([], [0.5, 0.1, -0.3]),
    "0,1,0": ([], []),
}


def reference_residuals(train, d, ar, ma):
    """Return the differenced closes and their residuals. Each coefficient may be an array of candidates."""
    values = list(np.diff(train, d) - (np.mean(train) if d == 0 else 0))
    residuals = [0.0] * (len(ma) + len(ar))
    for t in range(len(ar), len(values)):
        ar_term = sum(coef * values[t - lag] for lag, coef in enumerate(ar, start=1))
        residuals.append(
            values[t]
            - ar_term
            - sum(coef * residuals[-lag] for lag, coef in enumerate(ma, start=1))
        )
    return values, residuals[len(ma) + len(ar) :]


def reference_forecast(train, d, ar, ma, steps):
    values, residuals = reference_residuals(train, d, ar, ma)
    for _ in range(steps):
        values.append(
            np.dot(ar, values[::-1][: len(ar)]) + np.dot(ma, residuals[::-1][: len(ma)])
        )
        residuals.append(0.0)
    forecast = np.array(values[-steps:]) + (np.mean(train) if d == 0 else 0)
    for diff_order in reversed(range(d)):
        forecast = np.diff(train, diff_order)[-1] + forecast.cumsum()
    return forecast


def is_stationary_and_invertible(coefs, p):
    polynomials = ([1, *-np.array(coefs[:p])], [1, *coefs[p:]])
    return all(
        np.abs(np.roots(polynomial)).max(initial=0) < 1 - 1e-14
        for polynomial in polynomials
    )


def test_fits_are_at_least_as_good_as_grid_search_and_perturbations(spark, data_dir):
    fits = collect_by_key(
        models.arima_any_order(spark, data_dir), "ticker", "arima_order"
    )
    eligible_series = {
        ticker: series
        for ticker, series in brute_force.known_closes(data_dir).items()
        if series.n_train >= 12
    }
    assert len(fits) == 3 * len(eligible_series)
    for p, d, q in [(2, 1, 2), (1, 0, 1), (0, 2, 2)]:
        grid = [
            point
            for point in product(np.arange(-7, 8) / 4, repeat=p + q)
            if is_stationary_and_invertible(point, p)
        ]
        for ticker, series in eligible_series.items():
            fit = fits[ticker, f"{p},{d},{q}"]
            ar = [fit.ar_1, fit.ar_2]
            ma = [fit.ma_1, fit.ma_2]
            coefs = np.array(ar[:p] + ma[:q])
            assert (
                is_stationary_and_invertible(coefs, p)
                and not any(ar[p:] + ma[q:])
                and fit.n_train == series.n_train
            )
            perturbed = [
                coefs + step * direction
                for direction in np.eye(p + q)
                for step in (0.01, -0.01)
            ]
            points = np.array(
                [
                    coefs,
                    *grid,
                    *(
                        point
                        for point in perturbed
                        if is_stationary_and_invertible(point, p)
                    ),
                ]
            ).T
            sigma2 = np.mean(
                np.square(
                    reference_residuals(series.train, d, points[:p], points[p:])[1]
                ),
                axis=0,
            )
            assert fit.sigma2 == approx(sigma2[0], rel=1e-7, abs=1e-9), (
                ticker,
                p,
                d,
                q,
            )
            assert fit.sigma2 <= 1.001 * sigma2.min() + 1e-9, (ticker, p, d, q)
            aic = (
                brute_force.aic(fit.sigma2, series.n_train - d, p + q + (d == 0))
                if fit.sigma2 >= 1e-12
                else None
            )
            assert fit.aic == approx(aic)
            test = series.closes[series.n_train :]
            forecast_errors = (
                reference_forecast(series.train, d, ar[:p], ma[:q], len(test)) - test
            )
            assert fit.test_mae == approx(
                np.abs(forecast_errors).mean(), rel=1e-7, abs=1e-9
            ), (ticker, p, d, q)
