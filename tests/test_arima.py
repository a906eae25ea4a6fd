"""Tests for the ARIMA models and the unit-root test against per-series reference implementations."""

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.helpers import assert_same_rows, collect_by_key
from tests.odd_tables import walk
from tickerframe.operators.samples import chronological_split
from tickerframe.queries import models


def simulate_arima(ar, ma=0.0, n_days=5000):
    noise = np.random.default_rng(3).normal(size=n_days)
    diffs = np.zeros(n_days)
    for t in range(len(ar), n_days):
        diffs[t] = (
            np.dot(ar, diffs[t - len(ar) : t][::-1]) + noise[t] + ma * noise[t - 1]
        )
    return 1000 + diffs.cumsum()


def test_least_squares_fits(spark, data_dir):
    expected = []
    for ticker, series in brute_force.known_closes(data_dir).items():
        if fit := brute_force.fit_autoregression(series.train):
            aic = brute_force.aic(fit[1], series.n_train - 1, 5)
            expected.append((ticker, "ok", series.n_train, *fit[0], fit[1], aic))
        else:
            expected.append((ticker, "failed", series.n_train, *[None] * 7))
    assert_same_rows(models.arima_fit(spark, data_dir), expected, rel=1e-8)


def test_forecasts(spark, data_dir):
    expected = []
    for ticker, series in brute_force.known_closes(data_dir).items():
        if fit := brute_force.fit_autoregression(series.train):
            test_idx = range(series.n_train, len(series.closes))
            forecast = brute_force.forecast_autoregression(
                series.train, fit[0], len(test_idx)
            )
            expected += [
                (ticker, k + 1, series.dates[t], series.closes[t], forecast[k])
                for k, t in enumerate(test_idx)
            ]
    assert_same_rows(models.arima_forecasts(spark, data_dir), expected, rel=1e-8)


def test_order_search(spark, data_dir):
    expected = []
    for ticker, series in brute_force.known_closes(data_dir).items():
        if brute_force.fit_autoregression(series.train):
            sigma2 = [
                brute_force.fit_autoregression(series.train, order)[1]
                for order in range(6)
            ]
            aic = [
                brute_force.aic(sigma2[order], series.n_train - 6, order)
                for order in range(6)
            ]
            expected += [
                (ticker, p, sigma2[p], aic[p], p == aic.index(min(aic)))
                for p in range(6)
            ]
    assert_same_rows(models.arima_order_search(spark, data_dir), expected, rel=1e-8)


def test_111_fits_are_at_least_as_good_as_grid_search(spark, data_dir):
    all_series = brute_force.known_closes(data_dir)
    fits = collect_by_key(models.arima_111_fit(spark, data_dir), "ticker")
    assert set(fits) == {
        ticker
        for ticker, series in all_series.items()
        if brute_force.can_fit_arima_111(series.train)
    }
    grid = np.meshgrid(np.arange(-19, 20) / 20, np.arange(-19, 20) / 20)
    for ticker, fit in fits.items():
        train = all_series[ticker].train
        assert fit.n_train == len(train) and abs(fit.ar_1) < 1 and abs(fit.ma_1) < 1
        assert fit.sigma2 == approx(
            np.mean(brute_force.arima_111_residuals(train, fit.ar_1, fit.ma_1) ** 2)
        )
        assert fit.sigma2 <= np.mean(
            brute_force.arima_111_residuals(train, *grid) ** 2, axis=0
        ).min() * (1 + 1e-9)
        assert fit.aic == approx(brute_force.aic(fit.sigma2, len(train) - 1, 2))


def test_111_forecasts(spark, data_dir):
    expected = []
    for ticker, _, ar, ma, *_ in models.arima_111_fit(spark, data_dir).collect():
        series = brute_force.known_closes(data_dir)[ticker]
        test_idx = range(series.n_train, len(series.closes))
        ma_term = ma * brute_force.arima_111_residuals(series.train, ar, ma)[-1]
        forecast = brute_force.forecast_autoregression(
            series.train, [ar], len(test_idx), ma_term
        )
        expected += [
            (ticker, k + 1, series.dates[t], series.closes[t], ar, ma, forecast[k])
            for k, t in enumerate(test_idx)
        ]
    assert_same_rows(models.arima_111_forecasts(spark, data_dir), expected)


def test_fallback(spark, data_dir):
    fallback_fits = collect_by_key(models.arima_111_fit(spark, data_dir), "ticker")
    expected = []
    for ticker, series in brute_force.known_closes(data_dir).items():
        if fit := brute_force.fit_autoregression(series.train):
            outcome = ("ok", "5,1,0", brute_force.aic(fit[1], series.n_train - 1, 5))
        elif brute_force.can_fit_arima_111(series.train):
            outcome = ("fallback", "1,1,1", fallback_fits[ticker].aic)
        else:
            outcome = ("failed", None, None)
        expected.append((ticker, series.n_train, *outcome))
    assert_same_rows(
        models.arima_fit_with_fallback(spark, data_dir), expected, rel=1e-8
    )


def test_likelihood_fits_maximise_exact_likelihood(spark, data_dir):
    all_series = brute_force.known_closes(data_dir)
    rng = np.random.default_rng(0)
    fits = collect_by_key(models.arima_likelihood_fit(spark, data_dir), "ticker")
    assert set(fits) == {
        ticker for ticker, series in all_series.items() if series.n_train >= 12
    }
    for ticker, fit in fits.items():
        train = all_series[ticker].train
        if fit.status == "failed":
            assert (
                fit[3:] == (None,) * 8 and brute_force.fit_autoregression(train) is None
            )
            continue
        diffs, coefs = np.diff(train), np.array(fit[3:8])
        assert fit.log_likelihood == approx(
            brute_force.log_likelihood(diffs, coefs, fit.sigma2), abs=1e-5
        )
        assert fit.aic == approx(12 - 2 * fit.log_likelihood)
        for scale in np.repeat([1e-3, 1e-2, 0.1, 0.5], 10):
            assert (
                brute_force.log_likelihood(diffs, rng.normal(coefs, scale))
                <= fit.log_likelihood + 1e-5
            )


def test_likelihood_forecasts(spark, data_dir):
    expected = []
    for fit in (
        models.arima_likelihood_fit(spark, data_dir).filter("status = 'ok'").collect()
    ):
        series = brute_force.known_closes(data_dir)[fit.ticker]
        test_idx = range(series.n_train, len(series.closes))
        forecast = brute_force.forecast_autoregression(
            series.train, fit[3:8], len(test_idx)
        )
        expected += [
            (fit.ticker, k + 1, series.dates[t], series.closes[t], forecast[k])
            for k, t in enumerate(test_idx)
        ]
    assert_same_rows(
        models.arima_likelihood_forecasts(spark, data_dir), expected, rel=1e-6
    )
