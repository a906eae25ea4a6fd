"""Tests for standard errors and lookback selection against per-series reference fits."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pytest import approx

from tests import brute_force
from tests.helpers import collect_by_key, make_panel
from tests.odd_tables import walk
from tickerframe.models.linear import compute_monthly_factors
from tickerframe.models.linear_diagnostics import (
    search_lookback,
    compute_standard_errors,
)
from tickerframe.plans.refit import LinearModelStore
from tickerframe.queries import models


def reference_residuals(closes, lookback):
    model = brute_force.fit_linear_model(closes, lookback)
    return brute_force.linear_predictions(model, closes)[:-1] - closes[lookback:]


def assert_standard_errors_match(rows, ticker, closes, lookback=5):
    design = np.insert(sliding_window_view(closes[:-1], lookback), 0, 1, axis=1)
    terms = [
        rows[ticker, name]
        for name in ("intercept", *(f"coef_{lag}" for lag in range(lookback, 0, -1)))
    ]
    coefs = np.hstack(brute_force.fit_linear_model(closes, lookback))
    assert [term.estimate for term in terms] == approx(coefs, rel=1e-8, abs=1e-7)
    if np.linalg.matrix_rank(design, rtol=1e-12) <= lookback:
        assert all(term.std_error is None and term.t_value is None for term in terms)
        return
    residual_std = np.linalg.norm(reference_residuals(closes, lookback)) / np.sqrt(
        len(design) - lookback - 1
    )
    std_errors = residual_std * np.linalg.norm(np.linalg.pinv(design), axis=1)
    assert [term.std_error for term in terms] == approx(std_errors, rel=1e-6, abs=1e-7)
    assert all(
        term.t_value
        == (approx(term.estimate / term.std_error) if term.std_error else None)
        for term in terms
    )


def test_coefficient_standard_errors(spark, data_dir):
    rows = collect_by_key(
        models.linear_weight_errors(spark, data_dir), "ticker", "term"
    )
    train_closes = {
        ticker: series.train
        for ticker, series in brute_force.known_closes(data_dir).items()
        if series.n_train > 11
    }
    assert train_closes and len(rows) == 6 * len(train_closes)
    for ticker, closes in train_closes.items():
        assert_standard_errors_match(rows, ticker, closes)


def test_all_lookbacks_are_fitted_on_the_same_targets(spark, data_dir):
    rows = collect_by_key(
        models.linear_lookback_search(spark, data_dir), "ticker", "lookback"
    )
    train_closes = {
        ticker: series.train
        for ticker, series in brute_force.known_closes(data_dir).items()
        if series.n_train > 21
    }
    assert train_closes and len(rows) == 10 * len(train_closes)
    for ticker, closes in train_closes.items():
        lookbacks = np.arange(1, 11)
        fits = [rows[ticker, lookback] for lookback in lookbacks]
        variances = np.array(
            [
                np.mean(reference_residuals(closes[10 - n_lags :], n_lags) ** 2)
                for n_lags in lookbacks
            ]
        )
        assert [fit.rmse for fit in fits] == approx(
            np.sqrt(variances), rel=1e-8, abs=1e-7
        )
        assert {fit.n_samples for fit in fits} == {len(closes) - 10} and sum(
            fit.is_best for fit in fits
        ) == 1
        if variances.min() > 1e-12:
            aics = (len(closes) - 10) * (np.log(2 * np.pi * variances) + 1) + 2 * (
                lookbacks + 2
            )
            assert [fit.aic for fit in fits] == approx(aics, abs=1e-4) and fits[
                aics.argmin()
            ].is_best


@pytest.mark.parametrize("lookback", [1, 3])
def test_standard_errors_from_stored_factors_filtered_by_month(
    spark, tmp_path, lookback
):
    closes = np.array(walk(np.random.default_rng(4), 100))
    model_store = LinearModelStore(spark, str(tmp_path), lookback)
    model_store.build(make_panel(spark, a=closes))
    rows = collect_by_key(
        compute_standard_errors(
            model_store.factors.read().filter("month >= '2020-03-01'"), lookback
        ),
        "ticker",
        "term",
    )
    # January and February have 43 weekdays.
    assert_standard_errors_match(rows, "a", closes[43 - lookback :], lookback)


def test_exact_fit_singular_overflowing_and_short_series(spark):
    series = {
        "cycle": [10, 12, 11, 15, 13, 17] * 10,
        "flat": [39.28] * 60,
        "ramp": range(60),
        "short": range(11),
    }
    factors = compute_monthly_factors(
        make_panel(spark, absurd=[1e308, 1, -1e308] * 20, **series)
    )
    best_fits = collect_by_key(search_lookback(factors).filter("is_best"), "ticker")
    assert {
        ticker: (row.lookback, row.lag_rank, row.rmse, row.aic)
        for ticker, row in best_fits.items()
    } == {
        "cycle": (5, 5, 0, None),
        "flat": (1, 0, 0, None),
        "ramp": (1, 1, 0, None),
    }
    std_errors = {
        (row.ticker, row.std_error, row.t_value)
        for row in compute_standard_errors(factors).collect()
    }
    assert std_errors == {
        ("cycle", 0, None),
        ("flat", None, None),
        ("ramp", None, None),
        ("absurd", None, None),
    }
    assert (
        compute_standard_errors(factors.limit(0)).collect()
        == search_lookback(factors.limit(0)).collect()
        == []
    )
