"""Tests for the linear models against a per-series reference least-squares solver."""

from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.helpers import assert_same_rows, collect_by_key, make_panel, weekdays
from tests.odd_tables import walk
from tickerframe.models.linear import (
    fit_from_factors,
    fit_linear,
    compute_monthly_factors,
    predict_linear,
    walk_forward,
    with_training_error,
)
from tickerframe.operators.samples import chronological_split
from tickerframe.queries import models, streams
from tickerframe.queries.inputs_sql import MERGED_CTE
from tickerframe.sources.stored_table import store

TOLERANCE = {"rel": 1e-8, "abs": 1e-7}


def held_out(data_dir):
    """Yield (ticker, target dates, origin dates, actual closes, predicted closes) for each ticker with test samples."""
    for ticker, series in brute_force.known_closes(data_dir).items():
        dates = series.dates[series.n_train :]
        closes = series.closes[series.n_train :]
        if len(closes) > 5:
            predicted = brute_force.linear_predictions(
                brute_force.fit_linear_model(series.train), closes
            )
            yield ticker, dates[5:], dates[4:-1], closes[5:], predicted[:-1]


def next_close(ticker, model, series):
    predicted = brute_force.linear_predictions(model, series.closes)[-1]
    last_close = series.closes[-1]
    return (
        ticker,
        series.dates[-1],
        last_close,
        predicted,
        brute_force.signal(predicted, last_close),
    )


def test_fits(spark, data_dir):
    expected = []
    for ticker, series in brute_force.known_closes(data_dir).items():
        if series.n_train <= 5:
            expected.append((ticker, "too_short", 0, *[None] * 7))
            continue
        intercept, slopes = model = brute_force.fit_linear_model(series.train)
        errors = (
            brute_force.linear_predictions(model, series.train)[:-1] - series.train[5:]
        )
        expected.append(
            (ticker, "ok", len(errors), intercept, *slopes, np.abs(errors).mean())
        )
    assert_same_rows(models.linear_fit(spark, data_dir), expected, **TOLERANCE)


def test_predictions(spark, data_dir):
    expected = [
        (ticker, *row)
        for ticker, *columns in held_out(data_dir)
        for row in zip(*columns, strict=True)
    ]
    assert_same_rows(models.linear_predictions(spark, data_dir), expected, **TOLERANCE)


def test_backtests(spark, data_dir):
    results = {
        ticker: brute_force.backtest(*closes)
        for ticker, _, _, *closes in held_out(data_dir)
    }
    expected = [(ticker, *result) for ticker, result in results.items() if result]
    assert_same_rows(models.linear_backtest(spark, data_dir), expected)


def test_next_close_forecasts(spark, data_dir):
    expected = [
        next_close(ticker, brute_force.fit_linear_model(series.closes), series)
        for ticker, series in brute_force.known_closes(data_dir).items()
        if len(series.closes) > 5
    ]
    assert_same_rows(models.next_close_forecast(spark, data_dir), expected, **TOLERANCE)


def test_streaming_updates_change_inputs_without_refitting(spark, data_dir):
    updated = brute_force.load_price_series(
        f"WITH {MERGED_CTE} SELECT * FROM merged WHERE close_price IS NOT NULL",
        data_dir,
    )
    expected = [
        next_close(ticker, brute_force.fit_linear_model(series.closes), updated[ticker])
        for ticker, series in brute_force.known_closes(data_dir).items()
        if len(series.closes) > 5 and len(updated[ticker].closes) >= 5
    ]
    assert_same_rows(
        streams.stream_next_close_signals(spark, data_dir), expected, **TOLERANCE
    )


def test_walk_forward_with_expanding_window(spark, data_dir):
    expected = []
    for ticker, (dates, closes) in brute_force.known_closes(data_dir).items():
        months, starts, sizes = np.unique(
            [f"{date:%Y-%m}" for date in dates], return_index=True, return_counts=True
        )
        for month, start, size in zip(
            months.tolist(), starts.tolist(), sizes.tolist(), strict=True
        ):
            if start - 5 >= 30:
                model = brute_force.fit_linear_model(closes[:start])
                window = closes[start - 5 : start + size]
                errors = brute_force.linear_predictions(model, window)[:-1] - window[5:]
                expected.append(
                    (
                        ticker,
                        month,
                        start - 5,
                        size,
                        np.abs(errors).mean(),
                        np.sqrt(np.mean(errors**2)),
                    )
                )
    assert_same_rows(models.walk_forward_linear(spark, data_dir), expected, **TOLERANCE)


def test_walk_forward_with_rolling_year_window(spark, data_dir):
    expected = []
    for ticker, (dates, closes) in brute_force.known_closes(data_dir).items():
        months = np.array(dates, "datetime64[M]")
        for month in np.unique(months):
            train_start, start, end = np.maximum(
                np.searchsorted(months, [month - 12, month, month + 1]), 5
            ).tolist()
            if start - train_start >= 30:
                model = brute_force.fit_linear_model(closes[train_start - 5 : start])
                window = closes[start - 5 : end]
                errors = brute_force.linear_predictions(model, window)[:-1] - window[5:]
                metrics = np.abs(errors).mean(), np.sqrt(np.mean(errors**2))
                expected.append(
                    (ticker, str(month), start - train_start, end - start, *metrics)
                )
    assert_same_rows(models.rolling_year_linear(spark, data_dir), expected, **TOLERANCE)


def test_stored_factors_merge_with_new_monthly_factors(spark, tmp_path):
    closes = np.array(walk(np.random.default_rng(2), 100))
    panel = make_panel(spark, a=closes)
    stored_df = store(
        compute_monthly_factors(panel.filter("trade_date < '2020-04-01'")),
        str(tmp_path),
    )
    new_df = compute_monthly_factors(panel.filter("trade_date >= '2020-03-20'")).filter(
        "month >= '2020-04-01'"
    )
    assert fit_from_factors(new_df.union(stored_df)).first()[2:] == approx(
        (95, *np.hstack(brute_force.fit_linear_model(closes)))
    )


def test_exact_and_singular_fits(spark):
    panel = make_panel(
        spark, cycle=[10, 12, 11, 15, 13, 17] * 10, flat=[39.28] * 60, ramp=range(60)
    )
    fits = collect_by_key(fit_linear(chronological_split(panel)), "ticker")
    assert fits["cycle"][3:] == approx((78, -1, -1, -1, -1, -1))
    assert fits["flat"][3:] == (39.28, 0, 0, 0, 0, 0)
    assert fits["ramp"][3:] == approx((3, 0.2, 0.2, 0.2, 0.2, 0.2))


@pytest.mark.parametrize("lookback", [1, 3, 8])
def test_custom_lookbacks(spark, lookback):
    closes = np.array(walk(np.random.default_rng(lookback), 100))
    fit = fit_linear(chronological_split(make_panel(spark, a=closes)), lookback).first()
    intercept, slopes = brute_force.fit_linear_model(closes[:80], lookback)
    assert fit[2:] == approx((80 - lookback, intercept, *slopes))


def test_slopes_are_shift_and_scale_invariant(spark):
    closes = np.array(walk(np.random.default_rng(1), 100))
    panel = make_panel(
        spark, plain=closes, high=closes + 1e6, tiny=closes * 1e-9, huge=closes * 1e12
    )
    fits = collect_by_key(fit_linear(chronological_split(panel)), "ticker")
    for ticker in ("high", "tiny", "huge"):
        assert fits[ticker][4:] == approx(fits["plain"][4:], abs=1e-8)


def test_overflow_fails_only_the_affected_ticker(spark):
    panel = make_panel(
        spark,
        absurd=[1e308, 1, -1e308] * 20,
        vast=[1e200, 1, 3e200] * 20,
        fine=range(60),
    )
    split_df = chronological_split(panel)
    fits = with_training_error(fit_linear(split_df), split_df)
    assert {row.ticker: row.status for row in fits.collect()} == {
        "absurd": "failed",
        "vast": "ok",
        "fine": "ok",
    }
    assert {row.ticker for row in predict_linear(fits, split_df).collect()} == {
        "vast",
        "fine",
    }


def test_fits_match_svd_on_short_series_with_halts_and_spikes(spark):
    rng = np.random.default_rng(0)
    series = {
        "spike": [
            387.08,
            402.36,
            405.5,
            406.19,
            405.99,
            425.66,
            429.64,
            4239.8,
            422.36,
            412.6,
            418.58,
        ]
    }
    for n in range(600):
        closes = np.array(walk(rng, rng.integers(11, 20), rng.uniform(5, 500)))
        idx = rng.integers(11)
        closes[idx : idx + (1 if n % 2 else 4)] = round(
            closes[idx] * (10 if n % 2 else 1), 2
        )
        series[str(n)] = closes.tolist()
    fits = collect_by_key(
        fit_linear(chronological_split(make_panel(spark, **series), 1)), "ticker"
    )
    for ticker, closes in series.items():
        expected = np.hstack(brute_force.fit_linear_model(np.array(closes)))
        assert np.abs(fits[ticker][3:] - expected).max() <= max(
            1e-6, 1e-10 * np.abs(expected).max()
        )


def fit_exact_model(closes):
    """Return the intercept and minimum-norm slopes (oldest lag first) via conjugate gradients in exact arithmetic."""
    samples = np.array(
        [
            [Fraction(close) for close in closes[n : n + 6]]
            for n in range(len(closes) - 5)
        ]
    )
    means = samples.sum(axis=0) / len(samples)
    gram = (samples - means).T @ (samples - means)
    slopes = 0 * means[:-1]
    residual = gram[:-1, -1]
    direction = gram[:-1, -1]
    while squared_norm := residual @ residual:
        gram_direction = gram[:-1, :-1] @ direction
        step = squared_norm / (direction @ gram_direction)
        slopes = slopes + step * direction
        residual = residual - step * gram_direction
        direction = residual + (residual @ residual) / squared_norm * direction
    return means[-1] - means[:-1] @ slopes, slopes


def test_precision_is_comparable_to_svd_with_long_halts_and_spikes(spark):
    rng, series = np.random.default_rng(3), {}
    for n in range(150):
        # January and February have 43 weekdays. After a halt, only the last few vary, and one may contain a spike.
        closes, halt_end = np.array(walk(rng, 48, rng.uniform(5, 500))), rng.integers(
            30, 42
        )
        closes[:halt_end] = closes[halt_end - 1]
        closes[rng.integers(halt_end, 48)] *= 10 if n % 3 else 1
        series[str(n)] = closes.round(2)
    panel = make_panel(spark, **series)
    walk_forward_metrics = collect_by_key(walk_forward(panel), "ticker")
    fits = collect_by_key(
        fit_linear(chronological_split(panel.filter("trade_date < '2020-03-01'"), 1)),
        "ticker",
    )

    def get_mae_and_coefs(model, closes):
        mae = np.abs(
            brute_force.linear_predictions(model, closes[38:])[:-1] - closes[43:]
        ).mean()
        return np.array([mae, model[0], *model[1]], float)

    spark_errors, svd_errors = [], []
    for ticker, closes in series.items():
        exact = get_mae_and_coefs(
            fit_exact_model(closes[:43]), np.array(list(map(Fraction, closes)))
        )
        scales = np.maximum(1, [exact[0], *[np.abs(exact[1:]).max()] * 6])
        spark_errors.append(
            np.max(
                np.abs([walk_forward_metrics[ticker].mae, *fits[ticker][3:]] - exact)
                / scales
            )
        )
        svd_errors.append(
            np.max(
                np.abs(
                    get_mae_and_coefs(brute_force.fit_linear_model(closes[:43]), closes)
                    - exact
                )
                / scales
            )
        )
    quantiles = [0.5, 0.9, 0.99, 1]
    assert np.all(
        np.quantile(spark_errors, quantiles) <= 5 * np.quantile(svd_errors, quantiles)
    )
    assert np.median(spark_errors) < 1e-12
