"""Tests comparing incremental linear model refreshes with a full refit on corrected history. All prices are synthetic."""

import random

import numpy as np
import pytest
from pytest import approx

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    day,
    make_df,
    run_sql,
    weekdays,
)
from tickerframe.errors import InputError
from tickerframe.models.linear import compute_monthly_factors
from tickerframe.plans.refit import (
    LinearModelStore,
    count_closes_per_month,
    months_to_read,
)
from tickerframe.queries import models
from tickerframe.queries.inputs_sql import MERGED_CTE
from tickerframe.schemas import BAR_NUMERIC_COLUMNS

WEIGHT_COLUMNS = ["intercept", *(f"coef_{lag}" for lag in range(5, 0, -1))]


def make_close_panel(spark, closes: dict):
    rows = [(*key, close) for key, close in closes.items()]
    return make_df(spark, rows, "ticker string, trade_date date, close_price double")


def make_bar_updates(spark, closes: dict):
    numeric_exprs = [f"close_price AS {name}" for name in BAR_NUMERIC_COLUMNS]
    return make_close_panel(spark, closes).selectExpr(
        "1L AS update_id", "ticker", "trade_date", *numeric_exprs
    )


def history(ticker: str, dates, seed: int = 0) -> dict:
    closes = 100 + np.random.default_rng(seed).normal(size=len(dates)).cumsum()
    return {
        (ticker, date): close
        for date, close in zip(dates, closes.round(2).tolist(), strict=True)
    }


def assert_least_squares(models_df, closes: dict):
    """Assert that each ticker's in-sample predictions match a direct least-squares fit, even if it is rank-deficient."""
    models_by_ticker = collect_by_key(models_df, "ticker")
    series = {ticker: [] for ticker in models_by_ticker}
    for (ticker, _), close in sorted(closes.items()):
        if close is not None:
            series[ticker].append(close)
    for ticker, model in models_by_ticker.items():
        assert model.n_samples == max(len(series[ticker]) - 5, 0)
        assert model.status == ("ok" if model.n_samples else "too_short")
        if model.n_samples:
            samples = np.lib.stride_tricks.sliding_window_view(series[ticker], 6)
            design_matrix = np.insert(samples[:, :5], 0, 1, axis=1)
            expected = (
                design_matrix
                @ np.linalg.lstsq(design_matrix, samples[:, 5], rcond=1e-12)[0]
            )
            assert design_matrix @ [model[name] for name in WEIGHT_COLUMNS] == approx(
                expected, rel=1e-8, abs=1e-7
            )


def test_refresh_query_matches_direct_fit_on_merged_panel(spark, data_dir):
    merged_rows = run_sql(
        f"WITH {MERGED_CTE} SELECT ticker, trade_date, close_price FROM merged",
        data_dir,
    ).to_pylist()
    closes = {
        (row["ticker"], row["trade_date"]): row["close_price"] for row in merged_rows
    }
    assert_least_squares(models.refresh_linear_models(spark, data_dir), closes)


def test_factors_match_full_rebuild_after_random_updates_to_sparse_series(
    spark, tmp_path
):
    rng = random.Random(0)
    days = weekdays(400)
    tickers = [f"t{n}" for n in range(60)]
    closes = {}
    for n, ticker in enumerate(tickers):
        closes |= history(ticker, sorted(rng.sample(days, n * n // 10)), n)
    store = LinearModelStore(spark, str(tmp_path))
    store.build(make_close_panel(spark, closes))
    for is_merged in (False, True):
        keys = [
            *rng.sample(sorted(closes), 40),
            *((rng.choice(tickers), rng.choice(days)) for _ in range(60)),
        ]
        updates = {key: rng.choice([None, 90.5, 1000.0]) for key in keys}
        updates |= {
            key: None
            for key in closes
            if key[0] == "t12" or (key[0] < "t3" and key[1].month == 3)
        }
        panel_closes, closes = (
            closes | updates if is_merged else closes
        ), closes | updates
        assert_least_squares(
            store.refresh(
                make_close_panel(spark, panel_closes), make_bar_updates(spark, updates)
            ),
            closes,
        )
    rebuilt_df = compute_monthly_factors(make_close_panel(spark, closes).dropna())
    actual, expected = (
        collect_by_key(df, "ticker", "month")
        for df in (store.factors.read().filter("n_closes > 0"), rebuilt_df)
    )
    assert {key: row[2:4] for key, row in actual.items()} == {
        key: row[2:4] for key, row in expected.items()
    }


def test_correction_reads_three_months_and_rewrites_two(spark, tmp_path):
    closes = history("a", weekdays(600)) | history("b", weekdays(600), seed=1)
    panel_df = make_close_panel(spark, closes)
    updates = {("a", day("2021-03-31")): 1.0}
    assert_same_rows(
        months_to_read(
            count_closes_per_month(panel_df), make_close_panel(spark, updates)
        ).drop("ticker"),
        [
            (day("2021-02-01"), False, False),
            (day("2021-03-01"), True, True),
            (day("2021-04-01"), False, True),
        ],
    )
    store = LinearModelStore(spark, str(tmp_path))
    store.build(panel_df)
    # Pass only these three months to verify that the refresh does not need the others.
    required_months_df = panel_df.filter(
        "ticker = 'a' AND trade_date BETWEEN '2021-02-01' AND '2021-04-30'"
    )
    assert_least_squares(
        store.refresh(required_months_df, make_bar_updates(spark, updates)),
        closes | updates,
    )
    assert spark.read.parquet(f"{tmp_path}/linear_factors/*-changes-*").count() == 2


def test_failed_refresh_can_be_retried_and_fully_corrects_outlier(
    spark, tmp_path, monkeypatch
):
    closes = history("a", weekdays(200))
    outlier_key = ("a", day("2020-04-30"))
    panel_df = make_close_panel(spark, closes | {outlier_key: 1e15})
    updates_df = make_bar_updates(spark, {outlier_key: closes[outlier_key]})
    failing_store = LinearModelStore(spark, str(tmp_path))
    failing_store.build(panel_df)
    monkeypatch.setattr(failing_store.models, "upsert", lambda df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_store.refresh(panel_df, updates_df)
    assert_least_squares(
        LinearModelStore(spark, str(tmp_path)).refresh(panel_df, updates_df), closes
    )


def test_empty_update_is_noop_and_mismatched_lookback_raises(spark, tmp_path):
    panel_df = make_close_panel(spark, history("a", weekdays(50)))
    empty_updates_df = make_bar_updates(spark, {})
    store = LinearModelStore(spark, str(tmp_path), lookback=3)
    assert_same_rows(store.build(panel_df), store.refresh(panel_df, empty_updates_df))
    with pytest.raises(InputError, match="weigh 3 closes, not 5"):
        LinearModelStore(spark, str(tmp_path)).refresh(panel_df, empty_updates_df)
