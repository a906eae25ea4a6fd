"""End-to-end tests of the forecasting study against a per-ticker reference implementation."""

import math

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from tickerframe.errors import UnknownTickerError
from tickerframe.queries import files, files_sql, models, samples_sql
from tickerframe.schemas import FOREST, LINEAR, MODEL_NAMES

COMPLETE_ROWS_SQL = f"SELECT * FROM ({files_sql.PREPARE_FEATURES_FROM_FILES}) WHERE COLUMNS(*) IS NOT NULL"


@pytest.fixture(scope="session")
def all_series(data_dir):
    return brute_force.load_price_series(COMPLETE_ROWS_SQL, data_dir)


def test_study_raises_for_ticker_without_recent_rows(spark, odd_dir):
    with pytest.raises(UnknownTickerError, match="'old' not found") as exc_info:
        files.forecast_study_one_ticker(spark, odd_dir, "old")
    recent_tickers = run_sql(
        f"SELECT DISTINCT ticker FROM ({files_sql.PREPARE_FEATURES_FROM_FILES})",
        odd_dir,
    )
    assert list(exc_info.value.tickers()) == sorted(
        recent_tickers["ticker"].to_pylist()
    )


def test_all_models_fail_for_ticker_without_complete_rows(spark, odd_dir):
    failed_scores = (
        0,
        0,
        0,
        math.inf,
        math.inf,
        math.inf,
        0.0,
        False,
        False,
        *[None] * 5,
    )
    scores = files.forecast_study_one_ticker(spark, odd_dir, "reordered")
    assert_same_rows(
        scores, [("reordered", name, *failed_scores) for name in MODEL_NAMES]
    )


def test_panel_study_covers_every_usable_ticker(spark, odd_dir):
    days_by_ticker = {
        row["ticker"]: row["n_days"]
        for row in run_sql(samples_sql.SERIES_SUMMARY, odd_dir).to_pylist()
    }
    scores = models.forecast_study_panel(spark, odd_dir).toPandas()
    assert (
        set(scores.ticker) == set(days_by_ticker) and (scores.mae <= scores.rmse).all()
    )
    for ticker, group in scores.groupby("ticker"):
        assert list(group.n_train + group.n_test) == [days_by_ticker[ticker]] * 3
        assert (
            group.best_by_mae.sum()
            == group.best_by_direction.sum()
            == group.n_predictions.any()
        )


def test_training_summary(spark, odd_dir):
    expected = [
        (row.ticker, FOREST, *row[1:])
        for row in models.forest_fit(spark, odd_dir).collect()
    ]
    for ticker, series in brute_force.load_price_series(
        samples_sql.DROP_INCOMPLETE_ROWS, odd_dir
    ).items():
        if series.n_train <= 5:
            expected.append((ticker, LINEAR, "too_short", 0, 5, None))
            continue
        fitted = brute_force.linear_predictions(
            brute_force.fit_linear_model(series.train), series.train
        )[:-1]
        expected.append(
            (
                ticker,
                LINEAR,
                "ok",
                len(fitted),
                5,
                np.abs(fitted - series.train[5:]).mean(),
            )
        )
    assert_same_rows(models.training_summary(spark, odd_dir), expected)
