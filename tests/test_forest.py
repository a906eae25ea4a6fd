"""Tests for random forests: single trees against an exhaustive search, and full forests on held-out accuracy."""

import numpy as np
import pytest
from pytest import approx

from tests.helpers import assert_same_rows, collect_by_key, day, make_panel, run_sql
from tests.odd_tables import walk
from tickerframe.operators.cleaning import drop_incomplete_rows
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.samples import (
    FOREST_FEATURES,
    chronological_split,
    is_training_row,
    build_next_close_samples,
)
from tickerframe.plans.maintain import predict_new_days
from tickerframe.plans.pooled import train_pooled_forest
from tickerframe.queries import indicators_sql, models, panel_sql, samples_sql


def make_train_test_split(spark, **closes):
    return chronological_split(
        drop_incomplete_rows(
            build_technical_features(make_panel(spark, **closes), day("2025-01-01"))
        )
    )


@pytest.fixture(scope="module")
def split(spark):
    rng = np.random.default_rng(4)
    closes = {
        "cheap": walk(rng, 300, 5),
        "dear": walk(rng, 200, 500),
        "tiny": walk(rng, 32),
    }
    return spark.createDataFrame(make_train_test_split(spark, **closes).toArrow())


@pytest.fixture(scope="session")
def samples(data_dir):
    """Return the training and test samples from the reference SQL query."""
    samples_pdf = run_sql(samples_sql.FOREST_SAMPLES, data_dir).to_pandas()
    return (
        samples_pdf[samples_pdf.split_name == "train"],
        samples_pdf[samples_pdf.split_name == "test"],
    )


def squared_error(labels):
    return np.sum((labels - labels.mean()) ** 2)


def test_fits_beat_mean_baseline(spark, data_dir, samples):
    labels = {
        ticker: group.next_close for ticker, group in samples[0].groupby("ticker")
    }
    fits = collect_by_key(models.forest_fit(spark, data_dir), "ticker")
    assert set(fits) == set(
        run_sql(samples_sql.SERIES_SUMMARY, data_dir)["ticker"].to_pylist()
    )
    for ticker, fit in fits.items():
        if ticker not in labels:
            assert fit[1:] == ("too_short", 0, 7, None)
            continue
        assert fit[1:4] == ("ok", len(labels[ticker]), 7)
        assert (
            fit.n_samples < 50
            or fit.train_mae < (labels[ticker] - labels[ticker].mean()).abs().mean()
        )


def test_feature_importances_are_normalised(spark, data_dir, samples):
    can_split = samples[0].groupby("ticker").next_close.nunique() > 1
    importances = (
        models.forest_importances(spark, data_dir)
        .toPandas()
        .pivot(index="ticker", columns="feature_name")
    )
    importances = importances.importance
    assert set(importances.columns) == set(FOREST_FEATURES) and set(
        importances.index
    ) == set(can_split.index)
    assert (importances >= 0).all(axis=None)
    assert list(importances.sum(axis=1)) == approx(
        [float(can_split[ticker]) for ticker in importances.index]
    )


def test_predictions_stay_in_range_and_mostly_beat_mean_baseline(
    spark, data_dir, samples
):
    train, test = samples
    label_stats = train.groupby("ticker").next_close.agg(["min", "max", "mean", "size"])
    predictions = models.forest_predictions(spark, data_dir).toArrow()
    expected = test[test.ticker.isin(label_stats.index)][
        ["ticker", "target_date", "origin_date", "next_close"]
    ]
    assert_same_rows(
        predictions.drop_columns("predicted"), expected.itertuples(index=False)
    )

    joined = predictions.to_pandas().join(label_stats, on="ticker")
    assert joined.predicted.between(joined["min"], joined["max"]).all()
    error_reduction = (joined["mean"] - joined.actual).abs() - (
        joined.predicted - joined.actual
    ).abs()
    assert (
        error_reduction[joined["size"] >= 100].groupby(joined.ticker).mean() > 0
    ).mean() > 0.5


def test_stored_forests_predict_inserted_rows_from_previous_complete_row(
    spark, data_dir, samples
):
    complete_rows_sql = f"""
        SELECT ticker, trade_date, lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS origin, close_price
        FROM ({indicators_sql.REFRESH_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"""
    inserted_sql = f"SELECT ticker, trade_date FROM ({panel_sql.UPSERT_BAR_UPDATES}) WHERE change_kind = 'inserted'"
    expected = (
        run_sql(
            f"SELECT * FROM ({complete_rows_sql}) NATURAL JOIN ({inserted_sql})",
            data_dir,
        )
        .drop_null()
        .to_pandas()
    )
    label_stats = samples[0].groupby("ticker").next_close.agg(["min", "max"])
    predictions = models.stored_forest_predictions(spark, data_dir).toArrow()
    expected_with_model = expected[expected.ticker.isin(label_stats.index)]
    assert_same_rows(
        predictions.drop_columns("predicted"),
        expected_with_model.itertuples(index=False),
    )
    predictions = predictions.to_pandas().join(label_stats, on="ticker")
    assert (
        len(predictions)
        and predictions.predicted.between(predictions["min"], predictions["max"]).all()
    )


def assert_in_range_and_beats_mean_baseline(predictions, labels):
    assert predictions.predicted.between(labels.min(), labels.max()).all()
    assert (predictions.predicted - predictions.actual).abs().median() < (
        labels.mean() - predictions.actual
    ).abs().median() / 2


def test_pooled_forest_distinguishes_low_and_high_priced_tickers(split, tmp_path):
    labels = (
        build_next_close_samples(split).where(is_training_row()).toPandas().next_close
    )
    predictions = train_pooled_forest(split, str(tmp_path)).predictions.toPandas()
    assert_in_range_and_beats_mean_baseline(predictions, labels)
    assert (predictions.predicted / predictions.actual).between(0.5, 2).all()


def test_pooled_forest_returns_empty_results_without_training_samples(split, tmp_path):
    result = train_pooled_forest(split.where("ticker = 'tiny'"), str(tmp_path))
    assert result.predictions.isEmpty() and result.summary.isEmpty()


def test_pooled_forest_covers_all_test_samples_and_beats_mean_baseline(
    spark, data_dir, samples
):
    (train, test), predictions = (
        samples,
        models.pooled_forest_predictions(spark, data_dir).toArrow(),
    )
    expected = test[["ticker", "target_date", "origin_date", "next_close"]]
    assert_same_rows(
        predictions.drop_columns("predicted"), expected.itertuples(index=False)
    )
    assert_in_range_and_beats_mean_baseline(predictions.to_pandas(), train.next_close)
