"""Queries that score logged forecasts and compare their models."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import horizons, scoring
from tickerframe.operators.cleaning import distinct_tickers
from tickerframe.operators.versions import (
    deduplicate_updates,
    get_latest_versions,
    upsert_bars,
    get_latest_predictions,
)
from tickerframe.queries import inputs
from tickerframe.schemas import FORECAST_KEY, MODEL_KEY
from tickerframe.sources.tables import read_table


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE per ticker and model."""
    return scoring.compute_forecast_errors(inputs.predictions(spark, data_dir))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directional accuracy per ticker and model."""
    scores = scoring.compute_model_scores(inputs.predictions(spark, data_dir))
    return scores.select(*MODEL_KEY, "n_steps", "n_hits", "direction_accuracy")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four metrics for the three standard models on each logged ticker, including failed models."""
    scores = scoring.compute_model_scores(inputs.predictions(spark, data_dir))
    tickers = distinct_tickers(inputs.read_forecast_log(spark, data_dir))
    return scoring.with_failed_models(scores, tickers).select(
        *MODEL_KEY, *scoring.FAILED_SCORES
    )


def best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's best model by MAE and best model by directional accuracy."""
    scores = scoring.compute_model_scores(inputs.predictions(spark, data_dir))
    return scoring.select_best_models(scoring.with_best_flags(scores))


def best_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of each ticker's lowest-MAE model."""
    best_predictions = scoring.best_model_predictions(
        inputs.predictions(spark, data_dir)
    )
    return best_predictions.select(
        "ticker", "target_date", "model_name", "actual", "predicted"
    )


def common_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank each ticker's models on the target dates common to all of them."""
    return scoring.compare_on_common_days(inputs.predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's win count and median MAPE across all tickers."""
    return scoring.build_leaderboard(inputs.predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles of each model's percentage error across all tickers."""
    return scoring.error_quantiles(inputs.predictions(spark, data_dir))


def align_forecast_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each step of the undated multi-step forecasts to its trading date and actual close."""
    return horizons.align_paths(
        read_table(spark, data_dir, "forecast_paths"), inputs.closes(spark, data_dir)
    )


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-step forecast errors by horizon, in trading days."""
    return horizons.error_by_horizon(align_forecast_paths(spark, data_dir))


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's models against a naive baseline: the last close known at the forecast origin."""
    predictions = get_latest_predictions(
        inputs.read_forecast_log(spark, data_dir), "origin_date"
    )
    return horizons.forecast_skill(predictions, inputs.closes(spark, data_dir))


def reconcile_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged actuals confirmed, restated or backfilled by corrected prices, and each model's change in error."""
    forecasts = get_latest_versions(
        inputs.read_forecast_log(spark, data_dir), FORECAST_KEY, "forecast_id"
    )
    corrected_bars = upsert_bars(
        inputs.panel(spark, data_dir),
        deduplicate_updates(inputs.updates(spark, data_dir)),
    )
    return scoring.reconcile(forecasts, corrected_bars)
