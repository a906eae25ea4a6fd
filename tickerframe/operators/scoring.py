"""Prediction error metrics and model comparison."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import TIE_TOLERANCE, ties_with
from tickerframe.functions.windows import unbounded_frame, model_window
from tickerframe.operators.cleaning import drop_nulls_in, nullify_non_finite
from tickerframe.operators.quantiles import approximate_quantiles, exact_medians
from tickerframe.schemas import MODEL_KEY, MODEL_NAMES
from tickerframe.session import materialize

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Default scores for a model that produced no predictions.
FAILED_SCORES = {
    "n_predictions": 0,
    "mae": math.inf,
    "rmse": math.inf,
    "mape": math.inf,
    "direction_accuracy": 0.0,
}


def absolute_error() -> Column:
    """Return the absolute difference between ``actual`` and ``predicted``."""
    return F.abs(F.col("actual") - F.col("predicted"))


def percentage_error() -> Column:
    """Return the absolute error as a percentage of ``actual``, or null if ``actual`` is 0."""
    return F.try_divide(100 * absolute_error(), F.abs("actual"))


def mae() -> Column:
    """Return the mean absolute error aggregate."""
    return F.avg(absolute_error())


def rmse() -> Column:
    """Return the root mean squared error aggregate, clamped so that rounding cannot put it below the MAE."""
    error = absolute_error()
    return F.greatest(F.sqrt(F.avg(error * error)), mae())


def mape() -> Column:
    """Return the mean absolute percentage error aggregate, which is null if any actual is 0."""
    return F.when(F.count_if(F.col("actual") == 0) == 0, F.avg(percentage_error()))


def error_aggregates() -> list[Column]:
    """Return the aggregate expressions ``n_predictions``, ``mae``, ``rmse`` and ``mape``."""
    return [
        F.count("*").alias("n_predictions"),
        mae().alias("mae"),
        rmse().alias("rmse"),
        mape().alias("mape"),
    ]


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute :func:`error_aggregates` per ticker and model."""
    return predictions.groupBy(*MODEL_KEY).agg(*error_aggregates())


def compute_model_scores(predictions: DataFrame) -> DataFrame:
    """Compute :func:`error_aggregates` and directional accuracy per ticker and model.

    Each row after the first is a step. A step is a hit if the predicted and actual changes from the previous actual
    have the same sign, including zero. ``direction_accuracy`` is the hit rate in percent, or 0 if there are no steps.
    """
    previous_actual = F.col("previous_actual")
    is_hit = F.signum(F.col("actual") - previous_actual) == F.signum(
        F.col("predicted") - previous_actual
    )
    accuracy = F.coalesce(F.try_divide(100.0 * F.col("n_hits"), "n_steps"), F.lit(0.0))
    return (
        predictions.withColumn("previous_actual", F.lag("actual").over(model_window()))
        .groupBy(*MODEL_KEY)
        .agg(
            *error_aggregates(),
            F.count(previous_actual).alias("n_steps"),
            F.count_if(is_hit).alias("n_hits")
        )
        .withColumn("direction_accuracy", accuracy)
    )


def with_failed_models(
    scores: DataFrame, tickers: DataFrame, models: Sequence[str] = MODEL_NAMES
) -> DataFrame:
    """Return one row per ticker and model, filling in :data:`FAILED_SCORES` for pairs without scores."""
    expected = tickers.withColumn("model_name", F.explode(F.lit(list(models))))
    has_failed = F.isnull("n_predictions")
    return expected.join(scores, list(MODEL_KEY), "left").withColumns(
        {
            name: F.when(has_failed, value).otherwise(F.col(name))
            for name, value in FAILED_SCORES.items()
        }
    )


def with_best_flags(scores: DataFrame) -> DataFrame:
    """Add ``best_by_mae`` and ``best_by_direction`` to :func:`compute_model_scores`; each flags one model per ticker."""
    return _flag_lowest(
        scores,
        {
            "best_by_mae": F.col("mae"),
            "best_by_direction": -F.col("direction_accuracy"),
        },
    )


def select_best_models(flagged_scores: DataFrame) -> DataFrame:
    """Return one row per ticker with the names and scores of the models flagged by :func:`with_best_flags`."""

    def get_flagged_value(flag: str, column: str) -> Column:
        return F.max(F.when(F.col(flag), F.col(column)))

    return flagged_scores.groupBy("ticker").agg(
        get_flagged_value("best_by_mae", "model_name").alias("mae_model"),
        get_flagged_value("best_by_mae", "mae").alias("mae"),
        get_flagged_value("best_by_direction", "model_name").alias("direction_model"),
        get_flagged_value("best_by_direction", "direction_accuracy").alias(
            "direction_accuracy"
        ),
    )


def winners(scores: DataFrame) -> DataFrame:
    """Return the rows of the model with the lowest ``mae`` for each ticker."""
    return (
        _flag_lowest(scores, {"is_best": F.col("mae")})
        .filter("is_best")
        .drop("is_best")
    )


def filter_by_models(predictions: DataFrame, selected_models: DataFrame) -> DataFrame:
    """Filter predictions to the ticker and model pairs in ``selected_models``."""
    return predictions.join(selected_models, list(MODEL_KEY), "left_semi")


def best_model_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions of the model with the lowest mean absolute error for each ticker."""
    return filter_by_models(predictions, winners(compute_forecast_errors(predictions)))


def compare_on_common_days(predictions: DataFrame) -> DataFrame:
    """Score and rank each ticker's models using only the dates that all of them predicted."""
    by_ticker = Window.partitionBy("ticker")
    models_per_date = F.count("*").over(
        by_ticker.orderBy("target_date").rangeBetween(0, 0)
    )
    scores = (
        predictions.withColumn(
            "model_no", F.dense_rank().over(by_ticker.orderBy("model_name"))
        )
        .withColumn(
            "is_common",
            models_per_date
            == F.max("model_no").over(
                unbounded_frame(by_ticker.orderBy("target_date"))
            ),
        )
        .filter("is_common")
        .groupBy(*MODEL_KEY)
        .agg(F.count("*").alias("n_days"), mae().alias("mae"), rmse().alias("rmse"))
    )
    # On this logarithmic scale, errors tie if they are less than 1 apart.
    scaled_log_mae = F.log(F.greatest("mae", F.lit(math.ulp(0.0)))) / TIE_TOLERANCE
    lower_mae_window = (
        Window.partitionBy("ticker")
        .orderBy(scaled_log_mae)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return scores.withColumn(
        "mae_rank", (F.count("*").over(lower_mae_window) + 1).cast("int")
    )


def build_leaderboard(predictions: DataFrame) -> DataFrame:
    """Summarize each model across all tickers: ticker, prediction and win counts, and the exact ``median_mape``."""
    scores = materialize(
        _flag_lowest(compute_forecast_errors(predictions), {"is_best": F.col("mae")})
    )
    totals = scores.groupBy("model_name").agg(
        F.count("*").alias("n_tickers"),
        F.sum("n_predictions").alias("n_predictions"),
        F.count_if("is_best").alias("n_wins"),
    )
    return totals.join(
        exact_medians(scores, "model_name", "mape"), "model_name", "left"
    )


def error_quantiles(
    predictions: DataFrame, quantiles: Mapping[str, float] = ERROR_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of each model's percentage error across all tickers."""
    errors = predictions.withColumn("error", percentage_error())
    return approximate_quantiles(
        errors, "model_name", "error", quantiles, "n_predictions"
    )


def reconcile(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Reconcile each forecast's logged ``actual`` with the panel's close, aggregated per ticker and model.

    A forecast is unpriced if the panel has no close for its date, supplied if only the panel has one, confirmed if
    the two are equal, and restated otherwise. ``logged_mae`` is measured against the logged actuals and
    ``current_mae`` against the panel's closes. Forecasts without a finite ``predicted`` are excluded.
    """
    actual = F.col("actual")
    close = F.col("close_price")
    closes = panel.select("ticker", F.col("trade_date").alias("target_date"), close)
    return (
        drop_nulls_in(nullify_non_finite(forecasts), ["predicted"])
        .join(closes, ["ticker", "target_date"], "left")
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("n_forecasts"),
            F.count_if(actual == close).alias("n_confirmed"),
            F.count_if(actual != close).alias("n_restated"),
            F.count_if(actual.isNull() & close.isNotNull()).alias("n_supplied"),
            F.count_if(close.isNull()).alias("n_unpriced"),
            mae().alias("logged_mae"),
            F.avg(F.abs(close - F.col("predicted"))).alias("current_mae"),
        )
    )


def _flag_lowest(scores: DataFrame, losses: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per loss, flagging the model with the lowest loss for each ticker.

    Ties are broken by ``MODEL_NAMES`` order, followed by any other names in code point order.
    """
    by_ticker = Window.partitionBy("ticker")
    model_position = F.array_position(F.lit(list(MODEL_NAMES)), F.col("model_name"))
    precedence = F.struct(
        (model_position == 0).alias("is_other"),
        model_position.alias("place"),
        "model_name",
    )
    min_losses = {flag: F.min(loss).over(by_ticker) for flag, loss in losses.items()}
    flags = {
        flag: precedence
        == F.min(F.when(ties_with(loss, F.col(flag)), precedence)).over(by_ticker)
        for flag, loss in losses.items()
    }
    return scores.withColumns(min_losses).withColumns(flags)
