"""Queries for per-ticker model training and prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.functions.scalars import year_month
from tickerframe.models import arima, forest, linear, linear_diagnostics
from tickerframe.models.arima_orders import ArimaOrder
from tickerframe.models.unit_root import unit_root_tests
from tickerframe.operators.cleaning import drop_incomplete_rows
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.samples import chronological_split, is_training_row
from tickerframe.operators.strategy import backtest_summary
from tickerframe.operators.versions import (
    deduplicate_updates,
    build_auto_partitioned_series,
)
from tickerframe.plans import maintain, pooled, refit, study
from tickerframe.plans.compare_orders import compare_orders
from tickerframe.queries import inputs
from tickerframe.schemas import LINEAR
from tickerframe.session import new_work_dir
from tickerframe.sources.stored_table import store
from tickerframe.sources.ticker_table import ModelTable, TickerTable


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's close on five lagged closes and return the models with their training error."""
    split = inputs.split_closes(spark, data_dir)
    return linear.with_training_error(linear.fit_linear(split), split)


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear models' one-step-ahead predictions on the test set."""
    split = inputs.split_closes(spark, data_dir)
    return linear.predict_linear(linear.fit_linear(split), split)


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear models' test set predictions for each ticker."""
    summary = backtest_summary(
        linear_predictions(spark, data_dir).withColumn("model_name", F.lit(LINEAR))
    )
    return summary.select(
        "ticker", "final_value", "total_return", "n_trades", "buy_hold_return"
    )


def walk_forward_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear models' monthly walk-forward error with an expanding training window."""
    return linear.walk_forward(inputs.closes(spark, data_dir))


def rolling_year_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear models' monthly walk-forward error with a rolling 12-month training window."""
    return linear.walk_forward(inputs.closes(spark, data_dir), window_months=12)


def linear_weight_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's linear model coefficients with their standard errors and t-values."""
    train_df = inputs.split_closes(spark, data_dir).filter(is_training_row())
    return linear_diagnostics.compute_standard_errors(
        linear.compute_monthly_factors(train_df)
    )


def linear_lookback_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training error and AIC for linear models with 1 to 10 lags, and flag the best per ticker."""
    train_df = inputs.split_closes(spark, data_dir).filter(is_training_row())
    max_lookback = 10
    return linear_diagnostics.search_lookback(
        linear.compute_monthly_factors(train_df, max_lookback), max_lookback
    )


def stored_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features to a table bucketed by ticker, then fit per-ticker linear models without a shuffle."""
    table = maintain.feature_table(spark, new_work_dir(spark, "features"))
    features = table.write(
        build_technical_features(inputs.read_series(spark, data_dir), inputs.AS_OF)
    )
    return linear.fit_linear(chronological_split(drop_incomplete_rows(features)))


def refresh_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a full-history linear model per ticker, then refit incrementally from the months that updates invalidate."""
    model_store = refit.LinearModelStore(spark, new_work_dir(spark, "refit"))
    closes = inputs.closes(spark, data_dir)
    model_store.build(closes)
    return model_store.refresh(closes, inputs.updates(spark, data_dir))


def months_to_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticker-months a refit reads after the next update batch, flagging those whose factors are stale."""
    monthly_counts = refit.count_closes_per_month(inputs.closes(spark, data_dir))
    months = refit.months_to_read(
        monthly_counts, deduplicate_updates(inputs.updates(spark, data_dir))
    )
    return months.select(
        "ticker", year_month("month").alias("trade_month"), "is_touched", "is_spoiled"
    )


def next_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's next-close forecast and trading signal from a linear model fitted on its full history."""
    closes = inputs.closes(spark, data_dir)
    return linear.forecast_next_close(
        linear.fit_linear(chronological_split(closes, train_ratio=1)), closes
    )


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller unit root test on each ticker's training closes."""
    return unit_root_tests(inputs.split_closes(spark, data_dir))


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(5,1,0) to each ticker by conditional least squares."""
    models = arima.fit_arima(inputs.split_closes(spark, data_dir))
    return models.select(
        "ticker", "status", "n_train", *arima.ar_columns(), "sigma2", "aic"
    )


def arima_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(5,1,0) by exact maximum likelihood for each ticker with enough training rows."""
    models = arima.fit_by_likelihood(inputs.split_closes(spark, data_dir))
    eligible_df = models.filter(F.col("n_train") >= arima.minimum_rows())
    return eligible_df.select(
        "ticker",
        "n_train",
        "status",
        *arima.ar_columns(),
        "sigma2",
        "log_likelihood",
        "aic",
    )


def arima_111_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,1,1) to each ticker and return only the successful fits."""
    models = arima.fit_arima_111(inputs.split_closes(spark, data_dir)).filter(
        F.col("status") == "ok"
    )
    return models.select(
        "ticker", "n_train", *arima.ar_columns(1), "ma_1", "sigma2", "aic"
    )


def arima_fit_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save ARIMA(5,1,0) per ticker, falling back to ARIMA(1,1,1) and recording the reason if both fail."""
    models = arima.fit_with_fallback(inputs.split_closes(spark, data_dir))
    stored_models = store(models, new_work_dir(spark, "arima-models"))
    return stored_models.select("ticker", "n_train", "status", "arima_order", "aic")


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AIC of ARIMA(p,1,0) for p from 0 to 5, and flag the best order per ticker."""
    return arima.search_ar_order(inputs.split_closes(spark, data_dir))


def arima_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coefficients, fit and test error of ARIMA(2,1,2), (1,0,1) and (0,2,2), given 12+ training rows."""
    orders = [ArimaOrder(2, 1, 2), ArimaOrder(1, 0, 1), ArimaOrder(0, 2, 2)]
    split = inputs.split_closes(spark, data_dir).filter(
        F.col("n_train") >= arima.minimum_rows()
    )
    return compare_orders(
        split, orders, new_work_dir(spark, "arima-orders")
    ).scores.drop("status", "reason")


def arima_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARIMA(5,1,0) forecasts and actual closes for each ticker's test period."""
    split = inputs.split_closes(spark, data_dir)
    forecasts = arima.forecast_arima(arima.fit_arima(split), split)
    return forecasts.select("ticker", "step_no", "target_date", "actual", "predicted")


def arima_likelihood_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximum-likelihood ARIMA(5,1,0) forecasts for each ticker's test period."""
    split = inputs.split_closes(spark, data_dir)
    forecasts = arima.forecast_arima(arima.fit_by_likelihood(split), split)
    return forecasts.select("ticker", "step_no", "target_date", "actual", "predicted")


def arima_111_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ARIMA(1,1,1) forecasts for each ticker's test period, with actual closes and model coefficients."""
    split = inputs.split_closes(spark, data_dir)
    return arima.forecast_arima(arima.fit_arima_111(split), split).drop("origin_date")


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest per ticker, and report its training error."""
    series, tasks = build_auto_partitioned_series(
        inputs.bars(spark, data_dir), forest.forest_tasks(spark)
    )
    return forest.forest_summaries(
        _store_forests(series, tasks, new_work_dir(spark, "forests"))
    )


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of each ticker's random forest."""
    return forest.forest_importances(_fit_forests(spark, data_dir))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-ticker random forests' next-close predictions on the test set."""
    return forest.held_out_predictions(_fit_forests(spark, data_dir))


def stored_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the per-ticker random forests, then predict the days added by the next update batch."""
    series, tasks = build_auto_partitioned_series(
        inputs.bars(spark, data_dir), forest.forest_tasks(spark)
    )
    output_dir = new_work_dir(spark, "forests")
    panel = maintain.panel_table(spark, output_dir, tasks).write(series)
    _store_forests(panel, tasks, f"{output_dir}/forests")
    return maintain.predict_new_days(
        f"{output_dir}/forests", panel, inputs.updates(spark, data_dir), inputs.AS_OF
    )


def pooled_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a single random forest trained on all tickers, and use it to predict each ticker's test period."""
    split = inputs.read_split_features(spark, data_dir)
    return pooled.train_pooled_forest(
        split, new_work_dir(spark, "pooled-forest")
    ).predictions


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each ticker's linear model and random forest on the same days, and report their in-sample errors."""
    series, tasks = build_auto_partitioned_series(
        inputs.bars(spark, data_dir), forest.forest_tasks(spark)
    )
    split = TickerTable(spark, new_work_dir(spark, "split"), buckets=tasks).write(
        _build_split_features(series)
    )
    return study.training_summary(split, tasks=tasks)


def forecast_study_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score all three models on every ticker in the panel, and backtest each ticker's best model."""
    return study.study_panel(
        inputs.read_series(spark, data_dir), inputs.AS_OF, new_work_dir(spark, "study")
    ).scores


def _fit_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    tasks = forest.forest_tasks(spark, inputs.bars(spark, data_dir).count())
    return forest.fit_forests(
        inputs.read_split_features(spark, data_dir, tasks),
        keep_trees=False,
        tasks=tasks,
    )


def _store_forests(series: DataFrame, tasks: int, path: str) -> DataFrame:
    forests = forest.fit_forests(_build_split_features(series), tasks=tasks)
    return ModelTable(series.sparkSession, path, buckets=tasks).write(forests)


def _build_split_features(series: DataFrame) -> DataFrame:
    return chronological_split(
        drop_incomplete_rows(build_technical_features(series, inputs.AS_OF))
    )
