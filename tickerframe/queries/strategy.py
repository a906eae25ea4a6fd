"""Queries that backtest logged forecasts with 10,000 in initial capital and a 1% signal threshold."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import risk, strategy
from tickerframe.operators.scoring import best_model_predictions
from tickerframe.plans.evaluate import evaluate
from tickerframe.queries import inputs
from tickerframe.schemas import FORECAST_KEY, MODEL_KEY
from tickerframe.session import new_work_dir

_BACKTEST_METRICS = ("final_value", "total_return", "n_trades", "buy_hold_return")


def signals_and_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's buy or sell signal and the resulting position (long or flat)."""
    positions = strategy.compute_positions(inputs.predictions(spark, data_dir))
    return positions.select(*FORECAST_KEY, "trade_signal", "is_long")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily holdings and account value per ticker and model."""
    return strategy.compute_equity_curve(inputs.predictions(spark, data_dir)).drop(
        "trade_action", "n_trades"
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades for each account."""
    return strategy.build_trade_ledger(
        strategy.compute_equity_curve(inputs.predictions(spark, data_dir))
    )


def first_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trades for each account."""
    return strategy.first_trades(trade_ledger(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's backtest result with the buy-and-hold benchmark."""
    return strategy.backtest_summary(inputs.predictions(spark, data_dir)).drop("n_days")


def backtest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute maximum drawdown, volatility and Sharpe ratio for each account and its buy-and-hold benchmark."""
    return risk.compute_account_risk(
        strategy.compute_equity_curve(inputs.predictions(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's trade count and mean final value across all tickers, for thresholds from 0% to 5%."""
    return strategy.sweep_thresholds(inputs.predictions(spark, data_dir))


def holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each ticker's best model on its earlier dates and backtest it on the later holdout period."""
    holdout_df = strategy.holdout_predictions(inputs.predictions(spark, data_dir))
    return strategy.backtest_summary(holdout_df).select(
        *MODEL_KEY, "n_days", *_BACKTEST_METRICS
    )


def next_day_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each account by trading on the next day's forecast at the current day's price."""
    shifted_predictions = strategy.with_next_day_forecast(
        inputs.predictions(spark, data_dir)
    )
    return strategy.backtest_summary(shifted_predictions).select(
        *MODEL_KEY, *_BACKTEST_METRICS
    )


def evaluate_and_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scores and the best models' trades, and return each ticker's best model with its backtest metrics."""
    backtests = evaluate(
        inputs.predictions(spark, data_dir), new_work_dir(spark, "evaluate")
    ).backtests
    return backtests.select(*MODEL_KEY, "mae", *_BACKTEST_METRICS, "verdict")


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all tickers' best-model accounts into a daily portfolio equity curve, compared with buy-and-hold."""
    best_predictions = best_model_predictions(inputs.predictions(spark, data_dir))
    return strategy.compute_portfolio_curve(
        strategy.compute_equity_curve(best_predictions)
    )
