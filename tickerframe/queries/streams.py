"""Queries that run an incremental streaming job over all available input and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.queries import inputs
from tickerframe.session import new_work_dir
from tickerframe.sources.tables import stream_table
from tickerframe.streaming.bars import BarsInForce, LatestIndicators, MonthlyReturns
from tickerframe.streaming.files import PriceFileLoader
from tickerframe.streaming.forecasts import AccountValues, ForecastScores
from tickerframe.streaming.signals import NextCloseSignals


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each price file once and report its load status."""
    job = PriceFileLoader(spark, new_work_dir(spark, "price-files"))
    return job.catch_up(stream_table(spark, data_dir, "price_files"))


def stream_bar_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed bars into a table holding the latest version of each bar."""
    job = BarsInForce(spark, new_work_dir(spark, "bars"))
    return job.catch_up(stream_table(spark, data_dir, "daily_bars"))


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the indicators for each ticker's latest trading day."""
    job = LatestIndicators(spark, new_work_dir(spark, "indicators"))
    return job.catch_up(stream_table(spark, data_dir, "daily_bars"))


def stream_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each ticker's monthly mean return and volatility."""
    job = MonthlyReturns(spark, new_work_dir(spark, "months"))
    return job.catch_up(stream_table(spark, data_dir, "daily_bars"))


def stream_next_close_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear models to the bars, then refresh each next-close forecast as updates arrive."""
    job = NextCloseSignals(spark, new_work_dir(spark, "signals")).prepare(
        inputs.closes(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "bar_updates"))


def stream_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the forecast errors per ticker and model."""
    job = ForecastScores(spark, new_work_dir(spark, "scores"))
    return job.catch_up(stream_table(spark, data_dir, "model_forecasts"))


def stream_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the strategy's account state per ticker and model."""
    job = AccountValues(spark, new_work_dir(spark, "accounts"))
    return job.catch_up(stream_table(spark, data_dir, "model_forecasts"))
