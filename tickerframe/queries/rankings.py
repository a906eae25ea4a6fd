"""Queries that rank tickers and months by daily return statistics over the full history."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import rankings
from tickerframe.operators.indicators import with_daily_return
from tickerframe.queries import inputs


def mean_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily return per ticker."""
    return rankings.mean_returns(_load_returns(spark, data_dir))


def monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of daily returns per ticker and month."""
    return rankings.monthly_statistics(_load_returns(spark, data_dir)).drop(
        "mean_return"
    )


def highest_mean_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker with the highest mean daily return."""
    return rankings.highest_mean_return(_load_returns(spark, data_dir))


def most_volatile_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker and month with the most volatile daily returns."""
    return rankings.most_volatile_month(_load_returns(spark, data_dir))


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ticker by mean return and top ticker by volatility."""
    return rankings.monthly_leaders(_load_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles from observed returns only, since imputed values would narrow the distribution."""
    return rankings.return_quantiles(with_daily_return(inputs.panel(spark, data_dir)))


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.compute_gap_filled_returns(inputs.panel(spark, data_dir))
