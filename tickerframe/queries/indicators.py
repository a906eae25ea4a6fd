"""Technical indicator queries. Single-indicator queries run on the panel as is, without gap filling."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import indicators
from tickerframe.operators.cleaning import select_ticker
from tickerframe.operators.versions import build_auto_partitioned_series
from tickerframe.plans import maintain
from tickerframe.queries import inputs
from tickerframe.schemas import BAR_KEY
from tickerframe.session import new_work_dir


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's close and its return relative to the previous close."""
    return indicators.with_daily_return(_read_closes(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's close with its 7-day and 30-day moving averages."""
    return indicators.with_moving_averages(_read_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling standard deviation of daily returns."""
    return indicators.with_volatility(daily_return(spark, data_dir)).select(
        *BAR_KEY, "volatility_30"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day average gain, average loss and relative strength index."""
    return indicators.with_rsi(_read_closes(spark, data_dir)).drop("close_price")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-day Bollinger bands and their width."""
    return indicators.with_bollinger_bands(_read_closes(spark, data_dir)).drop(
        "close_price"
    )


def volume_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of daily volume to its 10-day moving average."""
    return indicators.with_volume_ratio(
        inputs.panel(spark, data_dir).select(*BAR_KEY, "volume")
    )


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled panel for the last ten years with all eight indicators."""
    return indicators.build_technical_features(
        inputs.read_series(spark, data_dir), inputs.AS_OF
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features, recompute the tickers in the next update batch, and return the refreshed table."""
    series, buckets = build_auto_partitioned_series(inputs.bars(spark, data_dir))
    output = new_work_dir(spark, "refresh")
    panel = maintain.panel_table(spark, output, buckets).write(series)
    table = maintain.feature_table(spark, output, buckets)
    table.write(indicators.build_technical_features(panel, inputs.AS_OF))
    return maintain.refresh_features(
        table, panel, inputs.updates(spark, data_dir), inputs.AS_OF
    )


def select_stored_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "zqxfund.us"
) -> DataFrame:
    """Store the features for all tickers and read one ticker back, using file- and page-level data skipping."""
    table = maintain.feature_table(spark, new_work_dir(spark, "features"))
    return select_ticker(table.write(technical_features(spark, data_dir)), ticker)


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.panel(spark, data_dir).select(*BAR_KEY, "close_price")
