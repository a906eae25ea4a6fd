"""Default parameters and shared input readers for the predefined queries."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators.cleaning import drop_incomplete_rows
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.samples import chronological_split
from tickerframe.operators.versions import (
    get_valid_closes,
    get_latest_predictions,
    build_price_panel,
    build_price_series,
)
from tickerframe.sources.tables import read_table

# Reference date for the ten-year lookback. It is fixed so that results do not depend on the run date.
AS_OF = datetime.date(2025, 6, 16)


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text of the per-ticker price files."""
    return read_table(spark, data_dir, "price_files")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily bars."""
    return read_table(spark, data_dir, "daily_bars")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next batch of new and corrected bars."""
    return read_table(spark, data_dir, "bar_updates")


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar."""
    return build_price_panel(bars(spark, data_dir))


def read_series(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Return the latest version of each bar, for per-ticker processing that keeps all columns."""
    return build_price_series(bars(spark, data_dir), num_partitions)


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finite closes from the latest version of each bar."""
    return get_valid_closes(bars(spark, data_dir))


def split_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, finite closes, split into training and test periods."""
    return chronological_split(closes(spark, data_dir))


def read_complete_features(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Return the feature rows from the last ten years that have no missing values."""
    return drop_incomplete_rows(
        build_technical_features(read_series(spark, data_dir, num_partitions), AS_OF)
    )


def read_split_features(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Return the complete feature rows, split into training and test periods."""
    return chronological_split(read_complete_features(spark, data_dir, num_partitions))


def read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw forecast log."""
    return read_table(spark, data_dir, "model_forecasts")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each logged forecast, excluding those that cannot be scored."""
    return get_latest_predictions(read_forecast_log(spark, data_dir))
