"""Queries that build the training and test datasets."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators.profiling import date_ranges
from tickerframe.operators.samples import (
    lag_names,
    build_lag_samples,
    build_next_close_samples,
)
from tickerframe.queries import inputs
from tickerframe.schemas import BAR_KEY


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows usable for modelling: those with no missing prices or indicators."""
    return inputs.read_complete_features(spark, data_dir)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and count of complete feature rows per ticker."""
    return date_ranges(inputs.read_complete_features(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticker's complete rows chronologically into training (first 80%) and test sets."""
    return inputs.read_split_features(spark, data_dir).select(
        *BAR_KEY, "row_no", "split_name", "close_price"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of each ticker's training and test sets."""
    return date_ranges(
        inputs.read_split_features(spark, data_dir), ["ticker", "split_name"]
    )


def forest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the random forest samples: seven indicators per day, labelled with the next close."""
    return build_next_close_samples(inputs.read_split_features(spark, data_dir))


def lag_features(spark: SparkSession, data_dir: str, lookback: int = 5) -> DataFrame:
    """Build the linear model samples: ``lookback`` lagged closes, oldest first, followed by the target close."""
    samples = build_lag_samples(inputs.split_closes(spark, data_dir), lookback)
    return samples.select(
        *BAR_KEY, "split_name", *reversed(lag_names(lookback)), "close_price"
    )
