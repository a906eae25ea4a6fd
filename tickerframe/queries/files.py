"""Queries and end-to-end pipelines over raw price files."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators.further_columns import explode_extra_columns
from tickerframe.plans import explore, ingest, study, usable
from tickerframe.queries import inputs
from tickerframe.session import new_work_dir
from tickerframe.sources import file_gaps, price_files


def audit_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be loaded and, if not, why."""
    return price_files.audit_files(inputs.files(spark, data_dir))


def file_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per ticker and column, over the union of all files' columns."""
    return file_gaps.missing_values(inputs.files(spark, data_dir))


def file_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column in any file, count the header layouts and files that contain it, and its missing values."""
    return file_gaps.report_gaps(
        file_gaps.count_values(inputs.files(spark, data_dir))
    ).column_coverage()


def file_date_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return records with a missing or invalid date. If ``strict``, fail on an invalid date instead."""
    return price_files.find_date_errors(
        price_files.repartition_for_parsing(inputs.files(spark, data_dir)),
        strict=strict,
    )


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of all loadable files to a single price table and return its standard columns."""
    prices = ingest.load_prices(
        inputs.files(spark, data_dir), new_work_dir(spark, "load")
    )
    return prices.drop("other_columns")


def explore_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticker with the highest mean return and the most volatile month over the last ten years."""
    return explore.explore(
        inputs.files(spark, data_dir), inputs.AS_OF, new_work_dir(spark, "explore")
    ).findings


def prepare_features_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the gap-filled ten-year panel with all indicators."""
    output = new_work_dir(spark, "prepare")
    return ingest.prepare_features(
        inputs.files(spark, data_dir), inputs.AS_OF, output, further_columns=False
    )


def prepare_further_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the features with all extra columns gap-filled, and return those columns in long format."""
    output = new_work_dir(spark, "prepare")
    return explode_extra_columns(
        ingest.prepare_features(inputs.files(spark, data_dir), inputs.AS_OF, output)
    )


def usable_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records that are usable for modelling when extra columns are required, and drops by reason."""
    output = new_work_dir(spark, "usable")
    return usable.prepare_usable_records(
        inputs.files(spark, data_dir), inputs.AS_OF, output
    ).accounting


def forecast_study_one_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "zqxcorp.us"
) -> DataFrame:
    """Train and score the three models on one ticker's file, and backtest the best model."""
    output = new_work_dir(spark, "study")
    return study.study_files(
        inputs.files(spark, data_dir), inputs.AS_OF, output, ticker
    ).scores


def forecast_study_all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and score the three models on every ticker's file, and backtest the best model per ticker."""
    return study.study_files(
        inputs.files(spark, data_dir), inputs.AS_OF, new_work_dir(spark, "study")
    ).scores


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the study of all files, then read back each ticker's best model and margin over buy-and-hold."""
    output = new_work_dir(spark, "study")
    study.study_files(inputs.files(spark, data_dir), inputs.AS_OF, output)
    return study.report_study(spark, output).winners
