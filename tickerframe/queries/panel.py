"""Queries that profile, clean, sort and maintain the price panel."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.operators import cleaning, gaps, ordering, profiling
from tickerframe.operators.versions import bars_in_force
from tickerframe.plans import maintain
from tickerframe.queries import inputs
from tickerframe.schemas import BAR_COLUMNS
from tickerframe.session import new_work_dir


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per ticker and column in the raw bars."""
    return profiling.missing_counts(inputs.bars(spark, data_dir))


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers with a bar in the last ten years."""
    return cleaning.distinct_tickers(
        cleaning.filter_recent_years(inputs.bars(spark, data_dir), inputs.AS_OF)
    )


def repeated_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (ticker, trade_date) keys and report whether their closes conflict."""
    return profiling.repeated_keys(inputs.bars(spark, data_dir))


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tickers and ticker-days, per year and overall."""
    return profiling.approximate_coverage(inputs.bars(spark, data_dir))


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars and the next update batch by column name, keeping all rows."""
    union_df = cleaning.union_by_name(
        inputs.bars(spark, data_dir), inputs.updates(spark, data_dir)
    )
    return cleaning.nullify_non_finite(
        union_df.select("bar_id", "update_id", *BAR_COLUMNS, "open_interest")
    )


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars from the last ten years, including superseded versions."""
    bars = inputs.bars(spark, data_dir).select("bar_id", *BAR_COLUMNS)
    return cleaning.nullify_non_finite(cleaning.filter_recent_years(bars, inputs.AS_OF))


def select_ticker(
    spark: SparkSession, data_dir: str, ticker: str = "zqxfund.us"
) -> DataFrame:
    """Return the latest version of each bar for a ticker. If it is absent, raise an error listing available tickers."""
    bars = inputs.bars(spark, data_dir).select("bar_id", *BAR_COLUMNS)
    return bars_in_force(cleaning.select_ticker(bars, ticker))


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing values in the panel's numeric columns."""
    return gaps.interpolate_linear(inputs.panel(spark, data_dir).drop("venue"))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in the panel with the last non-null value."""
    return gaps.forward_fill(inputs.read_series(spark, data_dir))


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values in the panel with the next non-null value."""
    return gaps.backward_fill(inputs.read_series(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the panel wherever possible."""
    return gaps.fill_gaps(inputs.read_series(spark, data_dir))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel sorted by ticker and date, and return it with global row numbers."""
    return maintain.store_sorted_panel(
        inputs.panel(spark, data_dir), new_work_dir(spark, "sort")
    )


def head_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five trading days for each ticker."""
    return ordering.head_per_ticker(inputs.read_series(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 rows of the sorted panel."""
    return ordering.head_rows(inputs.panel(spark, data_dir))


def upsert_bar_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel, upsert the next update batch, and return the merged table."""
    table = maintain.panel_table(spark, new_work_dir(spark, "merge"))
    maintain.initialize_panel(table, inputs.read_series(spark, data_dir))
    return maintain.merge_updates(table, inputs.updates(spark, data_dir))
