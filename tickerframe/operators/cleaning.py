"""Helpers to clean, filter and union DataFrames."""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import UnknownTickerError
from tickerframe.functions.scalars import finite_or_null, years_before
from tickerframe.session import new_work_dir
from tickerframe.sources.stored_table import store

MAX_IN_LIST_TICKERS = 100


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns, so null is the only missing value."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in float_columns})


def drop_nulls_in(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column, such as those in the indicator warm-up period."""
    return df.dropna()


def filter_recent_years(
    df: DataFrame, as_of: datetime.date, years: int | None = 10
) -> DataFrame:
    """Keep rows dated on or after the cutoff, which is ``years`` calendar years before ``as_of``.

    ``years=None`` keeps every row with a non-null date.
    """
    if years is None:
        return drop_nulls_in(df, ["trade_date"])
    return df.filter(F.col("trade_date") >= years_before(as_of, years))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``df``."""
    return df.select("ticker").distinct()


def require_ticker(df: DataFrame, ticker: str) -> None:
    """If ``ticker`` is missing, write out the sorted available tickers and raise ``UnknownTickerError`` with them."""
    if df.filter(F.col("ticker") == ticker).isEmpty():
        path = new_work_dir(df.sparkSession, "available-tickers")
        raise UnknownTickerError(
            ticker, store(distinct_tickers(df).orderBy("ticker"), path), path
        )


def select_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Return the rows for ``ticker``, raising ``UnknownTickerError`` if there are none."""
    require_ticker(df, ticker)
    return df.filter(F.col("ticker") == ticker)


def filter_by_tickers(
    df: DataFrame, tickers_df: DataFrame, max_in_list: int = MAX_IN_LIST_TICKERS
) -> DataFrame:
    """Keep rows whose ticker is in ``tickers_df``, using :func:`build_ticker_filter` or falling back to a semi join."""
    condition = build_ticker_filter(tickers_df, max_in_list)
    if condition is None:
        return df.join(distinct_tickers(tickers_df), "ticker", "left_semi").select(
            df["*"]
        )
    return df.filter(condition)


def build_ticker_filter(
    tickers_df: DataFrame, max_in_list: int = MAX_IN_LIST_TICKERS
) -> Column | None:
    """Build an IN predicate that lets a scan skip files and pages. Return None above ``max_in_list`` tickers."""
    tickers = [row.ticker for row in distinct_tickers(tickers_df).take(max_in_list + 1)]
    return F.col("ticker").isin(tickers) if len(tickers) <= max_in_list else None


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
