"""Window expressions over daily time series.

A series has one row per date, so its length is bounded by the date range regardless of table size.
Offsets and window sizes are in rows, not calendar days. The expressions share their partitioning and ordering, so
any number of them costs one shuffle and one sort. A ``value`` is a column name or a SQL expression.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tickerframe.errors import require_at_least
from tickerframe.schemas import MODEL_KEY


def date_window_sql(series: str) -> str:
    """Return a SQL window specification partitioned by ``series`` and ordered by trade date."""
    return f"PARTITION BY {series} ORDER BY trade_date"


_TICKER_WINDOW_SQL = date_window_sql("ticker")


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def model_window() -> WindowSpec:
    """Return a window over forecasts, partitioned by ticker and model and ordered by target date."""
    return Window.partitionBy(*MODEL_KEY).orderBy("target_date")


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame. Keeping the ordering lets Spark evaluate it in the same pass as ordered frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def recency_rank() -> Column:
    """Rank each ticker's rows by descending trade date, starting at 1 for the latest."""
    return F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    )


def ticker_lag(value: str, offset: int = 1) -> Column:
    """Return ``value`` lagged by ``offset`` rows within each ticker."""
    return F.expr(f"lag({value}, {offset}) OVER ({_TICKER_WINDOW_SQL})")


def last_known(value: str, series: str = "ticker") -> Column:
    """Return the last non-null value at or before the current row. ``series`` lists the partition columns."""
    return F.expr(
        f"last({value}) IGNORE NULLS OVER ({date_window_sql(series)} ROWS UNBOUNDED PRECEDING)"
    )


def next_known(value: str, series: str = "ticker") -> Column:
    """Return the first non-null value in the series after the current row.

    Uses ``lead`` because ``first`` over an unbounded following frame would rescan the frame for every row.
    """
    return F.expr(f"lead({value}) IGNORE NULLS OVER ({date_window_sql(series)})")


def rolling_mean(value: str, window_size: int) -> Column:
    """Return the mean of the last ``window_size`` values, including the current row; null if any is missing."""
    return _rolling_aggregate("sum", value, window_size) / window_size


def rolling_stddev(value: str, window_size: int) -> Column:
    """Return the sample standard deviation of the last ``window_size`` values; null if any is missing."""
    return _rolling_aggregate("stddev_samp", value, window_size)


def _rolling_aggregate(agg_func: str, value: str, window_size: int) -> Column:
    """Aggregate over a rolling window. Nulls propagate as NaN, which is twice as fast as counting non-null values."""
    require_at_least(1, window=window_size)
    agg_sql = f"{agg_func}(coalesce({value}, double('NaN'))) OVER ({_TICKER_WINDOW_SQL} ROWS {window_size - 1} PRECEDING)"
    return F.expr(
        f"if(row_number() OVER ({_TICKER_WINDOW_SQL}) >= {window_size}, nanvl({agg_sql}, NULL), NULL)"
    )
