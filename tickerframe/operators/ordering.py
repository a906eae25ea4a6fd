"""Sort, number and preview panel rows in ticker and date order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.windows import so_far, ticker_window
from tickerframe.schemas import BAR_KEY


def head_per_ticker(panel: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return each ticker's earliest ``n_rows`` rows, numbered within the ticker by ``row_no``."""
    numbered = panel.withColumn("row_no", F.row_number().over(ticker_window()))
    return numbered.filter(F.col("row_no") <= n_rows).select(
        "ticker", "row_no", *panel.drop("ticker").columns
    )


def head_rows(panel: DataFrame, n_rows: int = 15) -> DataFrame:
    """Return the first ``n_rows`` rows of the sorted panel, numbered by ``row_no``. Uses a top-k, not a full sort."""
    row_no = F.row_number().over(Window.orderBy(*BAR_KEY)).alias("row_no")
    return (
        sort_panel(panel)
        .limit(n_rows)
        .select(row_no, *BAR_KEY, *panel.drop(*BAR_KEY).columns)
    )


def sort_panel(panel: DataFrame) -> DataFrame:
    """Sort by ticker (in code point order), then by date."""
    return panel.orderBy(*BAR_KEY)


def add_global_row_numbers(parquet_df: DataFrame) -> DataFrame:
    """Add a global ``row_no`` to a Parquet scan of a panel that was written in :func:`sort_panel` order.

    A row's number is its position in its file plus the row counts of all preceding files. The running total uses only
    one row per file, whereas a window over the whole table would send every row to a single task.
    """
    with_metadata = parquet_df.select("*", "_metadata.file_name", "_metadata.row_index")
    first_rows = with_metadata.filter(F.col("row_index") == 0).select(
        *BAR_KEY, "file_name"
    )
    file_counts = (
        with_metadata.groupBy("file_name").count().join(first_rows, "file_name")
    )
    file_offset = F.sum("count").over(so_far(Window.orderBy(*BAR_KEY))) - F.col("count")
    return with_metadata.join(
        file_counts.select("file_name", file_offset.alias("rows_before")), "file_name"
    ).select(
        (F.col("rows_before") + F.col("row_index") + 1).alias("row_no"),
        *parquet_df.columns
    )
