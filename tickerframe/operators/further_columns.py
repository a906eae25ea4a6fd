"""Infer types and fill gaps for the undeclared extra columns in price files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import parse_number
from tickerframe.functions.windows import unbounded_frame, ticker_window
from tickerframe.operators.gaps import fill_gaps
from tickerframe.schemas import BAR_KEY
from tickerframe.sources.price_files import MISSING_MARKERS

_VALUE_COLUMNS = ["number_value", "text_value"]


def fill_extra_columns(panel: DataFrame) -> DataFrame:
    """Replace the raw ``other_columns`` map with the typed, gap-filled ``further_columns`` map.

    Each column name maps to a ``number_value`` or a ``text_value``. A ticker's column is numeric if all its non-missing
    values parse as numbers. Numeric columns are filled like prices; text columns are forward-filled, then
    backward-filled. Each ticker has only the columns from its own file.

    The map is exploded, filled and rebuilt within the existing partitioning by ticker, so this adds no shuffle.
    """
    column_names = F.coalesce(F.map_keys("other_columns"), F.array())
    raw_value = F.try_element_at("other_columns", "column_name")
    column_window = unbounded_frame(
        Window.partitionBy("ticker", "column_name").orderBy("trade_date")
    )
    is_numeric = F.count("number_value").over(column_window) == F.count(
        "text_value"
    ).over(column_window)
    typed = (
        panel.select(
            "*", F.posexplode_outer(column_names).alias("column_no", "column_name")
        )
        .withColumn("text_value", F.when(~raw_value.isin(*MISSING_MARKERS), raw_value))
        .drop("other_columns")
        .withColumn("number_value", parse_number(F.col("text_value")))
        .withColumns(
            {
                "number_value": _column_when(is_numeric, "number_value"),
                "text_value": _column_when(~is_numeric, "text_value"),
            }
        )
    )
    entry = F.when(
        F.isnotnull("column_name"), F.struct("column_name", F.struct(*_VALUE_COLUMNS))
    )
    return (
        fill_gaps(typed, _VALUE_COLUMNS, series="ticker, column_name")
        .withColumn(
            "further_columns",
            F.map_from_entries(
                F.collect_list(entry).over(ticker_window().rangeBetween(0, 0))
            ),
        )
        .filter(F.coalesce("column_no", F.lit(0)) == 0)
        .drop("column_no", "column_name", *_VALUE_COLUMNS)
    )


def explode_extra_columns(features: DataFrame) -> DataFrame:
    """Return one row per ticker, date and extra ``column_name``, with its ``number_value`` or ``text_value``."""
    entries = features.select(
        *BAR_KEY, F.explode("further_columns").alias("column_name", "value")
    )
    return entries.select(*BAR_KEY, "column_name", "value.*")


def _column_when(condition: Column, name: str) -> Column:
    return F.when(condition, F.col(name))
