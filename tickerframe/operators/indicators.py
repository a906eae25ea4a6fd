"""Technical indicators computed from each ticker's closes and volumes.

Rolling windows end at the current row and return null until they are full. Division by zero returns null.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.windows import ticker_lag, rolling_stddev, rolling_mean
from tickerframe.operators.cleaning import filter_recent_years
from tickerframe.operators.gaps import fill_gaps
from tickerframe.schemas import INDICATORS


def with_daily_return(panel: DataFrame) -> DataFrame:
    """Add ``daily_return``: the close divided by the previous row's close, minus 1."""
    return panel.withColumn("daily_return", _daily_return())


def with_moving_averages(
    panel: DataFrame, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add ``ma_<n>``, the mean of the last n closes, for each window length."""
    return panel.withColumns(
        {f"ma_{window}": rolling_mean("close_price", window) for window in windows}
    )


def with_volatility(returns: DataFrame, window: int = 30) -> DataFrame:
    """Add ``volatility_<window>``: the rolling sample standard deviation of ``daily_return``, not annualised."""
    return returns.withColumn(
        f"volatility_{window}", rolling_stddev("daily_return", window)
    )


def with_rsi(panel: DataFrame, window: int = 14) -> DataFrame:
    """Add ``avg_gain``, ``avg_loss`` and the relative strength index ``rsi``, using simple moving averages.

    A null price change counts as 0, so values start at row ``window``. ``rsi`` is null if the price is flat.
    """
    return (
        panel.withColumn("_change", _close_change())
        .withColumns(_mean_gain_and_loss(window))
        .withColumn("rsi", _relative_strength_index())
        .drop("_change")
    )


def with_bollinger_bands(
    panel: DataFrame, window: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Add ``bb_upper`` and ``bb_lower`` around the moving average of the close, and the band width ``bb_width``."""
    middle, width = F.col("_middle"), F.col("_width")
    rolling_stats = {
        "_middle": rolling_mean("close_price", window),
        "_width": _band_width(window, deviations),
    }
    bands = {
        "bb_upper": middle + width / 2,
        "bb_lower": middle - width / 2,
        "bb_width": width,
    }
    return panel.withColumns(rolling_stats).withColumns(bands).drop(*rolling_stats)


def with_volume_ratio(panel: DataFrame, window: int = 10) -> DataFrame:
    """Add the moving average ``volume_ma``, and ``volume_ratio``: the day's volume divided by that average."""
    with_volume_ma = panel.withColumn("volume_ma", rolling_mean("volume", window))
    return with_volume_ma.withColumn("volume_ratio", _volume_ratio())


def with_indicators(panel: DataFrame) -> DataFrame:
    """Add the eight standard :data:`~tickerframe.schemas.INDICATORS`.

    Equivalent to chaining the operators above, but all rolling windows share one pass over each series.
    """
    panel = panel.drop(*INDICATORS)
    rolling_stats = {
        "ma_7": rolling_mean("close_price", 7),
        "ma_30": rolling_mean("close_price", 30),
        "volatility_30": rolling_stddev("daily_return", 30),
        "bb_width": _band_width(20, 2.0),
        "volume_ma": rolling_mean("volume", 10),
        **_mean_gain_and_loss(14),
    }
    return (
        panel.withColumns({"daily_return": _daily_return(), "_change": _close_change()})
        .withColumns(rolling_stats)
        .withColumns(
            {"rsi": _relative_strength_index(), "volume_ratio": _volume_ratio()}
        )
        .select(panel["*"], *INDICATORS)
    )


def build_technical_features(
    panel: DataFrame, as_of: datetime.date, years: int | None = 10
) -> DataFrame:
    """Prepare a panel for modelling: fill its gaps, filter to recent years and add the indicators.

    Gap filling can use rows before the cutoff, while the indicator warm-up starts at the cutoff.
    """
    return with_indicators(filter_recent_years(fill_gaps(panel), as_of, years))


def _daily_return() -> Column:
    return F.try_divide("close_price", ticker_lag("close_price")) - 1


def _close_change() -> Column:
    return F.col("close_price") - ticker_lag("close_price")


def _mean_gain_and_loss(window: int) -> dict[str, Column]:
    return {
        "avg_gain": rolling_mean("greatest(0D, _change)", window),
        "avg_loss": rolling_mean("greatest(0D, -_change)", window),
    }


def _relative_strength_index() -> Column:
    return F.expr("100 * try_divide(avg_gain, avg_gain + avg_loss)")


def _band_width(window: int, deviations: float) -> Column:
    return 2 * deviations * rolling_stddev("close_price", window)


def _volume_ratio() -> Column:
    return F.try_divide("volume", "volume_ma")
