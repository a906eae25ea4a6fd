"""Split a panel into training and test periods, and build labelled samples for the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import InputError, require_at_least
from tickerframe.functions.windows import unbounded_frame, ticker_lag, ticker_window

TRAIN = "train"
TEST = "test"

# The indicators used as random forest features, in order.
FOREST_FEATURES = (
    "ma_7",
    "ma_30",
    "rsi",
    "bb_width",
    "daily_return",
    "volume_ratio",
    "volatility_30",
)


def is_training_row() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split_name") == TRAIN


def chronological_split(panel: DataFrame, train_ratio: float = 0.8) -> DataFrame:
    """Add ``split_name``: 'train' for the first ``floor(train_ratio * n)`` rows of a ticker, else 'test'.

    Also adds ``row_no``, the row number within the ticker, and the ticker's ``n_train`` and ``n_test``.
    """
    if not 0 <= train_ratio <= 1:
        raise InputError(f"train_ratio must lie between 0 and 1, not {train_ratio}")
    window = ticker_window()
    return (
        panel.withColumns(
            {
                "row_no": F.row_number().over(window),
                "_n": F.count("*").over(unbounded_frame(window)),
            }
        )
        .withColumn("n_train", F.floor(F.col("_n") * float(train_ratio)))
        .withColumns(
            {
                "row_no": F.col("row_no").cast("bigint"),
                "n_test": F.col("_n") - F.col("n_train"),
                "split_name": F.when(
                    F.col("row_no") <= F.col("n_train"), TRAIN
                ).otherwise(TEST),
            }
        )
        .drop("_n")
    )


def lag_names(lookback: int) -> list[str]:
    """Return the names of the lagged close columns, most recent first."""
    return [f"lag_{offset}" for offset in range(1, lookback + 1)]


def with_lags(panel: DataFrame, lookback: int = 5) -> DataFrame:
    """Add the lagged closes ``lag_1`` to ``lag_<lookback>``, and ``origin_date``, the date of ``lag_1``."""
    require_at_least(1, lookback=lookback)
    lags = {
        name: ticker_lag("close_price", offset)
        for offset, name in enumerate(lag_names(lookback), start=1)
    }
    return panel.withColumns({"origin_date": ticker_lag("trade_date"), **lags})


def build_lag_samples(split_df: DataFrame, lookback: int = 5) -> DataFrame:
    """Pair each close with its lags from the same split, dropping the first ``lookback`` rows per ticker and split."""
    row_no_in_split = F.col("row_no") - F.when(is_training_row(), 0).otherwise(
        F.col("n_train")
    )
    return with_lags(split_df, lookback).filter(row_no_in_split > lookback)


def available_features(
    df: DataFrame, feature_cols: Sequence[str] = FOREST_FEATURES
) -> list[str]:
    """Return the ``feature_cols`` present in ``df``, in the requested order. Raise ``InputError`` if there are none."""
    available = [name for name in feature_cols if name in df.columns]
    if not available:
        raise InputError(
            f"The input has none of the features {', '.join(feature_cols)}"
        )
    return available


def with_next_close(
    split_df: DataFrame, feature_cols: Sequence[str] = FOREST_FEATURES
) -> DataFrame:
    """Select each row's features with the next row's date and close, which are null at the end of a split."""
    window = ticker_window()
    not_last_train_row = F.col("row_no") != F.col("n_train")
    return split_df.select(
        "ticker",
        F.col("trade_date").alias("origin_date"),
        "split_name",
        *available_features(split_df, feature_cols),
        F.when(not_last_train_row, F.lead("trade_date").over(window)).alias(
            "target_date"
        ),
        F.when(not_last_train_row, F.lead("close_price").over(window)).alias(
            "next_close"
        ),
    )


def build_next_close_samples(
    split_df: DataFrame, feature_cols: Sequence[str] = FOREST_FEATURES
) -> DataFrame:
    """Return complete feature rows labelled with the next close. Test rows never leak into training labels."""
    return with_next_close(split_df, feature_cols).dropna()
