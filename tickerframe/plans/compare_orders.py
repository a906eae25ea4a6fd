"""Fit ARIMA models of several orders to every ticker and evaluate their forecasts on the test period."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerframe.models.arima_orders import (
    ORDER_KEY,
    ArimaOrder,
    fit_orders,
    forecast_orders,
    weight_columns,
    with_test_error,
)
from tickerframe.sources.stored_table import store
from tickerframe.sources.ticker_table import TickerTable


@dataclass(frozen=True)
class OrderComparison:
    """Dated ``forecasts`` and ``scores`` (coefficients, fit statistics and test error) per ticker and ARIMA order."""

    forecasts: DataFrame
    scores: DataFrame


def compare_orders(
    split_closes: DataFrame, orders: Sequence[ArimaOrder], output: str
) -> OrderComparison:
    """Write ``arima_models`` and their ``forecasts`` for a train/test split of closes, reading the source only once."""
    split_closes = TickerTable(
        split_closes.sparkSession, f"{output}/split_closes"
    ).write(split_closes)
    models = store(fit_orders(split_closes, orders), f"{output}/arima_models")
    forecasts = store(forecast_orders(models, split_closes), f"{output}/forecasts")
    score_columns = [*weight_columns(orders), "sigma2", "aic", "test_mae"]
    scores = with_test_error(models, forecasts).select(
        *ORDER_KEY, "n_train", "status", "reason", *score_columns
    )
    return OrderComparison(forecasts, scores)
