"""Risk metrics for trading accounts: maximum drawdown, volatility and Sharpe ratio."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.windows import model_window, so_far
from tickerframe.schemas import MODEL_KEY

# Volatility below this threshold is treated as rounding error, and the Sharpe ratio is null.
_MIN_VOLATILITY = 1e-9

# Maps the value columns of the strategy and the buy-and-hold benchmark to their three output metric columns.
_RISK_METRIC_COLUMNS = {
    "portfolio_value": ("max_drawdown", "volatility", "sharpe_ratio"),
    "price": ("buy_hold_drawdown", "buy_hold_volatility", "buy_hold_sharpe"),
}


def compute_account_risk(equity_curve: DataFrame) -> DataFrame:
    """Compute risk metrics for each account and its buy-and-hold benchmark.

    Takes the output of :func:`~tickerframe.operators.strategy.compute_equity_curve`. Maximum drawdown is the largest
    peak-to-trough decline, in percent. Volatility is the sample standard deviation of row-to-row returns, including
    days in cash, and is null with fewer than two returns. The Sharpe ratio is the mean return divided by the
    volatility. Metrics are not annualised, and no risk-free rate is subtracted.
    """
    daily_exprs, agg_exprs = {}, []
    for name, aliases in _RISK_METRIC_COLUMNS.items():
        daily_exprs[f"{name}_fall"] = 100 * (
            1 - F.try_divide(name, F.max(name).over(so_far(model_window())))
        )
        daily_exprs[f"{name}_return"] = (
            F.try_divide(name, F.lag(name).over(model_window())) - 1
        )
        metrics = _risk_aggregates(F.col(f"{name}_fall"), F.col(f"{name}_return"))
        agg_exprs += [
            metric.alias(alias) for metric, alias in zip(metrics, aliases, strict=True)
        ]
    return (
        equity_curve.withColumns(daily_exprs)
        .groupBy(*MODEL_KEY)
        .agg(F.count("*").alias("n_days"), *agg_exprs)
    )


def _risk_aggregates(
    drawdown: Column, daily_return: Column
) -> tuple[Column, Column, Column]:
    volatility = F.stddev_samp(daily_return)
    return (
        F.max(drawdown),
        volatility,
        F.when(volatility >= _MIN_VOLATILITY, F.avg(daily_return) / volatility),
    )
