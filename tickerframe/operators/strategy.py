"""Backtest a threshold trading strategy for all tickers and models at once.

An account holds either all cash or all shares, with fractional shares, no fees and no shorting. Its position
is therefore the latest signal, and its holdings are a cumulative product: a buy divides the amount by the
price and a sell multiplies it. Both are window expressions, so no day-by-day iteration is needed.

The basic backtest compares a day's forecast with that same day's close, so it has look-ahead bias.
:func:`with_next_day_forecast` and :func:`holdout_predictions` prepare inputs for stricter backtests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.errors import InputError
from tickerframe.functions.windows import (
    preceding_frame,
    unbounded_frame,
    model_window,
    so_far,
)
from tickerframe.operators.scoring import absolute_error, winners
from tickerframe.schemas import FORECAST_COLUMNS, FORECAST_KEY, MODEL_KEY

BUY = "BUY"
SELL = "SELL"
BASIS_POINTS = 10_000

# Excess return over buy-and-hold, in percentage points, above which a result counts as outperformance.
SIGNAL_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Strategy:
    """Buy (sell) when the forecast is more than ``threshold_bp`` basis points above (below) the price."""

    threshold_bp: int = 100
    capital: float = 10_000.0

    def __post_init__(self):
        if self.threshold_bp < 0 or self.capital <= 0:
            raise InputError(
                "A strategy needs a threshold of at least 0 and a positive capital"
            )

    def wants_shares(self, predicted: Column, price: Column) -> Column:
        """Return true to buy, false to sell, or null if within the threshold or the price is not positive."""
        buy_above = price * ((BASIS_POINTS + self.threshold_bp) / BASIS_POINTS)
        sell_below = price * ((BASIS_POINTS - self.threshold_bp) / BASIS_POINTS)
        return F.when(
            price > 0,
            F.when(predicted > buy_above, True).when(predicted < sell_below, False),
        )

    def signal(self, predicted: Column, price: Column) -> Column:
        """Return the trade signal: 'BUY', 'SELL' or null."""
        return _action(self.wants_shares(predicted, price))


DEFAULT_STRATEGY = Strategy()


def compute_positions(
    predictions: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Filter to days with a positive price and add ``trade_signal``, ``is_long`` and ``is_trade``."""
    predicted = F.col("predicted")
    price = F.col("actual")
    long_signal = strategy.wants_shares(predicted, price)
    is_long, is_trade = _position(long_signal, F.col("was_long"))
    return (
        filter_tradable_days(predictions)
        .withColumn("was_long", _was_long(long_signal))
        .withColumns(
            {
                "trade_signal": _action(long_signal),
                "is_long": is_long,
                "is_trade": is_trade,
            }
        )
        .drop("was_long")
    )


def compute_equity_curve(
    predictions: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute each account's end-of-day ``shares``, ``cash`` and ``portfolio_value``.

    ``trade_action`` is the day's trade, if any, and ``n_trades`` is the cumulative trade count.
    """
    running_window = so_far(model_window())
    is_long = F.col("is_long")
    is_trade = F.col("is_trade")
    running_columns = {
        "amount": strategy.capital
        * F.product(conversion_factor(is_long, is_trade, F.col("actual"))).over(
            running_window
        ),
        "n_trades": F.count(F.when(is_trade, 1)).over(running_window),
    }
    return (
        compute_positions(predictions, strategy)
        .withColumns(running_columns)
        .select(
            *FORECAST_KEY,
            F.col("actual").alias("price"),
            *holding_columns(F.col("amount"), is_long, F.col("actual")),
            F.when(is_trade, _action(is_long)).alias("trade_action"),
            "n_trades",
        )
    )


def build_trade_ledger(equity_curve: DataFrame) -> DataFrame:
    """Extract the trades from :func:`compute_equity_curve` output. Buys report ``shares`` and sells ``capital``."""
    action = F.col("trade_action")
    return equity_curve.filter(action.isNotNull()).select(
        *MODEL_KEY,
        F.col("n_trades").cast("int").alias("trade_no"),
        F.col("target_date").alias("trade_date"),
        action,
        "price",
        F.when(action == BUY, F.col("shares")).alias("shares"),
        F.when(action == SELL, F.col("cash")).alias("capital"),
    )


def first_trades(ledger: DataFrame, max_trades: int = 5) -> DataFrame:
    """Return the first ``max_trades`` trades of each account."""
    return ledger.filter(F.col("trade_no") <= max_trades).drop("shares", "capital")


def get_final_balances(equity_curve: DataFrame) -> DataFrame:
    """Return each account's final balances from its equity curve. Open positions are marked to market, not sold."""
    return equity_curve.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("n_days"),
        F.min("target_date").alias("first_date"),
        F.max("target_date").alias("last_date"),
        F.min_by("price", "target_date").alias("first_price"),
        F.max_by("price", "target_date").alias("last_price"),
        *[
            F.max_by(name, "target_date").alias(name)
            for name in ("shares", "cash", "portfolio_value", "n_trades")
        ],
    )


def summarize_accounts(
    equity_curve: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compare each account's percentage return with buy-and-hold over the same period."""
    final_value = F.col("portfolio_value")
    first_price = F.col("first_price")
    last_price = F.col("last_price")
    total_return = (final_value - strategy.capital) / strategy.capital * 100
    buy_hold_return = (last_price - first_price) / first_price * 100
    excess_return = total_return - buy_hold_return
    return get_final_balances(equity_curve).select(
        *MODEL_KEY,
        "n_days",
        "first_date",
        "last_date",
        final_value.alias("final_value"),
        total_return.alias("total_return"),
        "n_trades",
        buy_hold_return.alias("buy_hold_return"),
        excess_return.alias("excess_return"),
        F.when(excess_return > SIGNAL_TOLERANCE, "outperformance")
        .otherwise("underperformance")
        .alias("verdict"),
    )


def backtest_summary(
    predictions: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Backtest the strategy on ``predictions`` and return the metrics from :func:`summarize_accounts`."""
    return summarize_accounts(
        compute_equity_curve(predictions, strategy), strategy
    ).drop("first_date", "last_date")


def sweep_thresholds(
    predictions: DataFrame,
    thresholds_bp: Sequence[int] = (0, 50, 100, 200, 500),
    capital: float = DEFAULT_STRATEGY.capital,
) -> DataFrame:
    """Compute the ticker count, trade count and mean final value per model and threshold.

    Each threshold is evaluated in its own columns, so the rows are shuffled and sorted only once.
    """
    previous_positions, outcomes = {}, []
    for threshold in sorted(set(thresholds_bp)):
        long_signal = Strategy(threshold, capital).wants_shares(
            F.col("predicted"), F.col("actual")
        )
        previous_positions[f"was_long_{threshold}"] = _was_long(long_signal)
        is_long, is_trade = _position(long_signal, F.col(f"was_long_{threshold}"))
        outcomes.append(
            F.struct(
                F.lit(threshold).alias("threshold_bp"),
                F.count_if(is_trade).alias("n_trades"),
                (
                    capital
                    * F.product(conversion_factor(is_long, is_trade, F.col("actual")))
                ).alias("amount"),
            )
        )
    totals = (
        filter_tradable_days(predictions)
        .withColumns(previous_positions)
        .groupBy(*MODEL_KEY)
        .agg(
            F.max_by("actual", "target_date").alias("last_price"),
            F.array(*outcomes).alias("outcomes"),
        )
        .select("model_name", "last_price", F.inline("outcomes"))
    )
    ends_long = F.col("n_trades") % 2 == 1
    return (
        totals.select(
            "*", *holding_columns(F.col("amount"), ends_long, F.col("last_price"))
        )
        .groupBy("model_name", "threshold_bp")
        .agg(
            F.count("*").alias("n_tickers"),
            F.sum("n_trades").alias("n_trades"),
            F.avg("portfolio_value").alias("mean_final_value"),
        )
    )


def with_next_day_forecast(predictions: DataFrame) -> DataFrame:
    """Pair each tradable day's price with the next tradable day's forecast to avoid look-ahead bias."""
    return filter_tradable_days(predictions).withColumn(
        "predicted", F.lead("predicted").over(model_window())
    )


def holdout_predictions(predictions: DataFrame) -> DataFrame:
    """Select each ticker's best model by MAE on the first half of its dates and return its second-half predictions."""
    date_window = Window.partitionBy("ticker").orderBy("target_date")
    in_first_half = F.col("day_no") <= F.floor(
        F.max("day_no").over(unbounded_frame(date_window)) / 2
    )
    scored = (
        predictions.withColumn("day_no", F.dense_rank().over(date_window))
        .withColumn("is_earlier", in_first_half)
        .withColumn(
            "mae",
            F.avg(F.when(F.col("is_earlier"), absolute_error())).over(
                unbounded_frame(model_window())
            ),
        )
    )
    return winners(scored).filter(~F.col("is_earlier")).select(*FORECAST_COLUMNS)


def compute_portfolio_curve(
    equity_curve: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Aggregate :func:`compute_equity_curve` output into daily portfolio totals with a buy-and-hold benchmark.

    Each account is included from its first day with its latest value carried forward, and there is no rebalancing.
    Rows contribute only deltas, so the running totals cover one row per date and no account needs forward-filling.
    """
    account_window = model_window()
    metrics = {
        "n_accounts": F.lit(1),
        "n_long": F.col("n_trades") % 2,
        "portfolio_value": F.col("portfolio_value"),
        "buy_hold_value": strategy.capital
        * F.col("price")
        / F.first("price").over(so_far(account_window)),
    }
    excess_value = F.col("portfolio_value") - F.col("buy_hold_value")
    return (
        equity_curve.withColumns(metrics)
        .withColumns(
            {
                name: F.col(name) - F.lag(name, default=0).over(account_window)
                for name in metrics
            }
        )
        .groupBy(F.col("target_date").alias("trade_date"))
        .agg(
            F.count("trade_action").alias("n_trades"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        .withColumns(
            {
                name: F.sum(name).over(so_far(Window.orderBy("trade_date")))
                for name in metrics
            }
        )
        .select(
            "trade_date",
            "n_accounts",
            "n_long",
            "n_trades",
            "portfolio_value",
            "buy_hold_value",
        )
        .withColumn(
            "excess_return",
            100 * excess_value / (strategy.capital * F.col("n_accounts")),
        )
    )


def filter_tradable_days(predictions: DataFrame) -> DataFrame:
    """Filter to days with a positive price."""
    return predictions.filter(F.col("actual") > 0)


def conversion_factor(is_long: Column, is_trade: Column, price: Column) -> Column:
    """Return the daily multiplier of the amount held: ``1 / price`` for a buy, ``price`` for a sell, otherwise 1."""
    return F.when(~is_trade, 1.0).when(is_long, 1 / price).otherwise(price)


def holding_columns(amount: Column, is_long: Column, price: Column) -> list[Column]:
    """Build the ``shares``, ``cash`` and ``portfolio_value`` columns from an amount of shares or cash."""
    shares = F.when(is_long, amount).otherwise(0.0)
    cash = F.when(is_long, 0.0).otherwise(amount)
    return [
        shares.alias("shares"),
        cash.alias("cash"),
        (cash + shares * price).alias("portfolio_value"),
    ]


def _action(long_signal: Column) -> Column:
    return F.when(long_signal, BUY).when(~long_signal, SELL)


def _was_long(long_signal: Column) -> Column:
    """Return whether the day starts long: the last non-null prior signal, or false (cash) if there is none."""
    return F.coalesce(
        F.last(long_signal, ignorenulls=True).over(preceding_frame(model_window())),
        F.lit(False),
    )


def _position(long_signal: Column, was_long: Column) -> tuple[Column, Column]:
    """Return whether the day ends long and whether that requires a trade."""
    is_long = F.coalesce(long_signal, was_long)
    return is_long, is_long != was_long
