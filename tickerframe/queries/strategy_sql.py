"""DuckDB SQL equivalents of the strategy queries. Unlike in Spark, accounts are computed recursively, day by day."""

from tickerframe.queries.inputs_sql import (
    MAE,
    MODEL_WINDOW,
    PREDICTIONS_CTE,
    SCORES,
    lowest_mae_sql,
)


def accounts(
    predictions_table: str,
    forecast: str = "predicted",
    buy: float = 1.01,
    sell: float = 0.99,
) -> str:
    """Build the CTEs ``accounts`` (one row per account and day) and ``results`` (each account's final day)."""
    buy_condition = f"cash > 0 AND forecast > days.price * {buy}::DOUBLE"
    sell_condition = f"shares > 0 AND forecast < days.price * {sell}::DOUBLE"
    return f"""
days AS MATERIALIZED (
    SELECT ticker, model_name, row_number() OVER ({MODEL_WINDOW}) AS day_no, target_date, actual AS price,
           {forecast} AS forecast
    FROM {predictions_table}
    WHERE actual > 0),
states AS (
    SELECT ticker, model_name, 0::BIGINT AS day_no, target_date, price AS first_price, price,
           0::DOUBLE AS shares, 10000::DOUBLE AS cash, NULL::VARCHAR AS trade_action, 0::BIGINT AS n_trades
    FROM days
    WHERE day_no = 1
    UNION ALL
    SELECT days.ticker, days.model_name, days.day_no, days.target_date, first_price, days.price,
           CASE WHEN {buy_condition} THEN cash / days.price WHEN {sell_condition} THEN 0 ELSE shares END,
           CASE WHEN {buy_condition} THEN 0 WHEN {sell_condition} THEN shares * days.price ELSE cash END,
           CASE WHEN {buy_condition} THEN 'BUY' WHEN {sell_condition} THEN 'SELL' END,
           n_trades + CASE WHEN {buy_condition} OR {sell_condition} THEN 1 ELSE 0 END
    FROM states JOIN days
        ON days.ticker = states.ticker AND days.model_name = states.model_name
           AND days.day_no = states.day_no + 1),
accounts AS (SELECT *, cash + shares * price AS portfolio_value FROM states WHERE day_no > 0),
results AS (
    SELECT *, day_no AS n_days, portfolio_value AS final_value, (final_value - 10000) / 100 AS total_return,
           100 * (price - first_price) / first_price AS buy_hold_return,
           total_return - buy_hold_return AS excess_return,
           CASE WHEN excess_return > 1e-9 THEN 'outperformance' ELSE 'underperformance' END AS verdict
    FROM accounts
    QUALIFY day_no = max(day_no) OVER (PARTITION BY ticker, model_name))"""


WITH_ACCOUNTS = f"WITH RECURSIVE {PREDICTIONS_CTE}, {accounts('predictions')}"

_BACKTEST_METRICS = "final_value, total_return, n_trades, buy_hold_return"

# (threshold in basis points, price multiplier to buy above, price multiplier to sell below)
_THRESHOLDS = (
    (0, 1, 1),
    (50, 1.005, 0.995),
    (100, 1.01, 0.99),
    (200, 1.02, 0.98),
    (500, 1.05, 0.95),
)

SIGNALS_AND_POSITIONS = f"""
WITH {PREDICTIONS_CTE},
signals AS (
    SELECT ticker, model_name, target_date,
           CASE WHEN predicted > actual * 1.01::DOUBLE THEN 'BUY'
                WHEN predicted < actual * 0.99::DOUBLE THEN 'SELL' END AS trade_signal
    FROM predictions
    WHERE actual > 0)
SELECT *, coalesce(last_value(trade_signal IGNORE NULLS) OVER ({MODEL_WINDOW}) = 'BUY', false) AS is_long
FROM signals"""

EQUITY_CURVE = f"""{WITH_ACCOUNTS}
SELECT ticker, model_name, target_date, price, shares, cash, portfolio_value FROM accounts"""

TRADE_LEDGER = f"""{WITH_ACCOUNTS}
SELECT ticker, model_name, n_trades::INTEGER AS trade_no, target_date AS trade_date, trade_action, price,
       nullif(shares, 0) AS shares, nullif(cash, 0) AS capital
FROM accounts
WHERE trade_action IS NOT NULL"""

FIRST_TRADES = (
    f"SELECT * EXCLUDE (shares, capital) FROM ({TRADE_LEDGER}) WHERE trade_no <= 5"
)

BACKTEST_SUMMARY = f"{WITH_ACCOUNTS} SELECT ticker, model_name, {_BACKTEST_METRICS}, excess_return, verdict FROM results"

THRESHOLD_SWEEP = " UNION ALL ".join(f"""(
    WITH RECURSIVE {PREDICTIONS_CTE}, {accounts("predictions", buy=buy, sell=sell)}
    SELECT model_name, {threshold} AS threshold_bp, count(*) AS n_tickers, sum(n_trades)::BIGINT AS n_trades,
           avg(final_value) AS mean_final_value
    FROM results
    GROUP BY model_name)""" for threshold, buy, sell in _THRESHOLDS)

HOLDOUT_BACKTEST = f"""
WITH RECURSIVE {PREDICTIONS_CTE},
halves AS (
    SELECT *, 2 * dense_rank() OVER (PARTITION BY ticker ORDER BY target_date)
              > count(DISTINCT target_date) OVER (PARTITION BY ticker) AS is_later
    FROM predictions),
earlier_scores AS (SELECT ticker, model_name, {MAE} AS mae FROM halves WHERE NOT is_later GROUP BY ALL),
winners AS ({lowest_mae_sql("earlier_scores")}),
traded AS (SELECT * FROM halves SEMI JOIN winners USING (ticker, model_name) WHERE is_later),
{accounts("traded")}
SELECT ticker, model_name, n_days, {_BACKTEST_METRICS} FROM results"""

NEXT_DAY_SIGNAL_BACKTEST = f"""
WITH RECURSIVE {PREDICTIONS_CTE}, {accounts("predictions", forecast=f"lead(predicted) OVER ({MODEL_WINDOW})")}
SELECT ticker, model_name, {_BACKTEST_METRICS} FROM results"""

EVALUATE_AND_BACKTEST = f"""
WITH RECURSIVE {SCORES},
winners AS ({lowest_mae_sql("scores")}),
traded AS (SELECT * FROM predictions SEMI JOIN winners USING (ticker, model_name)),
{accounts("traded")}
SELECT ticker, model_name, mae, {_BACKTEST_METRICS}, verdict FROM results JOIN winners USING (ticker, model_name)"""

BACKTEST_RISK = f"""{WITH_ACCOUNTS},
moves AS (
    SELECT ticker, model_name,
           100 * (1 - portfolio_value / max(portfolio_value) OVER days) AS fall,
           portfolio_value / lag(portfolio_value) OVER days - 1 AS gain,
           100 * (1 - price / max(price) OVER days) AS price_fall,
           price / lag(price) OVER days - 1 AS price_gain
    FROM accounts
    WINDOW days AS ({MODEL_WINDOW}))
SELECT ticker, model_name, count(*) AS n_days,
       max(fall) AS max_drawdown, stddev_samp(gain) AS volatility,
       CASE WHEN volatility >= 1e-9 THEN avg(gain) / volatility END AS sharpe_ratio,
       max(price_fall) AS buy_hold_drawdown, stddev_samp(price_gain) AS buy_hold_volatility,
       CASE WHEN buy_hold_volatility >= 1e-9 THEN avg(price_gain) / buy_hold_volatility END AS buy_hold_sharpe
FROM moves
GROUP BY ticker, model_name"""
