"""DuckDB SQL equivalents of the ranking queries."""

from tickerframe.queries.inputs_sql import (
    DAILY_RETURN,
    FILLED_CTE,
    PANEL_CTE,
    TRADE_MONTH,
)

# Requires a preceding ``returns`` CTE.
RETURN_STATISTICS = f"""
means AS (
    SELECT ticker, count(*) AS n_returns, avg(daily_return) AS mean_return
    FROM returns
    WHERE daily_return IS NOT NULL
    GROUP BY ticker),
months AS (
    SELECT ticker, {TRADE_MONTH} AS trade_month, count(daily_return) AS n_returns,
           avg(daily_return) AS mean_return, stddev_samp(daily_return) AS volatility
    FROM returns
    GROUP BY ALL),
highest AS (
    SELECT ticker, mean_return
    FROM means
    QUALIFY max(mean_return) OVER () - mean_return <= 1e-9 * abs(max(mean_return) OVER ())
    ORDER BY ticker
    LIMIT 1),
most_volatile AS (
    SELECT ticker, trade_month, volatility
    FROM months
    QUALIFY volatility >= max(volatility) OVER () * (1 - 1e-9)
    ORDER BY ticker, trade_month
    LIMIT 1)"""

_WITH_STATISTICS = f"""
WITH {PANEL_CTE}, {FILLED_CTE}, returns AS (SELECT *, {DAILY_RETURN} AS daily_return FROM filled), {RETURN_STATISTICS}"""

MEAN_DAILY_RETURN = f"{_WITH_STATISTICS} SELECT * FROM means"

MONTHLY_VOLATILITY = f"{_WITH_STATISTICS} SELECT * EXCLUDE (mean_return) FROM months"

HIGHEST_MEAN_RETURN = f"{_WITH_STATISTICS} SELECT * FROM highest"

MOST_VOLATILE_MONTH = f"{_WITH_STATISTICS} SELECT * FROM most_volatile"

MONTHLY_LEADERS = f"""{_WITH_STATISTICS},
contest AS (
    SELECT *, mean_return >= max(mean_return) OVER same_month - 1e-12 AS leads_return,
              volatility >= max(volatility) OVER same_month - 1e-12 AS leads_volatility
    FROM months
    WHERE n_returns >= 2
    WINDOW same_month AS (PARTITION BY trade_month))
SELECT trade_month, count(*) AS n_tickers,
       min(ticker) FILTER (leads_return) AS return_ticker,
       arg_min(mean_return, ticker) FILTER (leads_return) AS mean_return,
       min(ticker) FILTER (leads_volatility) AS volatile_ticker,
       arg_min(volatility, ticker) FILTER (leads_volatility) AS volatility
FROM contest
GROUP BY trade_month"""
