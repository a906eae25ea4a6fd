"""DuckDB SQL equivalents of the sample queries."""

from tickerframe.queries.inputs_sql import (
    CLOSES_CTE,
    FEATURES_CTE,
    PANEL_CTE,
    TICKER_WINDOW,
)

_WITH_COMPLETE = f"WITH {PANEL_CTE}, {FEATURES_CTE}, complete AS (SELECT * FROM features WHERE COLUMNS(*) IS NOT NULL)"

_SPLIT_COLUMNS = f"""
    row_number() OVER ({TICKER_WINDOW}) AS row_no,
    CASE WHEN 5 * row_no <= 4 * count(*) OVER (PARTITION BY ticker) THEN 'train' ELSE 'test' END AS split_name"""

_WITH_SPLIT = f"{_WITH_COMPLETE}, periods AS (SELECT *, {_SPLIT_COLUMNS} FROM complete)"

_DATE_RANGE = (
    "min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days"
)

DROP_INCOMPLETE_ROWS = f"{_WITH_COMPLETE} SELECT * FROM complete"

SERIES_SUMMARY = (
    f"{_WITH_COMPLETE} SELECT ticker, {_DATE_RANGE} FROM complete GROUP BY ticker"
)

CHRONOLOGICAL_SPLIT = f"{_WITH_SPLIT} SELECT ticker, trade_date, row_no, split_name, close_price FROM periods"

SPLIT_SUMMARY = (
    f"{_WITH_SPLIT} SELECT ticker, split_name, {_DATE_RANGE} FROM periods GROUP BY ALL"
)

FOREST_SAMPLES = f"""{_WITH_SPLIT}
SELECT ticker, trade_date AS origin_date, split_name,
       ma_7, ma_30, rsi, bb_width, daily_return, volume_ratio, volatility_30,
       lead(trade_date) OVER same_period AS target_date, lead(close_price) OVER same_period AS next_close
FROM periods
WINDOW same_period AS (PARTITION BY ticker, split_name ORDER BY trade_date)
QUALIFY target_date IS NOT NULL"""

LAG_FEATURES = f"""
WITH {CLOSES_CTE}, periods AS (SELECT *, {_SPLIT_COLUMNS} FROM closes)
SELECT ticker, trade_date, split_name,
       {", ".join(f"lag(close_price, {offset}) OVER same_period AS lag_{offset}" for offset in range(5, 0, -1))},
       close_price
FROM periods
WINDOW same_period AS (PARTITION BY ticker, split_name ORDER BY trade_date)
QUALIFY lag_5 IS NOT NULL"""
