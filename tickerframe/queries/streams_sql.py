"""DuckDB batch SQL for the expected final results of the streaming queries."""

from tickerframe.queries.files_sql import PRICES_CTE
from tickerframe.queries.inputs_sql import (
    LATEST_BARS_CTE,
    CLOSE_CHANGE,
    DAILY_RETURN,
    INDICATOR_COLUMNS,
    PANEL_CTE,
    SCORES,
)
from tickerframe.queries.rankings_sql import RETURN_STATISTICS
from tickerframe.queries.strategy_sql import WITH_ACCOUNTS

_WITH_RETURNS = f"""
WITH {PANEL_CTE}, returns AS (SELECT *, {DAILY_RETURN} AS daily_return, {CLOSE_CHANGE} AS change FROM panel)"""

STREAM_PRICE_FILES = f"""
WITH {PRICES_CTE}
SELECT ticker, status, count(record_no) AS n_records, count(close_price) AS n_closes,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM files LEFT JOIN prices USING (ticker)
WHERE status <> 'ignored'
GROUP BY ticker, status"""

STREAM_BAR_UPSERTS = f"WITH {LATEST_BARS_CTE} SELECT * FROM bars_in_force"

STREAM_LATEST_INDICATORS = f"""{_WITH_RETURNS}
SELECT ticker, trade_date, close_price, {INDICATOR_COLUMNS}
FROM returns
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker)"""

STREAM_MONTHLY_VOLATILITY = f"{_WITH_RETURNS}, {RETURN_STATISTICS} SELECT * FROM months"

STREAM_FORECAST_SCORES = f"""
WITH {SCORES} SELECT ticker, model_name, n_predictions, last_date, mae, rmse, mape FROM scores"""

STREAM_ACCOUNT_VALUES = f"""{WITH_ACCOUNTS}
SELECT ticker, model_name, target_date AS last_date, shares, cash, portfolio_value, n_trades FROM results"""
