"""DuckDB reference SQL for the indicator queries."""

from tickerframe.queries import inputs_sql
from tickerframe.queries.inputs_sql import (
    CLOSE_CHANGE,
    FEATURES_CTE,
    MERGED_CTE,
    PANEL_CTE,
    trailing,
)

DAILY_RETURN = f"""
WITH {PANEL_CTE} SELECT ticker, trade_date, close_price, {inputs_sql.DAILY_RETURN} AS daily_return FROM panel"""

MOVING_AVERAGES = f"""
WITH {PANEL_CTE}
SELECT ticker, trade_date, close_price,
       {trailing("avg", "close_price", 7)} AS ma_7, {trailing("avg", "close_price", 30)} AS ma_30
FROM panel"""

ROLLING_VOLATILITY = f"""
SELECT ticker, trade_date, {trailing("stddev_samp", "daily_return", 30)} AS volatility_30
FROM ({DAILY_RETURN})"""

RSI = f"""
WITH {PANEL_CTE},
changes AS (SELECT *, {CLOSE_CHANGE} AS change FROM panel),
means AS (
    SELECT ticker, trade_date,
           {trailing("avg", "greatest(change, 0)", 14)} AS avg_gain,
           {trailing("avg", "greatest(-change, 0)", 14)} AS avg_loss
    FROM changes)
SELECT *, 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi FROM means"""

BOLLINGER_WIDTH = f"""
WITH {PANEL_CTE},
moments AS (
    SELECT ticker, trade_date,
           {trailing("avg", "close_price", 20)} AS middle,
           {trailing("stddev_samp", "close_price", 20)} AS deviation
    FROM panel)
SELECT ticker, trade_date, middle + 2 * deviation AS bb_upper, middle - 2 * deviation AS bb_lower,
       4 * deviation AS bb_width
FROM moments"""

VOLUME_RATIO = f"""
WITH {PANEL_CTE},
means AS (SELECT ticker, trade_date, volume, {trailing("avg", "volume", 10)} AS volume_ma FROM panel)
SELECT *, volume / nullif(volume_ma, 0) AS volume_ratio FROM means"""

TECHNICAL_FEATURES = f"WITH {PANEL_CTE}, {FEATURES_CTE} SELECT * FROM features"

REFRESH_FEATURES = f"""
WITH {MERGED_CTE}, panel AS (SELECT * EXCLUDE (change_kind) FROM merged), {FEATURES_CTE} SELECT * FROM features"""

SELECT_STORED_TICKER = (
    f"SELECT * FROM ({TECHNICAL_FEATURES}) WHERE ticker = 'zqxfund.us'"
)
