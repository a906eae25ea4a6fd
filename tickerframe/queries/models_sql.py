"""DuckDB SQL equivalents of the model queries that do not require a solver."""

from tickerframe.queries.inputs_sql import CLOSES_CTE, TRADE_MONTH

MONTHS_TO_REFIT = f"""
WITH {CLOSES_CTE},
touched AS (SELECT DISTINCT ticker, {TRADE_MONTH} AS trade_month FROM bar_updates WHERE trade_date IS NOT NULL),
stored AS (SELECT ticker, {TRADE_MONTH} AS trade_month, count(*) AS n_closes FROM closes GROUP BY ALL),
untouched AS (SELECT * FROM stored ANTI JOIN touched USING (ticker, trade_month)),
months AS (SELECT ticker, trade_month FROM stored UNION SELECT * FROM touched),
near AS (
    SELECT m.ticker, m.trade_month, t.trade_month AS touched_month
    FROM months m
    JOIN touched t ON t.ticker = m.ticker
    LEFT JOIN untouched u ON u.ticker = m.ticker
        AND u.trade_month > least(m.trade_month, t.trade_month)
        AND u.trade_month < greatest(m.trade_month, t.trade_month)
    GROUP BY ALL
    HAVING coalesce(sum(u.n_closes), 0) < 5)
SELECT ticker, trade_month,
    bool_or(touched_month = trade_month) AS is_touched, bool_or(touched_month <= trade_month) AS is_spoiled
FROM near
GROUP BY ALL"""
