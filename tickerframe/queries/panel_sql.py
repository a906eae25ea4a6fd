"""DuckDB SQL equivalents of the panel queries."""

from tickerframe.queries.inputs_sql import (
    LATEST_BARS_CTE,
    CUTOFF_DATE,
    FILLED_CTE,
    FINITE_NUMERIC_COLUMNS,
    MERGED_CTE,
    NUMBERED_CTE,
    PANEL_CTE,
    TICKER_WINDOW,
    interpolated,
    last_non_null,
    next_non_null,
)
from tickerframe.schemas import BAR_NUMERIC_COLUMNS, BAR_VALUE_COLUMNS

MISSING_COUNTS = f"""
SELECT ticker, count(*) AS n_rows,
       {", ".join(f"count(*) FILTER ({name} IS NULL OR isnan({name})) AS missing_{name}" for name in BAR_NUMERIC_COLUMNS)},
       count(*) FILTER (venue IS NULL) AS missing_venue
FROM daily_bars
GROUP BY ticker"""

DISTINCT_TICKERS = (
    f"SELECT DISTINCT ticker FROM daily_bars WHERE trade_date >= {CUTOFF_DATE}"
)

REPEATED_BAR_KEYS = """
SELECT ticker, trade_date, count(*) AS n_rows, count(DISTINCT bar_id) AS n_versions,
       max(bar_id) AS latest_bar_id, count(DISTINCT close_price) FILTER (isfinite(close_price)) AS n_closes
FROM daily_bars
WHERE trade_date IS NOT NULL
GROUP BY ticker, trade_date
HAVING count(*) > 1"""

UNION_DELIVERIES = f"""
SELECT bar_id, update_id, ticker, trade_date, {FINITE_NUMERIC_COLUMNS}, venue, open_interest
FROM (SELECT * FROM daily_bars UNION ALL BY NAME SELECT * FROM bar_updates)"""

RECENT_YEARS = f"""
SELECT bar_id, ticker, trade_date, {FINITE_NUMERIC_COLUMNS}, venue FROM daily_bars WHERE trade_date >= {CUTOFF_DATE}"""

SELECT_TICKER = (
    f"WITH {LATEST_BARS_CTE} SELECT * FROM bars_in_force WHERE ticker = 'zqxfund.us'"
)

INTERPOLATE_LINEAR = f"""
WITH {PANEL_CTE}, {NUMBERED_CTE}
SELECT ticker, trade_date, {", ".join(f"{interpolated(name)} AS {name}" for name in BAR_NUMERIC_COLUMNS)}
FROM numbered"""

FORWARD_FILL = f"""
WITH {PANEL_CTE}
SELECT ticker, trade_date, {", ".join(f"{last_non_null(name)} AS {name}" for name in BAR_VALUE_COLUMNS)} FROM panel"""

BACKWARD_FILL = f"""
WITH {PANEL_CTE}
SELECT ticker, trade_date, {", ".join(f"{next_non_null(name)} AS {name}" for name in BAR_VALUE_COLUMNS)} FROM panel"""

FILL_GAPS = f"WITH {PANEL_CTE}, {FILLED_CTE} SELECT * FROM filled"

SORT_PANEL = f"WITH {PANEL_CTE} SELECT row_number() OVER (ORDER BY ticker, trade_date) AS row_no, * FROM panel"

HEAD_PER_TICKER = f"""
WITH {PANEL_CTE}
SELECT ticker, (row_number() OVER ({TICKER_WINDOW}))::INTEGER AS row_no, * EXCLUDE (ticker)
FROM panel
QUALIFY row_no <= 5"""

HEAD_ROWS = f"SELECT * REPLACE (row_no::INTEGER AS row_no) FROM ({SORT_PANEL}) WHERE row_no <= 15"

UPSERT_BAR_UPDATES = f"WITH {MERGED_CTE} SELECT * FROM merged"
