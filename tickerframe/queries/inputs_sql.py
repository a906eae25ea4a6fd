"""Shared CTEs and expressions used to build the DuckDB reference SQL."""

from tickerframe.schemas import BAR_NUMERIC_COLUMNS

CUTOFF_DATE = "DATE '2015-06-16'"
NUMERIC_COLUMNS = ", ".join(BAR_NUMERIC_COLUMNS)
FINITE_NUMERIC_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in BAR_NUMERIC_COLUMNS
)

TICKER_WINDOW = "PARTITION BY ticker ORDER BY trade_date"
PRECEDING_WINDOW = f"({TICKER_WINDOW} ROWS UNBOUNDED PRECEDING)"
FOLLOWING_WINDOW = f"({TICKER_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
DAILY_RETURN = f"close_price / nullif(lag(close_price) OVER ({TICKER_WINDOW}), 0) - 1"
CLOSE_CHANGE = f"coalesce(close_price - lag(close_price) OVER ({TICKER_WINDOW}), 0)"
TRADE_MONTH = "strftime(trade_date, '%Y-%m')"


def trailing(agg_func: str, expr: str, window_size: int) -> str:
    """Return SQL for a rolling aggregate that is null unless the window has ``window_size`` non-null values."""
    frame = f"({TICKER_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) OVER {frame} = {window_size} THEN {agg_func}({expr}) OVER {frame} END"


def interpolated(name: str) -> str:
    """Return SQL to interpolate interior nulls and forward-fill trailing ones. Requires the row number ``place``."""
    non_null_position = f"CASE WHEN {name} IS NOT NULL THEN place END"
    start = f"max({non_null_position}) OVER {PRECEDING_WINDOW}"
    end = f"min({non_null_position}) OVER {FOLLOWING_WINDOW}"
    interpolation = f"{last_non_null(name)} + ({next_non_null(name)} - {last_non_null(name)}) * (place - {start}) / ({end} - {start})"
    return f"coalesce({name}, {interpolation}, {last_non_null(name)})"


def last_non_null(name: str) -> str:
    """Return SQL for the last non-null value at or before the current row."""
    return f"last_value({name} IGNORE NULLS) OVER {PRECEDING_WINDOW}"


def next_non_null(name: str) -> str:
    """Return SQL for the first non-null value at or after the current row."""
    return f"first_value({name} IGNORE NULLS) OVER {FOLLOWING_WINDOW}"


LATEST_BARS_CTE = f"""
bars_in_force AS (
    SELECT ticker, trade_date, bar_id, {FINITE_NUMERIC_COLUMNS}, venue
    FROM daily_bars
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id DESC) = 1)"""

PANEL_CTE = (
    f"{LATEST_BARS_CTE}, panel AS (SELECT * EXCLUDE (bar_id) FROM bars_in_force)"
)

CLOSES_CTE = f"""{LATEST_BARS_CTE},
closes AS (SELECT ticker, trade_date, close_price FROM bars_in_force WHERE close_price IS NOT NULL)"""

MERGED_CTE = f"""{LATEST_BARS_CTE},
delivered AS (
    SELECT ticker, trade_date, {FINITE_NUMERIC_COLUMNS}
    FROM bar_updates
    WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY update_id DESC) = 1),
merged AS (
    SELECT delivered.*, venue, CASE WHEN bar_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
    FROM delivered LEFT JOIN bars_in_force USING (ticker, trade_date)
    UNION ALL
    SELECT ticker, trade_date, {NUMERIC_COLUMNS}, venue, 'kept'
    FROM bars_in_force ANTI JOIN delivered USING (ticker, trade_date))"""

# The following fragments depend on the ``panel`` CTE.

NUMBERED_CTE = (
    f"numbered AS (SELECT *, row_number() OVER ({TICKER_WINDOW}) AS place FROM panel)"
)

FILLED_CTE = f"""{NUMBERED_CTE},
filled AS (
    SELECT ticker, trade_date,
           {", ".join(f"coalesce({interpolated(name)}, {next_non_null(name)}) AS {name}" for name in BAR_NUMERIC_COLUMNS)},
           coalesce({last_non_null("venue")}, {next_non_null("venue")}) AS venue
    FROM numbered)"""

INDICATOR_COLUMNS = f"""
    daily_return,
    {trailing("avg", "close_price", 7)} AS ma_7,
    {trailing("avg", "close_price", 30)} AS ma_30,
    {trailing("stddev_samp", "daily_return", 30)} AS volatility_30,
    100 * {trailing("sum", "greatest(change, 0)", 14)} / nullif({trailing("sum", "abs(change)", 14)}, 0) AS rsi,
    4 * {trailing("stddev_samp", "close_price", 20)} AS bb_width,
    {trailing("avg", "volume", 10)} AS volume_ma,
    volume / nullif({trailing("avg", "volume", 10)}, 0) AS volume_ratio"""

FEATURES_CTE = f"""{FILLED_CTE},
recent AS (
    SELECT *, {DAILY_RETURN} AS daily_return, {CLOSE_CHANGE} AS change FROM filled WHERE trade_date >= {CUTOFF_DATE}),
features AS (SELECT ticker, trade_date, {NUMERIC_COLUMNS}, venue, {INDICATOR_COLUMNS} FROM recent)"""

# The following fragments depend on the ``model_forecasts`` table.

PREDICTIONS_CTE = """
forecasts_in_force AS (
    SELECT ticker, model_name, target_date, actual, predicted
    FROM model_forecasts
    WHERE target_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, model_name, target_date ORDER BY forecast_id DESC) = 1),
predictions AS (SELECT * FROM forecasts_in_force WHERE isfinite(actual) AND isfinite(predicted))"""

MODEL_WINDOW = "PARTITION BY ticker, model_name ORDER BY target_date"
MODEL_PRECEDENCE = "list_position(['Linear Regression', 'Random Forest', 'ARIMA'], model_name) NULLS LAST, model_name"
MAE = "avg(abs(actual - predicted))"
RMSE = "sqrt(avg(pow(actual - predicted, 2)))"

SCORES = f"""{PREDICTIONS_CTE},
steps AS (SELECT *, lag(actual) OVER ({MODEL_WINDOW}) AS before FROM predictions),
scores AS (
    SELECT ticker, model_name, count(*) AS n_predictions, max(target_date) AS last_date,
           {MAE} AS mae, {RMSE} AS rmse,
           CASE WHEN bool_and(actual <> 0) THEN 100 * avg(abs((actual - predicted) / nullif(actual, 0))) END AS mape,
           count(before) AS n_steps,
           count(*) FILTER (sign(actual - before) = sign(predicted - before)) AS n_hits,
           coalesce(100 * n_hits::DOUBLE / nullif(n_steps, 0), 0) AS direction_accuracy
    FROM steps
    GROUP BY ticker, model_name)"""


def lowest_mae_sql(scores_table: str) -> str:
    """Return SQL that selects the row of ``scores_table`` with the lowest ``mae`` for each ticker."""
    return f"""
    SELECT *
    FROM (SELECT * FROM {scores_table} QUALIFY mae <= min(mae) OVER (PARTITION BY ticker) * (1 + 1e-9))
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {MODEL_PRECEDENCE}) = 1"""
