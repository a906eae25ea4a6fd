"""DuckDB SQL equivalents of the scoring queries."""

from tickerframe.queries.inputs_sql import (
    CLOSES_CTE,
    MAE,
    MODEL_PRECEDENCE,
    PREDICTIONS_CTE,
    RMSE,
    SCORES,
    lowest_mae_sql,
)

_WITH_WINNERS = f"WITH {SCORES}, winners AS ({lowest_mae_sql('scores')})"

FORECAST_ERRORS = f"WITH {SCORES} SELECT ticker, model_name, n_predictions, mae, rmse, mape FROM scores"

DIRECTION_ACCURACY = f"WITH {SCORES} SELECT ticker, model_name, n_steps, n_hits, direction_accuracy FROM scores"

MODEL_COMPARISON = f"""
WITH {SCORES},
expected AS (
    SELECT ticker, unnest(['Linear Regression', 'Random Forest', 'ARIMA']) AS model_name
    FROM (SELECT DISTINCT ticker FROM model_forecasts))
SELECT ticker, model_name, n_predictions, mae, rmse, mape, direction_accuracy
FROM scores SEMI JOIN expected USING (ticker, model_name)
UNION ALL
SELECT ticker, model_name, 0, 'inf'::DOUBLE, 'inf'::DOUBLE, 'inf'::DOUBLE, 0
FROM expected ANTI JOIN scores USING (ticker, model_name)"""

BEST_MODELS = f"""{_WITH_WINNERS},
by_direction AS (
    SELECT *
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY direction_accuracy DESC, {MODEL_PRECEDENCE}) = 1)
SELECT ticker, winners.model_name AS mae_model, winners.mae,
       by_direction.model_name AS direction_model, by_direction.direction_accuracy
FROM winners JOIN by_direction USING (ticker)"""

BEST_MODEL_PREDICTIONS = f"""{_WITH_WINNERS}
SELECT ticker, target_date, model_name, actual, predicted
FROM predictions SEMI JOIN winners USING (ticker, model_name)"""

COMMON_DAY_COMPARISON = f"""
WITH {PREDICTIONS_CTE},
common_days AS (
    SELECT *
    FROM predictions
    QUALIFY count(*) OVER (PARTITION BY ticker, target_date)
            = count(DISTINCT model_name) OVER (PARTITION BY ticker)),
scores AS (
    SELECT ticker, model_name, count(*) AS n_days, {MAE} AS mae, {RMSE} AS rmse FROM common_days GROUP BY ALL)
SELECT *, (SELECT 1 + count(*) FROM scores AS rival
           WHERE rival.ticker = own.ticker AND rival.mae < own.mae * (1 - 1e-9))::INTEGER AS mae_rank
FROM scores AS own"""

MODEL_LEADERBOARD = f"""{_WITH_WINNERS}
SELECT model_name, count(*) AS n_tickers, sum(scores.n_predictions)::BIGINT AS n_predictions,
       count(winners.mae) AS n_wins, median(scores.mape) AS median_mape
FROM scores LEFT JOIN winners USING (ticker, model_name)
GROUP BY model_name"""

ALIGN_FORECAST_PATHS = f"""
WITH {CLOSES_CTE},
later_days AS (
    SELECT path_id, (row_number() OVER (PARTITION BY path_id ORDER BY trade_date))::INTEGER AS step_no,
           closes.ticker, trade_date AS target_date, close_price AS actual
    FROM forecast_paths JOIN closes ON closes.ticker = forecast_paths.ticker AND trade_date > origin_date),
elements AS (
    SELECT path_id, generate_subscripts(predicted_closes, 1) AS step_no, unnest(predicted_closes) AS element
    FROM forecast_paths)
SELECT later_days.*, CASE WHEN isfinite(element) THEN element END AS predicted
FROM later_days JOIN elements USING (path_id, step_no)"""

ERROR_BY_HORIZON = f"""
SELECT step_no, count(*) AS n_pairs, {MAE} AS mae, {RMSE} AS rmse,
       100 * avg(abs((actual - predicted) / nullif(actual, 0))) AS mape
FROM ({ALIGN_FORECAST_PATHS})
WHERE predicted IS NOT NULL
GROUP BY step_no"""

FORECAST_SKILL = f"""
WITH {CLOSES_CTE},
latest AS (
    SELECT * FROM model_forecasts
    QUALIFY row_number() OVER (PARTITION BY ticker, model_name, target_date ORDER BY forecast_id DESC) = 1),
usable AS (SELECT * FROM latest WHERE isfinite(actual) AND isfinite(predicted) AND origin_date < target_date)
SELECT usable.ticker, model_name, count(*) AS n_predictions,
       count(*) FILTER (abs(actual - close_price) - abs(actual - predicted) > 1e-9) AS n_better,
       {MAE} AS mae, avg(abs(actual - close_price)) AS baseline_mae, 1 - mae / nullif(baseline_mae, 0) AS skill
FROM usable ASOF JOIN closes ON usable.ticker = closes.ticker AND origin_date >= trade_date
GROUP BY usable.ticker, model_name"""
