"""Input table schemas and the column groups shared by the operators."""

BAR_KEY = ("ticker", "trade_date")
BAR_NUMERIC_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_VALUE_COLUMNS = (*BAR_NUMERIC_COLUMNS, "venue")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS)

INDICATORS = (
    "daily_return",
    "ma_7",
    "ma_30",
    "volatility_30",
    "rsi",
    "bb_width",
    "volume_ma",
    "volume_ratio",
)

MODEL_KEY = ("ticker", "model_name")
FORECAST_KEY = (*MODEL_KEY, "target_date")
FORECAST_COLUMNS = (*FORECAST_KEY, "actual", "predicted")

LINEAR = "Linear Regression"
FOREST = "Random Forest"
ARIMA = "ARIMA"
# Models are listed in tie-breaking order.
MODEL_NAMES = (LINEAR, FOREST, ARIMA)

TABLE_SCHEMAS = {
    "price_files": "file_path string, modified_at timestamp, file_text string",
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume double, venue string, received_at timestamp"
    ),
    "bar_updates": (
        "update_id bigint, ticker string, trade_date date, volume double, close_price double, "
        "open_price double, high_price double, low_price double, open_interest bigint, received_at timestamp"
    ),
    "model_forecasts": (
        "forecast_id bigint, ticker string, model_name string, origin_date date, target_date date, "
        "actual double, predicted double, logged_at timestamp"
    ),
    "forecast_paths": "path_id bigint, ticker string, origin_date date, predicted_closes array<double>",
}
