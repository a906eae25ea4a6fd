"""Incrementally update stored prices, features and linear models from batches of new and corrected bars.

Each step is a single atomic write, so an interruption leaves either the old table or the new one, and rerunning a
step does not change any price. The tables are bucketed and sorted, so a batch for a few tickers reads only their rows.
"""

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.functions.windows import ticker_window
from tickerframe.models.forest import predict_forests
from tickerframe.operators.cleaning import (
    distinct_tickers,
    drop_incomplete_rows,
    filter_by_tickers,
    build_ticker_filter,
)
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.ordering import add_global_row_numbers, sort_panel
from tickerframe.operators.versions import (
    get_changed_bars,
    deduplicate_updates,
    upsert_bars,
)
from tickerframe.plans.refit import LinearModelStore
from tickerframe.schemas import BAR_COLUMNS, BAR_KEY
from tickerframe.sources.stored_table import StoredTable, store
from tickerframe.sources.ticker_table import ModelTable, TickerTable


@dataclass(frozen=True)
class MaintainedTables:
    """The stored tables after applying a batch of updates."""

    panel: DataFrame
    features: DataFrame
    linear_models: DataFrame


def apply_updates(
    history: DataFrame,
    updates: DataFrame,
    as_of: datetime.date,
    output: str,
    years: int | None = 10,
) -> MaintainedTables:
    """Merge updates into the stored panel, and refresh the stored features and linear models.

    The first run builds all tables from the ``history`` panel. Later runs should pass the same ``as_of``,
    because tickers without updates keep the date range they were built with.
    """
    prices = panel_table(history.sparkSession, output)
    features = feature_table(history.sparkSession, output)
    if not prices.exists():
        initialize_panel(prices, history)
    merged = merge_updates(prices, updates)
    panel = merged.select(*BAR_COLUMNS)
    model_store = LinearModelStore(history.sparkSession, output)
    models = (
        model_store.refresh(panel, updates)
        if model_store.models.exists()
        else model_store.build(panel)
    )
    if features.exists():
        return MaintainedTables(
            merged, refresh_features(features, panel, updates, as_of, years), models
        )
    return MaintainedTables(
        merged, features.write(build_technical_features(panel, as_of, years)), models
    )


def panel_table(
    spark: SparkSession, output: str, buckets: int | None = None
) -> TickerTable:
    """Return the price panel table, where upserts replace rows by ticker and date."""
    return TickerTable(spark, f"{output}/panel", BAR_KEY, buckets)


def feature_table(
    spark: SparkSession, output: str, buckets: int | None = None
) -> TickerTable:
    """Return the feature table, where upserts replace all rows of a ticker."""
    return TickerTable(spark, f"{output}/features", ["ticker"], buckets)


def initialize_panel(table: StoredTable, panel: DataFrame) -> None:
    """Write the initial panel with null ``change_kind`` and ``merge_id``, which track each row's last merge."""
    null_string = F.lit(None).cast("string")
    table.write(
        panel.select(
            *BAR_COLUMNS,
            null_string.alias("change_kind"),
            null_string.alias("merge_id"),
        )
    )


def merge_updates(table: StoredTable, updates: DataFrame) -> DataFrame:
    """Upsert a batch of updates into the stored panel, writing only the affected rows.

    Returns the full table, with ``change_kind`` showing this merge's effect on each row: 'inserted',
    'updated' or 'kept'.
    """
    merge_id = uuid.uuid4().hex
    ticker_filter = build_ticker_filter(updates)
    existing = (
        table.read() if ticker_filter is None else table.read().filter(ticker_filter)
    )
    changed_bars = get_changed_bars(existing, deduplicate_updates(updates))
    table.upsert(changed_bars.withColumn("merge_id", F.lit(merge_id)))
    change_kind = F.when(F.col("merge_id") == merge_id, F.col("change_kind")).otherwise(
        "kept"
    )
    return table.read().select(*BAR_COLUMNS, change_kind.alias("change_kind"))


def refresh_features(
    table: StoredTable,
    panel: DataFrame,
    updates: DataFrame,
    as_of: datetime.date,
    years: int | None = 10,
) -> DataFrame:
    """Recompute the stored features for the tickers in ``updates`` and return the full table.

    A bar can change earlier filled values as well as later indicators, so each affected ticker is fully
    recomputed. ``panel`` holds the unfilled prices, with or without the updates merged in.
    """
    latest_updates = deduplicate_updates(updates)
    affected_bars = filter_by_tickers(panel, latest_updates)
    # Match the table's bucketing when merging to avoid shuffling the features, which are much wider than the prices.
    n_partitions = table.bucket_count() if isinstance(table, TickerTable) else None
    table.upsert(
        build_technical_features(
            upsert_bars(affected_bars, latest_updates, n_partitions).drop("is_new"),
            as_of,
            years,
        )
    )
    return table.read()


def predict_new_days(
    forests_path: str,
    panel: DataFrame,
    updates: DataFrame,
    as_of: datetime.date,
    years: int | None = 10,
) -> DataFrame:
    """Predict the dates that ``updates`` adds to ``panel`` using the stored random forests, without retraining.

    A new date with complete features is predicted from the refreshed features of its ticker's previous complete
    row, regardless of age. Corrected dates and tickers without a forest are excluded. Forests written as a
    :class:`ModelTable` are not shuffled; only the new rows are shuffled to match their partitioning.
    """
    latest_updates = deduplicate_updates(updates)
    affected_tickers = distinct_tickers(latest_updates)
    merged = upsert_bars(
        panel.join(affected_tickers, "ticker", "left_semi"), latest_updates
    )
    lead_columns = {
        "target_date": "trade_date",
        "next_close": "close_price",
        "is_new": "is_new",
    }
    samples = (
        drop_incomplete_rows(build_technical_features(merged, as_of, years))
        .withColumns(
            {
                name: F.lead(column).over(ticker_window())
                for name, column in lead_columns.items()
            }
        )
        .filter("is_new")
        .withColumnRenamed("trade_date", "origin_date")
    )
    forests = ModelTable(panel.sparkSession, forests_path).read()
    return predict_forests(
        forests.join(affected_tickers, "ticker", "left_semi"), samples
    )


def store_sorted_panel(panel: DataFrame, output: str) -> DataFrame:
    """Write the panel to ``sorted_panel``, sorted by ticker and date, and return it with a global ``row_no``."""
    return add_global_row_numbers(store(sort_panel(panel), f"{output}/sorted_panel"))
