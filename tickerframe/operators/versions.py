"""Deduplicate repeated, corrected and reissued rows, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import drop_nulls_in, nullify_non_finite
from tickerframe.parallelism import measure_ticker_load
from tickerframe.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    FORECAST_COLUMNS,
    FORECAST_KEY,
)


def get_latest_versions(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version per key, preserving its nulls. Rows with a null in the key are dropped.

    Rows with the same key and version must be exact duplicates. This step handles skew: as an aggregation,
    it reduces a hot key within each input partition before the shuffle, and distributes the dates of
    a heavily traded ticker across all tasks. One ``max_by`` per column lets Spark prune columns that
    are not read downstream.
    """
    latest_values = [
        F.max_by(name, version_column).alias(name)
        for name in df.columns
        if name not in (*key_columns, version_column)
    ]
    return (
        drop_nulls_in(df, key_columns)
        .groupBy(*key_columns)
        .agg(F.max(version_column).alias(version_column), *latest_values)
    )


def deduplicate_series(df: DataFrame, version_column: str) -> DataFrame:
    """Keep the row with the highest version per ticker and date. Intended for data with few versions per date.

    Deduplication shares the sort by ticker and date that downstream windows already need.
    """
    next_date = F.lead("trade_date").over(
        Window.partitionBy("ticker").orderBy("trade_date", version_column)
    )
    flagged = drop_nulls_in(df, ["trade_date"]).withColumn(
        "_is_superseded", next_date.eqNullSafe(F.col("trade_date"))
    )
    return flagged.filter(~F.col("_is_superseded")).drop(
        "_is_superseded", version_column
    )


def bars_in_force(bars: DataFrame, version_column: str = "bar_id") -> DataFrame:
    """Return the latest bar per ticker and date, replacing NaN and infinities with null."""
    return nullify_non_finite(get_latest_versions(bars, BAR_KEY, version_column))


def build_price_panel(bars: DataFrame, version_column: str = "bar_id") -> DataFrame:
    """Deduplicate bars to their latest version and select the ticker, date, prices, volume and venue."""
    return bars_in_force(
        bars.select(version_column, *BAR_COLUMNS), version_column
    ).drop(version_column)


def build_price_series(bars: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Like :func:`build_price_panel`, but partitioned by ticker (into ``n_partitions`` if given) and sorted by date.

    Aggregating a string column requires a sort on both sides of the shuffle. To avoid that, bars are first
    deduplicated per venue with a hash aggregate, and the few remaining versions are resolved in the sort by date.
    """
    latest_per_venue = _latest_per_venue(drop_nulls_in(bars, BAR_KEY))
    return _to_price_series(
        latest_per_venue.repartition(n_partitions, "ticker")
        if n_partitions
        else latest_per_venue
    )


def build_auto_partitioned_series(
    bars: DataFrame, min_partitions: int = 1
) -> tuple[DataFrame, int]:
    """Like :func:`build_price_series`, but derive the partition count from the input size and return it too.

    The bars are counted eagerly. Only skewed tickers are pre-aggregated, so all other rows are shuffled just once.
    """
    df, skewed_bars, n_partitions = measure_ticker_load(
        drop_nulls_in(bars, BAR_KEY).select("bar_id", *BAR_COLUMNS)
    )
    if skewed_bars is not None:
        df = df.unionByName(_latest_per_venue(skewed_bars))
    n_partitions = max(n_partitions, min_partitions)
    return _to_price_series(df.repartition(n_partitions, "ticker")), n_partitions


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return the latest close per ticker and date, dropping dates whose latest bar has no finite close."""
    closes = bars_in_force(bars.select("bar_id", *BAR_KEY, "close_price"))
    return drop_nulls_in(closes, ["close_price"]).drop("bar_id")


def filter_valid_predictions(forecasts: DataFrame) -> DataFrame:
    """Filter to forecasts that can be scored, where both ``actual`` and ``predicted`` are finite."""
    return drop_nulls_in(nullify_non_finite(forecasts), ["actual", "predicted"])


def get_latest_predictions(forecast_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest forecast per ticker, model and date. If the latest is invalid, the key is dropped entirely."""
    forecasts = forecast_log.select("forecast_id", *FORECAST_COLUMNS, *extra_columns)
    latest = get_latest_versions(forecasts, FORECAST_KEY, "forecast_id")
    return filter_valid_predictions(latest.drop("forecast_id"))


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return the latest prices and volume per ticker and date in a batch of updates."""
    return bars_in_force(
        updates.select("update_id", *BAR_KEY, *BAR_NUMERIC_COLUMNS), "update_id"
    ).drop("update_id")


def get_changed_bars(panel: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into the panel, with ``change_kind`` set to 'inserted' or 'updated'.

    An update overwrites all numeric columns, even with nulls. Updates have no venue, so the existing one is preserved.
    """
    existing = panel.select(*BAR_KEY, "venue", F.lit("updated").alias("change_kind"))
    merged = latest_updates.join(existing, list(BAR_KEY), "left")
    return merged.select(
        *BAR_COLUMNS, F.coalesce("change_kind", F.lit("inserted")).alias("change_kind")
    )


def upsert_bars(
    panel: DataFrame, latest_updates: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Upsert updates into the panel using the rules of :func:`get_changed_bars`, reading each input once.

    ``is_new`` flags inserted rows. The result is partitioned by ticker, into ``n_partitions`` if given.
    """
    combined = panel.withColumn("is_delivered", F.lit(False)).unionByName(
        latest_updates.withColumn("is_delivered", F.lit(True)), allowMissingColumns=True
    )
    numeric_aggs = [
        F.max_by(name, "is_delivered").alias(name) for name in BAR_NUMERIC_COLUMNS
    ]
    other_aggs = [
        F.max("venue").alias("venue"),
        F.every("is_delivered").alias("is_new"),
    ]
    repartitioned = (
        combined.repartition(n_partitions, "ticker")
        if n_partitions
        else combined.repartition("ticker")
    )
    return repartitioned.groupBy(*BAR_KEY).agg(*numeric_aggs, *other_aggs)


def _latest_per_venue(bars: DataFrame) -> DataFrame:
    numeric_aggs = [
        F.max_by(name, "bar_id").alias(name) for name in BAR_NUMERIC_COLUMNS
    ]
    return bars.groupBy(*BAR_KEY, "venue").agg(
        F.max("bar_id").alias("bar_id"), *numeric_aggs
    )


def _to_price_series(bars: DataFrame) -> DataFrame:
    return nullify_non_finite(deduplicate_series(bars, "bar_id").select(*BAR_COLUMNS))
