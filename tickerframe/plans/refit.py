"""Incrementally refit each ticker's full-history linear model without rescanning that history.

A QR factor is stored per ticker and month. An update batch invalidates only the factors of the months it updates and
of months whose first samples have lags in those. These are recomputed, and the stored factors are merged into a model.
Factors are never downdated, so a corrected outlier leaves no residual rounding error.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.errors import InputError, require_at_least
from tickerframe.models.linear import (
    fit_from_factors,
    get_lookback,
    compute_monthly_factors,
)
from tickerframe.operators.cleaning import drop_nulls_in, filter_by_tickers
from tickerframe.operators.versions import deduplicate_updates
from tickerframe.schemas import BAR_KEY
from tickerframe.session import materialize
from tickerframe.sources.stored_table import StoredTable

_MONTH_KEY = ["ticker", "month"]


class LinearModelStore:
    """Maintains the ``linear_factors`` and ``linear_models`` tables in ``output``.

    A ``panel`` has one row per ticker and day. Rows with a null ``close_price`` are ignored.
    """

    def __init__(self, spark: SparkSession, output: str, lookback: int = 5):
        self.lookback = lookback
        self.factors = StoredTable(spark, f"{output}/linear_factors", _MONTH_KEY)
        self.models = StoredTable(spark, f"{output}/linear_models", ["ticker"])

    def build(self, panel: DataFrame) -> DataFrame:
        """Compute the QR factors for every month of the panel, then fit, store and return the models."""
        factors = self.factors.write(
            compute_monthly_factors(_non_null_closes(panel), self.lookback)
        )
        return self.models.write(fit_from_factors(factors, self.lookback))

    def refresh(self, panel: DataFrame, updates: DataFrame) -> DataFrame:
        """Refit the tickers in an update batch and return all stored models.

        ``panel`` must include all earlier batches and may include this one. An interrupted run is safe to retry.
        An update with a null close deletes the stored close, and a ticker left with no closes is marked 'too_short'.
        """
        if (stored_lookback := get_lookback(self.models.read())) != self.lookback:
            raise InputError(
                f"The models at {self.models.path} weigh {stored_lookback} closes, not {self.lookback}"
            )
        batch = materialize(
            deduplicate_updates(updates).select(*BAR_KEY, "close_price")
        )
        months = materialize(
            months_to_read(
                filter_by_tickers(self.factors.read(), batch), batch, self.lookback
            )
        )
        panel_subset = (
            filter_by_tickers(panel, batch)
            .withColumn("month", _month())
            .join(months, _MONTH_KEY, "left_semi")
        )
        unchanged = panel_subset.join(batch, list(BAR_KEY), "left_anti").select(
            batch.columns
        )
        new_factors = compute_monthly_factors(
            _non_null_closes(unchanged.unionByName(batch)), self.lookback
        )
        # A month with no remaining closes still needs a row to overwrite its stale factor.
        stale_months = months.filter("is_spoiled").select(_MONTH_KEY)
        self.factors.upsert(
            stale_months.join(new_factors, _MONTH_KEY, "left").fillna(
                0, ["n_closes", "n_samples"]
            )
        )
        self.models.upsert(
            fit_from_factors(
                filter_by_tickers(self.factors.read(), batch), self.lookback
            )
        )
        return self.models.read()


def count_closes_per_month(panel: DataFrame) -> DataFrame:
    """Count non-null closes per ticker and ``month`` as ``n_closes``, omitting months with none."""
    return (
        _non_null_closes(panel)
        .groupBy("ticker", _month().alias("month"))
        .agg(F.count("*").alias("n_closes"))
    )


def months_to_read(
    monthly_counts: DataFrame, updates: DataFrame, lookback: int = 5
) -> DataFrame:
    """Return the months needed to refit each ticker, given ``n_closes`` for all its months in ``monthly_counts``.

    ``is_touched`` flags months that contain an update. ``is_spoiled`` flags months with a stale factor: updated months
    and those separated from an earlier updated month by fewer than ``lookback`` closes. The other rows are the months
    just before an updated one, which supply its initial lags. Closes in updated months may be deleted, so they never
    count toward the lookback.
    """
    require_at_least(1, lookback=lookback)
    updated_months = updates.select(
        "ticker", _month().alias("month"), F.lit(True).alias("is_touched")
    ).distinct()
    asc_window, desc_window = (
        Window.partitionBy("ticker").orderBy(order("month"))
        for order in (F.asc, F.desc)
    )
    guaranteed_closes = F.when(F.col("is_touched"), 0).otherwise(F.col("n_closes"))
    total_at_update = F.when(F.col("is_touched"), F.col("so_far"))
    closes_since_update = (
        F.col("so_far") - guaranteed_closes - F.max(total_at_update).over(asc_window)
    )
    closes_until_update = F.min(total_at_update).over(desc_window) - F.col("so_far")
    return (
        monthly_counts.select(*_MONTH_KEY, "n_closes")
        .join(updated_months, _MONTH_KEY, "full")
        .withColumn("so_far", F.sum(guaranteed_closes).over(asc_window))
        .withColumns(
            {
                "is_spoiled": closes_since_update < lookback,
                "supplies_lags": closes_until_update < lookback,
            }
        )
        .filter(F.col("is_spoiled") | F.col("supplies_lags"))
        .select(*_MONTH_KEY, "is_touched", "is_spoiled")
        .fillna(False)
    )


def _month() -> Column:
    return F.trunc("trade_date", "month")


def _non_null_closes(panel: DataFrame) -> DataFrame:
    return drop_nulls_in(panel.select(*BAR_KEY, "close_price"), ["close_price"])
