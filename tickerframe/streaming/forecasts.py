"""Incremental jobs on a stream of logged forecasts, which may be reissued, withdrawn or late."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import year_month
from tickerframe.functions.windows import preceding_frame
from tickerframe.operators.cleaning import drop_nulls_in
from tickerframe.operators.scoring import absolute_error, mape
from tickerframe.operators.strategy import (
    DEFAULT_STRATEGY,
    Strategy,
    conversion_factor,
    holding_columns,
    filter_tradable_days,
)
from tickerframe.operators.versions import get_latest_versions, filter_valid_predictions
from tickerframe.schemas import FORECAST_COLUMNS, FORECAST_KEY, MODEL_KEY
from tickerframe.streaming.base import (
    IncrementalJob,
    cached,
    filter_newer_versions,
    ticker_bucket,
)

_KEY = list(MODEL_KEY)
_MONTH_KEY = [*MODEL_KEY, "month"]


class _PerModelSummary(IncrementalJob):
    """Maintain one row per ticker and model, with monthly partial aggregates in the ``months`` array.

    Each month is aggregated independently. A batch therefore reads only the stored forecasts for the months
    it touches, regardless of their age, and replaces their aggregates.
    """

    INPUT_COLUMNS = ("forecast_id", *FORECAST_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forecasts = self.table(
            "forecasts", *FORECAST_KEY, partition_by=year_month("target_date")
        )
        self.summaries = self.table(
            "summaries", *MODEL_KEY, partition_by=ticker_bucket()
        )

    @abstractmethod
    def summarize_months(self, predictions: DataFrame) -> DataFrame:
        """Aggregate by ticker, model and ``month``, with the latest contributing date as ``last_date``."""

    @abstractmethod
    def totals(self) -> list[Column]:
        """Return the final metric columns, computed from the date-ordered ``months`` array."""

    def apply(self, batch: DataFrame) -> None:
        month = year_month("target_date")
        affected_months = (
            drop_nulls_in(batch, FORECAST_KEY)
            .groupBy(_KEY)
            .agg(F.collect_set(month).alias("touched"))
        )
        stored_forecasts = (
            self.forecasts.read(near=batch)
            if self.forecasts.exists()
            else batch.limit(0)
        )
        with cached(
            stored_forecasts.join(affected_months, _KEY)
            .filter(F.array_contains("touched", month))
            .drop("touched")
        ) as existing_rows:
            predictions = filter_valid_predictions(
                get_latest_versions(
                    existing_rows.unionByName(batch), FORECAST_KEY, "forecast_id"
                )
            )
            monthly_stats = self.summarize_months(
                predictions.withColumn("month", month)
            )
            self.summaries.upsert(self._with_months(affected_months, monthly_stats))
            self.forecasts.upsert(
                filter_newer_versions(batch, existing_rows, FORECAST_KEY, "forecast_id")
            )

    def result(self) -> DataFrame:
        summaries = self.summaries.read().filter(F.size("months") > 0)
        return summaries.select(
            *_KEY, F.array_max("months.last_date").alias("last_date"), *self.totals()
        )

    def _with_months(
        self, affected_months: DataFrame, monthly_stats: DataFrame
    ) -> DataFrame:
        """Merge recomputed months into the affected models' summaries, dropping months with no valid forecasts left."""
        stats_array = F.collect_list(
            F.struct(*monthly_stats.drop(*_KEY).columns)
        ).alias("restated")
        rows = affected_months.join(
            monthly_stats.groupBy(_KEY).agg(stats_array), _KEY, "left"
        )
        month_arrays = [F.col("restated")]
        if self.summaries.exists():
            rows = rows.join(self.summaries.read(near=affected_months), _KEY, "left")
            month_arrays.append(
                F.filter(
                    "months",
                    lambda summary: ~F.array_contains("touched", summary.month),
                )
            )
        return rows.select(
            *_KEY,
            F.sort_array(F.flatten(F.array_compact(F.array(*month_arrays)))).alias(
                "months"
            ),
        )


class ForecastScores(_PerModelSummary):
    """Maintain error metrics per ticker and model over all current forecasts, computed from monthly sums."""

    def summarize_months(self, predictions: DataFrame) -> DataFrame:
        return predictions.groupBy(_MONTH_KEY).agg(
            F.max("target_date").alias("last_date"),
            F.count("*").alias("n_predictions"),
            F.sum(absolute_error()).alias("errors"),
            F.sum(absolute_error() ** 2).alias("squared_errors"),
            (mape() * F.count("*")).alias("percentage_errors"),
        )

    def totals(self) -> list[Column]:
        def sum_over_months(metric: str) -> Column:
            return F.aggregate(
                f"months.{metric}", F.lit(0.0), lambda acc, value: acc + value
            )

        count = sum_over_months("n_predictions")
        mae = sum_over_months("errors") / count
        return [
            count.cast("bigint").alias("n_predictions"),
            mae.alias("mae"),
            F.greatest(F.sqrt(sum_over_months("squared_errors") / count), mae).alias(
                "rmse"
            ),
            (sum_over_months("percentage_errors") / count).alias("mape"),
        ]

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select(*_KEY, "n_predictions", "last_date", "mae", "rmse", "mape")
        )


class AccountValues(_PerModelSummary):
    """Maintain the strategy's account state per ticker and model, as of the latest trading day.

    Trades after a month's first signal do not depend on the opening position. Each month is therefore summarized by
    that signal (a trade only if it changes the position) plus the count and compounded ``rate`` of subsequent trades.
    """

    def __init__(
        self, spark: SparkSession, folder: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        super().__init__(spark, folder)
        self.strategy = strategy

    def summarize_months(self, predictions: DataFrame) -> DataFrame:
        signal = self.strategy.wants_shares(F.col("predicted"), F.col("actual"))
        previous_signal = F.last(signal, ignorenulls=True).over(
            preceding_frame(Window.partitionBy(_MONTH_KEY).orderBy("target_date"))
        )
        signal_date = F.when(signal.isNotNull(), F.col("target_date"))
        return (
            filter_tradable_days(predictions)
            .withColumn("is_trade", F.coalesce(signal != previous_signal, F.lit(False)))
            .groupBy(_MONTH_KEY)
            .agg(
                F.max("target_date").alias("last_date"),
                F.max_by("actual", "target_date").alias("last_price"),
                F.min_by(signal, signal_date).alias("first_signal"),
                F.min_by("actual", signal_date).alias("first_price"),
                F.max_by(signal, signal_date).alias("last_signal"),
                F.product(
                    conversion_factor(signal, F.col("is_trade"), F.col("actual"))
                ).alias("rate"),
                F.count_if("is_trade").alias("n_trades"),
            )
        )

    def totals(self) -> list[Column]:
        def build_account_state(
            is_long: Column, amount: Column, n_trades: Column
        ) -> Column:
            return F.struct(
                is_long.alias("is_long"),
                amount.alias("amount"),
                n_trades.alias("n_trades"),
            )

        def apply_month(state: Column, month: Column) -> Column:
            is_trade = F.coalesce(month.first_signal != state.is_long, F.lit(False))
            return build_account_state(
                F.coalesce(month.last_signal, state.is_long),
                state.amount
                * conversion_factor(month.first_signal, is_trade, month.first_price)
                * month.rate,
                state.n_trades + is_trade.cast("bigint") + month.n_trades,
            )

        initial_state = build_account_state(
            F.lit(False), F.lit(float(self.strategy.capital)), F.lit(0).cast("bigint")
        )
        final_state = F.aggregate("months", initial_state, apply_month)
        last_price = F.element_at("months", -1).last_price
        return [
            *holding_columns(final_state.amount, final_state.is_long, last_price),
            final_state.n_trades.alias("n_trades"),
        ]
