"""Incrementally update next-close forecasts and trading signals from a stream of bar updates."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import year_month
from tickerframe.functions.windows import preceding_frame
from tickerframe.models.linear import fit_linear, forecast_next_close, get_lookback
from tickerframe.operators.cleaning import (
    distinct_tickers,
    drop_nulls_in,
    union_by_name,
    nullify_non_finite,
)
from tickerframe.operators.samples import chronological_split
from tickerframe.operators.strategy import DEFAULT_STRATEGY, Strategy
from tickerframe.operators.versions import get_latest_versions
from tickerframe.schemas import BAR_KEY
from tickerframe.streaming.base import (
    IncrementalJob,
    cached,
    ticker_bucket,
    upsert_versions,
)

# Version assigned to the initial history, so that any update supersedes it.
_HISTORY_VERSION = -(2**63)


class NextCloseSignals(IncrementalJob):
    """Maintain the forecast and signal for each ticker with a model. Models are fitted once, by :meth:`prepare`.

    An update upserts a day, or deletes it if it has no finite close. Each ticker's row stores its latest ``days``,
    including a buffer of extra closes. The stored history and updates are read only if deletes exhaust that buffer.
    """

    DAY = ("trade_date", "update_id", "close_price")
    INPUT_COLUMNS = ("ticker", *DAY)
    SPARE_CLOSES = 20

    def __init__(
        self, spark: SparkSession, folder: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        super().__init__(spark, folder)
        self.strategy = strategy
        self.history = self.table("history", partition_by=ticker_bucket())
        self.models = self.table("linear_models", partition_by=ticker_bucket())
        self.updates = self.table(
            "updates", *BAR_KEY, partition_by=year_month("trade_date")
        )
        self.signals = self.table("signals", "ticker", partition_by=ticker_bucket())

    def prepare(self, closes: DataFrame, lookback: int = 5) -> Self:
        """Store the history, the models fitted on all of it and the initial forecasts, unless already initialized."""
        if not self.signals.exists():
            history = self.history.write(
                closes.withColumn("update_id", F.lit(_HISTORY_VERSION))
            )
            models = self.models.write(
                fit_linear(chronological_split(history, train_ratio=1), lookback)
            )
            self.signals.write(
                self._with_forecasts(self._latest_days(history, lookback), models)
            )
        return self

    def apply(self, batch: DataFrame) -> None:
        updates = nullify_non_finite(batch)
        affected_tickers = distinct_tickers(batch)
        upsert_versions(self.updates, updates, "update_id")
        models = self.models.read(near=affected_tickers)
        lookback = get_lookback(models)
        previous_state = self.signals.read(near=affected_tickers).join(
            affected_tickers, "ticker", "left_semi"
        )
        versions = union_by_name(
            updates, previous_state.select("ticker", "since", F.inline("days"))
        )
        with cached(self._latest_days(versions, lookback)) as state:
            n_closes = F.size(F.array_compact("days.close_price"))
            needs_backfill = F.isnotnull("since") & (n_closes < lookback)
            new_state, incomplete_state = state.filter(~needs_backfill), state.filter(
                needs_backfill
            )
            if not incomplete_state.isEmpty():
                all_versions = self.history.read(near=incomplete_state).unionByName(
                    self.updates.read()
                )
                new_state = new_state.unionByName(
                    self._latest_days(
                        all_versions.join(incomplete_state, "ticker", "left_semi"),
                        lookback,
                    )
                )
            self.signals.upsert(self._with_forecasts(new_state, models))

    def result(self) -> DataFrame:
        return drop_nulls_in(self.signals.read(), ["origin_date"]).drop("since", "days")

    def _latest_days(self, versions: DataFrame, lookback: int) -> DataFrame:
        """Return each ticker's latest ``days``, including tombstones, and the cutoff date ``since`` if truncated.

        If ``versions`` already has a cutoff, earlier days are ignored because that range may be incomplete.
        """
        if "since" not in versions.columns:
            versions = versions.withColumn("since", F.lit(None).cast("date"))
        existing_cutoffs = versions.groupBy("ticker").agg(F.max("since").alias("since"))
        n_later_closes = F.count("close_price").over(
            preceding_frame(Window.partitionBy("ticker").orderBy(F.desc("trade_date")))
        )
        retained_day = F.when(F.col("is_kept"), F.struct(*self.DAY))
        cutoff_date = F.when(F.every("is_kept"), F.max("since")).otherwise(
            F.min(retained_day.trade_date)
        )
        return (
            get_latest_versions(versions.drop("since"), BAR_KEY, "update_id")
            .join(existing_cutoffs, "ticker")
            .filter(F.isnull("since") | (F.col("trade_date") >= F.col("since")))
            .withColumn("is_kept", n_later_closes < lookback + self.SPARE_CLOSES)
            .groupBy("ticker")
            .agg(cutoff_date.alias("since"), F.collect_list(retained_day).alias("days"))
        )

    def _with_forecasts(self, state: DataFrame, models: DataFrame) -> DataFrame:
        """Join next-close forecasts to ``state``. A ticker with too few closes gets nulls, withdrawing its forecast."""
        closes = drop_nulls_in(
            state.select("ticker", F.inline("days")), ["close_price"]
        )
        return state.join(
            forecast_next_close(models, closes, self.strategy), "ticker", "left"
        )
