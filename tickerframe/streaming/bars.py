"""Incremental jobs on a stream of bars that may include duplicates, corrections and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import year_month
from tickerframe.functions.windows import recency_rank
from tickerframe.operators.cleaning import (
    distinct_tickers,
    drop_nulls_in,
    nullify_non_finite,
)
from tickerframe.operators.indicators import with_daily_return, with_indicators
from tickerframe.operators.rankings import return_statistics
from tickerframe.operators.versions import bars_in_force
from tickerframe.schemas import BAR_COLUMNS, BAR_KEY, INDICATORS
from tickerframe.streaming.base import (
    IncrementalJob,
    cached,
    ticker_bucket,
    upsert_versions,
)


class BarsInForce(IncrementalJob):
    """Deduplicate bars by ticker and date, keeping the one with the highest ``bar_id``."""

    INPUT_COLUMNS = ("bar_id", *BAR_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = self.table("bars", *BAR_KEY, partition_by=year_month("trade_date"))

    def apply(self, batch: DataFrame) -> None:
        upsert_versions(self.bars, nullify_non_finite(batch), "bar_id")

    def result(self) -> DataFrame:
        return self.bars.read()


class LatestIndicators(IncrementalJob):
    """Maintain each ticker's indicators for its latest trading day, without filling gaps.

    Days are never deleted from a series, so a day outside the longest window cannot affect the result again.
    Each ticker's row therefore stores only the days in that window, and a batch never reads older history.
    """

    DAY = ("trade_date", "bar_id", "close_price", "volume")
    INPUT_COLUMNS = ("ticker", *DAY)
    # Computing 30 daily returns requires 31 closing prices.
    DAYS_NEEDED = 31

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = self.table("latest_indicators", "ticker")

    def apply(self, batch: DataFrame) -> None:
        bars = batch
        if self.latest.exists():
            previous_state = self.latest.read().join(
                distinct_tickers(batch), "ticker", "left_semi"
            )
            bars = bars.unionByName(previous_state.select("ticker", F.inline("days")))
        recent_bars = (
            bars_in_force(bars)
            .withColumn("age", recency_rank())
            .filter(F.col("age") <= self.DAYS_NEEDED)
        )
        latest_values = [
            F.max_by(name, "trade_date").alias(name)
            for name in ("trade_date", "close_price", *INDICATORS)
        ]
        days = F.collect_list(F.struct(*self.DAY)).alias("days")
        self.latest.upsert(
            with_indicators(recent_bars).groupBy("ticker").agg(*latest_values, days)
        )

    def result(self) -> DataFrame:
        return self.latest.read().drop("days")


class MonthlyReturns(IncrementalJob):
    """Maintain the count, mean and volatility of daily returns per ticker and month, without filling gaps.

    Each monthly row stores its own bars, at most 31. A bar affects its month and the first return of the ticker's
    next month. Only those months are recomputed, from their bars and those of the preceding month.
    A ticker may skip months, so adjacent months are looked up in a per-ticker list of traded months.
    """

    KEY = ["ticker", "trade_month"]
    DAY = ("trade_date", "bar_id", "close_price")
    INPUT_COLUMNS = ("ticker", *DAY)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.months = self.table(
            "monthly_returns", *self.KEY, partition_by=F.col("trade_month")
        )
        self.calendars = self.table(
            "traded_months", "ticker", partition_by=ticker_bucket()
        )

    def apply(self, batch: DataFrame) -> None:
        bars = drop_nulls_in(batch, BAR_KEY)
        with cached(self._traded_months(bars)) as traded_months:
            self.calendars.upsert(
                traded_months.groupBy("ticker").agg(
                    F.collect_list("trade_month").alias("months")
                )
            )
            if not self.months.exists():
                self.months.upsert(self._summarize(bars))
                return
            required_months = traded_months.filter("is_nearby")
            previous_state = self.months.read(near=required_months).join(
                required_months, self.KEY, "left_semi"
            )
            monthly_stats = self._summarize(
                bars.unionByName(previous_state.select("ticker", F.inline("days")))
            )
            self.months.upsert(
                monthly_stats.join(
                    required_months.filter("is_affected"), self.KEY, "left_semi"
                )
            )

    def result(self) -> DataFrame:
        return self.months.read().drop("days")

    def _summarize(self, bars: DataFrame) -> DataFrame:
        return (
            with_daily_return(bars_in_force(bars))
            .groupBy("ticker", year_month("trade_date").alias("trade_month"))
            .agg(
                *return_statistics(), F.collect_list(F.struct(*self.DAY)).alias("days")
            )
        )

    def _traded_months(self, bars: DataFrame) -> DataFrame:
        """Return all traded months of these tickers. ``is_nearby`` flags ``is_affected`` months and their predecessors."""
        months = bars.select(
            "ticker",
            year_month("trade_date").alias("trade_month"),
            F.lit(True).alias("is_touched"),
        )
        if self.calendars.exists():
            existing_calendars = self.calendars.read(near=bars).join(
                distinct_tickers(bars), "ticker", "left_semi"
            )
            months = months.union(
                existing_calendars.select("ticker", F.explode("months"), F.lit(False))
            )
        window = Window.partitionBy("ticker").orderBy("trade_month")
        return (
            months.groupBy(*self.KEY)
            .agg(F.max("is_touched").alias("is_touched"))
            .withColumn(
                "is_affected", F.max("is_touched").over(window.rowsBetween(-1, 0))
            )
            .withColumn(
                "is_nearby", F.max("is_touched").over(window.rowsBetween(-1, 1))
            )
        )
