"""Daily return statistics, and the top-ranked tickers and months by those statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.functions.scalars import year_month, ties_with
from tickerframe.operators.cleaning import drop_nulls_in
from tickerframe.operators.gaps import fill_gaps
from tickerframe.operators.indicators import with_daily_return
from tickerframe.operators.quantiles import approximate_quantiles
from tickerframe.parallelism import salted_join
from tickerframe.schemas import BAR_KEY
from tickerframe.session import materialize

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A month's mean return may be zero, so ties between monthly metrics use an absolute tolerance.
MONTHLY_TIE_TOLERANCE = 1e-12


def compute_gap_filled_returns(panel: DataFrame) -> DataFrame:
    """Fill gaps in the closes, then compute daily returns."""
    return with_daily_return(fill_gaps(panel.select(*BAR_KEY, "close_price")))


def mean_returns(returns: DataFrame) -> DataFrame:
    """Compute ``n_returns`` and the arithmetic ``mean_return`` for each ticker with a non-null return."""
    return (
        drop_nulls_in(returns, ["daily_return"])
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_returns"), F.avg("daily_return").alias("mean_return")
        )
    )


def return_statistics() -> list[Column]:
    """Build aggregate expressions for the count, mean and sample standard deviation of ``daily_return``."""
    return [
        F.count("daily_return").alias("n_returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    ]


def monthly_statistics(returns: DataFrame) -> DataFrame:
    """Compute ``n_returns``, ``mean_return`` and ``volatility`` per ticker and ``trade_month``."""
    return (
        returns.groupBy("ticker", F.trunc("trade_date", "month").alias("trade_month"))
        .agg(*return_statistics())
        .withColumn("trade_month", year_month("trade_month"))
    )


def highest_mean_return(returns: DataFrame) -> DataFrame:
    """Return the ticker with the highest mean daily return, breaking ties by ascending ticker."""
    return _select_top_key(mean_returns(returns), ["ticker"], "mean_return")


def most_volatile_month(returns: DataFrame) -> DataFrame:
    """Return the ticker and month with the highest volatility, breaking ties by ascending ticker, then month."""
    return _select_top_key(
        monthly_statistics(returns), ["ticker", "trade_month"], "volatility"
    )


def monthly_leaders(returns: DataFrame) -> DataFrame:
    """Return each month's top tickers by mean return and by volatility, among those with at least two returns."""
    monthly_stats = materialize(
        monthly_statistics(returns).filter(F.col("n_returns") >= 2)
    )
    aliases = {"mean_return": "return_ticker", "volatility": "volatile_ticker"}
    maxima = monthly_stats.groupBy("trade_month").agg(
        *[F.max(metric).alias(f"top_{metric}") for metric in aliases]
    )
    agg_exprs = []
    for metric, alias in aliases.items():
        tied_ticker = F.when(
            F.col(metric) >= F.col(f"top_{metric}") - MONTHLY_TIE_TOLERANCE,
            F.col("ticker"),
        )
        agg_exprs += [
            F.min(tied_ticker).alias(alias),
            F.min_by(metric, tied_ticker).alias(metric),
        ]
    with_maxima = salted_join(monthly_stats, maxima, "trade_month")
    return with_maxima.groupBy("trade_month").agg(
        F.count("*").alias("n_tickers"), *agg_exprs
    )


def return_quantiles(
    returns: DataFrame, quantiles: Mapping[str, float] = RETURN_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of daily returns across all tickers for each ``trade_month``."""
    with_month = returns.withColumn("trade_month", F.trunc("trade_date", "month"))
    estimates = approximate_quantiles(
        with_month, "trade_month", "daily_return", quantiles, "n_returns"
    )
    return estimates.withColumn("trade_month", year_month("trade_month"))


def _select_top_key(
    candidates: DataFrame, key_cols: Sequence[str], metric: str
) -> DataFrame:
    """Return the key with the highest ``metric``, breaking ties by ascending key.

    One pass finds the maximum, and a second finds its key.
    """
    candidates = materialize(candidates.select(*key_cols, metric))
    max_value = candidates.agg(F.max(metric)).scalar()
    return (
        candidates.filter(ties_with(F.col(metric), max_value))
        .orderBy(*key_cols)
        .limit(1)
    )
