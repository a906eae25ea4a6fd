"""Per-ticker least-squares autoregression of the close price on its lags.

Spark groups the samples into blocks, and each block is reduced to a small QR factor. A training period is one block,
bounded in size by its number of trading days. Refits use monthly blocks. Factors are mergeable, so fitting any set of
months, such as an expanding window or a rolling year, requires only their factors.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerframe.errors import require_at_least
from tickerframe.functions.arrow import to_list_array, call_numpy
from tickerframe.functions.scalars import year_month
from tickerframe.functions.windows import recency_rank, preceding_frame
from tickerframe.numerics.qr_factors import (
    factor_blocks,
    fit_block,
    fit_merged,
    fit_running,
)
from tickerframe.operators.samples import (
    is_training_row,
    lag_names,
    build_lag_samples,
    with_lags,
)
from tickerframe.operators.scoring import mae, rmse
from tickerframe.operators.strategy import DEFAULT_STRATEGY, Strategy

# Number of tickers fitted per batch. Each has roughly ten thousand values.
_FIT_BATCH_SIZE = 128

_FIT_SCHEMA = pa.schema(
    {"ticker": pa.string(), "n_samples": pa.int64(), "fit": pa.list_(pa.float64())}
)


def fit_linear(split: DataFrame, lookback: int = 5) -> DataFrame:
    """Regress each ticker's training closes on ``lookback`` lags, with an intercept and no regularization.

    Returns ``status``, ``n_samples``, ``intercept`` and the coefficients ``coef_<lookback>`` down to ``coef_1``,
    which applies to the latest close. Rank-deficient fits use the minimum-norm slopes. ``status`` is 'ok',
    'too_short' if there are no samples, or 'failed' if the closes are so large that their differences overflow.
    The Python worker holds one ticker's samples at a time, regardless of how many tickers a task has.
    """
    price_cols = [*lag_names(lookback), "close_price"]

    def fit_ticker(rows: pa.Table) -> pa.Table:
        date_order = np.argsort(rows["trade_date"].to_numpy())
        sample_indices = date_order[rows["is_sample"].to_numpy()[date_order]]
        samples = np.array([rows[name].to_numpy() for name in price_cols], float).T[
            sample_indices
        ]
        with np.errstate(all="ignore"):
            (weights,) = fit_block(
                samples.reshape(1, -1), np.array([len(samples)]), len(price_cols)
            )
        return pa.table(
            [
                rows["ticker"][:1],
                [len(samples)],
                to_list_array(weights[0], [len(price_cols)]),
            ],
            schema=_FIT_SCHEMA,
        )

    is_sample = F.coalesce(
        is_training_row() & F.isnotnull(f"lag_{lookback}"), F.lit(False)
    ).alias("is_sample")
    lagged_closes = with_lags(split, lookback).select(
        "ticker", "trade_date", is_sample, *price_cols
    )
    return _fits_to_models(
        lagged_closes.groupBy("ticker").applyInArrow(
            fit_ticker, from_arrow_schema(_FIT_SCHEMA)
        ),
        lookback,
    )


def compute_monthly_factors(closes: DataFrame, lookback: int = 5) -> DataFrame:
    """Compute a fit's sufficient statistics per ticker and ``month``: ``n_closes``, ``n_samples`` and QR ``factor``.

    A sample belongs to the month of its target close. Each factor is self-contained, so factors can be stored and
    new months appended incrementally.
    """
    blocks = _build_sample_blocks(
        closes,
        lookback,
        F.lit(True),
        "ticker",
        F.trunc("trade_date", "month").alias("month"),
    )
    factorize = partial(factor_blocks, width=lookback + 1)
    factor = call_numpy(
        factorize, "prices", "n_samples", returns="anchor double, r array<double>"
    )
    return blocks.select(
        "ticker", "month", "n_closes", "n_samples", factor.alias("factor")
    )


def fit_from_factors(factors: DataFrame, lookback: int = 5) -> DataFrame:
    """Fit the same models as :func:`fit_linear` from any subset of the :func:`compute_monthly_factors` output."""
    return _fits_to_models(
        group_factors_by_ticker(factors).withColumn(
            "fit", _fit_blocks(fit_merged, lookback)
        ),
        lookback,
    )


def group_factors_by_ticker(factors: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_monthly_factors` output by ticker into total ``n_samples`` and non-empty ``blocks``."""
    blocks = F.sort_array(F.collect_list(_factor_block())).alias("blocks")
    return factors.groupBy("ticker").agg(F.sum("n_samples").alias("n_samples"), blocks)


def with_training_error(models: DataFrame, split: DataFrame) -> DataFrame:
    """Add ``train_mae``, each model's mean absolute error on its training samples."""
    samples = build_lag_samples(split, get_lookback(models)).where(is_training_row())
    predictions = _with_prediction(models.join(samples, "ticker", "left"))
    model_cols = [
        F.first(name).alias(name) for name in models.drop("ticker", "status").columns
    ]
    return predictions.groupBy("ticker", "status").agg(
        *model_cols, mae().alias("train_mae")
    )


def summarize_linear_models(models: DataFrame) -> DataFrame:
    """Return each model's status, sample and feature counts, and ``train_mae`` from :func:`with_training_error`."""
    return models.select(
        "ticker",
        "status",
        "n_samples",
        F.lit(get_lookback(models)).alias("n_features"),
        "train_mae",
    )


def predict_linear(models: DataFrame, split: DataFrame) -> DataFrame:
    """Predict each test close one step ahead, from the actual test closes before it."""
    samples = build_lag_samples(split, get_lookback(models)).where(~is_training_row())
    return _with_prediction(
        samples.join(_filter_fitted_models(models), "ticker")
    ).select(
        "ticker",
        F.col("trade_date").alias("target_date"),
        "origin_date",
        "actual",
        "predicted",
    )


def forecast_next_close(
    models: DataFrame, closes: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Forecast each ticker's next close, and compare it with the last close to derive a trade signal."""
    lags = lag_names(get_lookback(models))
    lag_exprs = [
        F.max(F.when(F.col("age") == n, F.col("close_price"))).alias(lag)
        for n, lag in enumerate(lags, 1)
    ]
    latest_closes = (
        closes.withColumn("age", recency_rank())
        .where(F.col("age") <= len(lags))
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("origin_date"), *lag_exprs)
        .where(F.isnotnull(lags[-1]))
    )
    return (
        latest_closes.join(_filter_fitted_models(models), "ticker")
        .select(
            "ticker",
            "origin_date",
            F.col("lag_1").alias("last_close"),
            _prediction(len(lags)),
        )
        .withColumn(
            "trade_signal", strategy.signal(F.col("predicted"), F.col("last_close"))
        )
    )


def walk_forward(
    closes: DataFrame,
    lookback: int = 5,
    min_samples: int = 30,
    window_months: int | None = None,
) -> DataFrame:
    """Run walk-forward validation: refit each ticker monthly on earlier samples and evaluate on that month.

    Training uses an expanding window, or the preceding ``window_months`` calendar months if given. Months with fewer
    than ``min_samples`` training samples are omitted. Each sample is factorized once, however many fits use it.
    """
    factors = compute_monthly_factors(closes, lookback).where(F.col("n_samples") > 0)
    if window_months is None:
        fits = _fit_expanding_windows(factors, lookback)
    else:
        fits = _fit_rolling_windows(factors, lookback, window_months)
    models = fits.where(F.col("n_train") >= min_samples).select(
        "ticker", "month", "n_train", *_coefficient_columns(lookback)
    )
    samples = with_lags(closes, lookback).where(F.isnotnull(lag_names(lookback)[-1]))
    return (
        _with_prediction(
            samples.withColumn("month", F.trunc("trade_date", "month")).join(
                models, ["ticker", "month"]
            )
        )
        .groupBy("ticker", "month", "n_train")
        .agg(F.count("*").alias("n_test"), mae().alias("mae"), rmse().alias("rmse"))
        .withColumn("month", year_month("month"))
        .withColumnRenamed("month", "trade_month")
    )


def get_lookback(models: DataFrame) -> int:
    """Return the number of lags the models use."""
    return sum(name.startswith("coef_") for name in models.columns)


def _filter_fitted_models(models: DataFrame) -> DataFrame:
    return models.where(F.col("status") == "ok")


def _build_sample_blocks(
    closes: DataFrame, lookback: int, condition: Column, *key: Column | str
) -> DataFrame:
    """Group by ``key`` and flatten the ``n_samples`` samples matching ``condition`` into ``prices``, in date order."""
    lags = lag_names(lookback)
    prices = F.array(*lags, "close_price").alias("prices")
    samples = F.sort_array(
        F.collect_list(
            F.when(condition & F.isnotnull(lags[-1]), F.struct("trade_date", prices))
        )
    )
    agg_exprs = F.size(samples).cast("bigint").alias("n_samples"), F.flatten(
        samples["prices"]
    ).alias("prices")
    return (
        with_lags(closes, lookback)
        .groupBy(*key)
        .agg(F.count("*").alias("n_closes"), *agg_exprs)
    )


def _fits_to_models(fits: DataFrame, lookback: int) -> DataFrame:
    status = (
        F.when(F.col("n_samples") == 0, "too_short")
        .when(F.col("fit")[0].isNull(), "failed")
        .otherwise("ok")
    )
    return fits.select(
        "ticker", status.alias("status"), "n_samples", *_coefficient_columns(lookback)
    )


def _fit_expanding_windows(factors: DataFrame, lookback: int) -> DataFrame:
    """Compute each month's ``fit`` on all preceding months, using a single cumulative merge per ticker."""
    return (
        factors.groupBy("ticker")
        .agg(F.sort_array(F.collect_list(_factor_block())).alias("blocks"))
        .withColumn("fits", _fit_blocks(fit_running, lookback))
        .select("ticker", "fits", F.posexplode("blocks").alias("place", "block"))
        .select(
            "ticker",
            "block.*",
            F.slice("fits", F.col("place") * (lookback + 1) + 1, lookback + 1).alias(
                "fit"
            ),
        )
        .withColumn(
            "n_train",
            F.sum("n_samples").over(
                preceding_frame(Window.partitionBy("ticker").orderBy("month"))
            ),
        )
    )


def _fit_rolling_windows(factors: DataFrame, lookback: int, months: int) -> DataFrame:
    """Fit each window from its own factors, so an outlier causes no rounding error after it leaves the window."""
    require_at_least(1, window_months=months)
    window = (
        Window.partitionBy("ticker")
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-months, -1)
    )
    window_cols = {
        "n_train": F.sum("n_samples").over(window),
        "blocks": F.collect_list(_factor_block()).over(window),
    }
    return factors.withColumns(window_cols).withColumn(
        "fit", _fit_blocks(fit_merged, lookback)
    )


def _factor_block() -> Column:
    return F.when(F.col("n_samples") > 0, F.struct("month", "n_samples", "factor"))


def _fit_blocks(solver: Callable, lookback: int) -> Column:
    return _solve_coefficients(
        solver, lookback, "blocks.factor.anchor", F.flatten("blocks.factor.r")
    )


def _solve_coefficients(
    solver: Callable, lookback: int, *input_cols: Column | str
) -> Column:
    """Wrap the solver in a single-row explode so Spark does not re-evaluate it for each filter on its output."""
    solve = partial(solver, width=lookback + 1)
    weights = call_numpy(
        solve,
        *input_cols,
        returns="weights array<double>",
        rows_at_once=_FIT_BATCH_SIZE,
    ).weights
    return F.explode_outer(F.array(weights))


def _coefficient_columns(lookback: int) -> list[Column]:
    return [
        F.col("fit")[k].alias(f"coef_{k}" if k else "intercept")
        for k in (0, *range(lookback, 0, -1))
    ]


def _prediction(lookback: int) -> Column:
    weighted_sum = " + ".join(f"coef_{k} * lag_{k}" for k in range(1, lookback + 1))
    return F.expr(f"intercept + {weighted_sum}").alias("predicted")


def _with_prediction(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", F.col("close_price").alias("actual"), _prediction(get_lookback(rows))
    )
