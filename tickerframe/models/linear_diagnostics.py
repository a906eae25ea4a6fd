"""Diagnostics for the per-ticker linear models: coefficient standard errors and lag order selection.

Both need only the output of :func:`tickerframe.models.linear.compute_monthly_factors`, so stored factors avoid reading
any prices. Filter on ``month`` to select the period. ``lookback`` must match the value used to compute the factors.
A ticker is omitted unless it has more samples than coefficients. If its factors overflowed, its statistics are null.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.errors import require_at_least
from tickerframe.functions.arrow import call_numpy
from tickerframe.models.linear import group_factors_by_ticker
from tickerframe.numerics.qr_factors import fit_nested, fit_with_errors

_TICKER_BATCH_SIZE = 128


def compute_standard_errors(factors: DataFrame, lookback: int = 5) -> DataFrame:
    """Compute ``estimate``, ``std_error`` and ``t_value`` per ticker and ``term`` ('intercept' or 'coef_<lag>').

    These are classical OLS standard errors, which assume homoscedasticity. They are null if the fit is rank-deficient,
    as on a constant or linear series. A perfect fit has standard errors of 0 and a null ``t_value``.
    """
    fits = _apply_solver(
        factors,
        lookback,
        fit_with_errors,
        "weights array<double>, errors array<double>, residual double",
    )
    term = (
        F.when(F.col("lag") == 0, "intercept")
        .otherwise(F.format_string("coef_%d", "lag"))
        .alias("term")
    )
    residual_std = F.col("fit.residual") / F.sqrt(F.col("n_samples") - lookback - 1)
    return (
        fits.select("*", F.posexplode("fit.weights").alias("lag", "estimate"))
        .select(
            "ticker",
            term,
            "n_samples",
            "estimate",
            (residual_std * F.get("fit.errors", "lag")).alias("std_error"),
        )
        .withColumn("t_value", F.try_divide("estimate", "std_error"))
    )


def search_lookback(factors: DataFrame, lookback: int = 5) -> DataFrame:
    """Compute ``rmse``, ``aic`` and ``is_best`` per ticker for every lag order from 1 to ``lookback``.

    All candidates are fitted to the same ``n_samples`` closes, so their AICs are comparable. ``lag_rank`` is the rank
    of the centered lag matrix. A perfect fit has a null AIC and ranks first. Ties go to the shortest lookback.
    """
    fits = _apply_solver(
        factors, lookback, fit_nested, "ranks array<double>, residuals array<double>"
    )
    # The parameter count includes the slopes, the intercept and the error variance.
    aic = F.col("n_samples") * (math.log(2 * math.pi) + 2 * F.log("rmse") + 1) + 2 * (
        F.col("lookback") + 2
    )
    aic_window = Window.partitionBy("ticker").orderBy(
        F.asc_nulls_first("aic"), "lookback"
    )
    return (
        fits.select("*", F.posexplode("fit.residuals").alias("place", "residual"))
        .select(
            "ticker",
            (F.col("place") + 1).alias("lookback"),
            "n_samples",
            F.get("fit.ranks", "place").cast("int").alias("lag_rank"),
            (F.col("residual") / F.sqrt("n_samples")).alias("rmse"),
        )
        .withColumn("aic", aic)
        .withColumn(
            "is_best", (F.row_number().over(aic_window) == 1) & F.isnotnull("rmse")
        )
    )


def _apply_solver(
    factors: DataFrame, lookback: int, solver: Callable, return_schema: str
) -> DataFrame:
    require_at_least(1, lookback=lookback)
    factor_cols = "blocks.factor.anchor", F.flatten("blocks.factor.r")
    fit = call_numpy(
        partial(solver, width=lookback + 1),
        *factor_cols,
        returns=return_schema,
        rows_at_once=_TICKER_BATCH_SIZE
    )
    eligible_tickers = group_factors_by_ticker(factors).filter(
        F.col("n_samples") > lookback + 1
    )
    return eligible_tickers.select("ticker", "n_samples", fit.alias("fit"))
