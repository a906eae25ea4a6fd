"""Align forecasts with actual closes, and measure their error by horizon and their skill against a baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.functions.scalars import finite_or_null
from tickerframe.functions.windows import unbounded_frame, so_far
from tickerframe.operators.cleaning import drop_nulls_in, union_by_name
from tickerframe.operators.scoring import absolute_error, mae, percentage_error, rmse
from tickerframe.schemas import MODEL_KEY

# A forecast beats its baseline only if the improvement is too large to be rounding error.
_MINIMUM_GAIN = 1e-9


def align_paths(paths: DataFrame, closes: DataFrame) -> DataFrame:
    """Pair element k of each path's ``predicted_closes`` with the k-th close after its ``origin_date``.

    Paths are truncated at the last available close, and a non-finite element keeps its step with a null
    ``predicted``. Each origin is converted to a position in its series, which makes the pairing an
    equi-join on ticker and position. This spreads a heavily forecast ticker over many tasks to avoid skew.
    """
    valid_paths = drop_nulls_in(paths, ["origin_date"])
    timeline = _build_timeline(valid_paths, closes)
    n_after = (F.col("n_closes") - F.col("n_before")).alias("n_after")
    origins = drop_nulls_in(timeline, ["origin_date"]).select(
        "ticker", "origin_date", "n_before", n_after
    )
    indexed_closes = timeline.filter(F.isnull("origin_date")).withColumnRenamed(
        "n_before", "position"
    )
    # Repartition to avoid skewed joins: a timeline partitioned by ticker could send all its paths to one task.
    steps = (
        valid_paths.join(
            origins.repartition("ticker", "origin_date"), ["ticker", "origin_date"]
        )
        .select(
            "*",
            F.posexplode(F.slice("predicted_closes", 1, F.col("n_after"))).alias(
                "place", "element"
            ),
        )
        .withColumn("step_no", F.col("place") + 1)
        .withColumn("position", F.col("n_before") + F.col("step_no"))
    )
    return steps.join(
        indexed_closes.repartition("ticker", "position"), ["ticker", "position"]
    ).select(
        "path_id",
        "step_no",
        "ticker",
        F.col("trade_date").alias("target_date"),
        F.col("close_price").alias("actual"),
        finite_or_null(F.col("element")).alias("predicted"),
    )


def error_by_horizon(aligned_paths: DataFrame) -> DataFrame:
    """Compute error metrics per ``step_no`` across all tickers. ``mape`` excludes closes of 0."""
    return (
        drop_nulls_in(aligned_paths, ["predicted"])
        .groupBy("step_no")
        .agg(
            F.count("*").alias("n_pairs"),
            mae().alias("mae"),
            rmse().alias("rmse"),
            F.avg(percentage_error()).alias("mape"),
        )
    )


def with_baseline(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the naive forecast ``baseline``: the ticker's latest close as of ``origin_date``, with no staleness limit.

    Forecasts without a baseline are dropped. Only distinct origins are unioned with the closes, so a ticker's window
    partition is bounded by the number of dates, however many forecasts it has.
    """
    origins = drop_nulls_in(
        _build_timeline(forecasts, closes), ["origin_date", "baseline"]
    )
    baselines = origins.select("ticker", "origin_date", "baseline").repartition(
        "ticker", "origin_date"
    )
    return forecasts.join(baselines, ["ticker", "origin_date"])


def forecast_skill(predictions: DataFrame, closes: DataFrame) -> DataFrame:
    """Compare MAE with the naive baseline per ticker and model, using predictions made before their target date.

    ``skill`` is the relative reduction in MAE, or null if the baseline MAE is zero.
    """
    baseline_error = F.abs(F.col("actual") - F.col("baseline"))
    return (
        with_baseline(
            predictions.filter(F.col("origin_date") < F.col("target_date")), closes
        )
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("n_predictions"),
            F.count_if(baseline_error - absolute_error() > _MINIMUM_GAIN).alias(
                "n_better"
            ),
            mae().alias("mae"),
            F.avg(baseline_error).alias("baseline_mae"),
        )
        .withColumn("skill", 1 - F.try_divide("mae", "baseline_mae"))
    )


def _build_timeline(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Union the closes with the distinct origins, adding the latest close and the running and total close counts."""
    origins = forecasts.select("ticker", "origin_date").distinct()
    timeline = union_by_name(
        closes, origins.withColumn("trade_date", F.col("origin_date"))
    )
    window = Window.partitionBy("ticker").orderBy(
        "trade_date", F.col("origin_date").asc_nulls_first()
    )
    return timeline.select(
        "ticker",
        "origin_date",
        "trade_date",
        "close_price",
        F.last("close_price", ignorenulls=True).over(so_far(window)).alias("baseline"),
        F.count("close_price").over(so_far(window)).cast("int").alias("n_before"),
        F.count("close_price")
        .over(unbounded_frame(window))
        .cast("int")
        .alias("n_closes"),
    )
