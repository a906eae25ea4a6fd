"""Quantiles of groups that are too large for one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import drop_nulls_in
from tickerframe.parallelism import salted_join

# The rank error of an approximate quantile is at most the group size divided by this value.
SKETCH_ACCURACY = 10_000


def approximate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
) -> DataFrame:
    """Return the exact non-null count per group, with one column for each named approximate quantile."""
    aggregated = (
        drop_nulls_in(df, [value_col])
        .groupBy(group_col)
        .agg(
            F.count("*").alias(count_col),
            F.percentile_approx(
                value_col, list(quantiles.values()), SKETCH_ACCURACY
            ).alias("estimates"),
        )
    )
    estimates = [F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)]
    return aggregated.select(group_col, count_col, *estimates)


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute the exact ``median_<value_col>`` for each group with a non-null value. Scans ``df`` twice.

    Spark's ``median`` collects all distinct values of a group in one task, so a quantile sketch first finds lower
    and upper bounds on the median. Clamping to these bounds preserves the median and leaves only a few distinct
    values per ``accuracy`` rows.
    """
    non_null = drop_nulls_in(df, [value_col])
    margin = 2 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    with_bounds = salted_join(
        non_null, non_null.groupBy(group_col).agg(bounds.alias("bounds")), group_col
    )
    clamped = F.least(F.greatest(value_col, F.col("bounds")[0]), F.col("bounds")[1])
    return with_bounds.groupBy(group_col).agg(
        F.median(clamped).alias(f"median_{value_col}")
    )
