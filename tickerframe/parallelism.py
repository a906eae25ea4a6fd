"""Partition sizing, skew handling and concurrency for cases where Spark's byte-based sizing leaves cores idle."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# This many daily rows, plus the random forests trained on them, fit comfortably in a task's memory.
ROWS_PER_TASK = 250_000
# Skew threshold: two centuries of trading days. Only duplicates exceed it, and they should not all go to one task.
CROWDED_TICKER_ROWS = 50_000


class TickerLoad(NamedTuple):
    """Rows of non-skewed (``ordinary``) and skewed (``crowded``, or None) tickers, and the total ``tasks`` needed."""

    ordinary: DataFrame
    crowded: DataFrame | None
    tasks: int


def measure_ticker_load(rows: DataFrame) -> TickerLoad:
    """Count rows per ticker to detect skew and choose a task count.

    Reads one column and shuffles only the counts. ``ticker`` must not be null.
    """
    ticker_if_skewed = F.when(F.col("count") > CROWDED_TICKER_ROWS, F.col("ticker"))
    n_rows, skewed_tickers = (
        rows.groupBy("ticker")
        .count()
        .agg(F.sum("count"), F.collect_list(ticker_if_skewed))
        .first()
    )
    n_tasks = task_count_for_size(rows.sparkSession, n_rows or 0, ROWS_PER_TASK)
    if not skewed_tickers:
        return TickerLoad(rows, None, n_tasks)
    is_skewed = F.col("ticker").isin(skewed_tickers)
    return TickerLoad(rows.filter(~is_skewed), rows.filter(is_skewed), n_tasks)


def task_count_for_scan(df: DataFrame) -> int:
    """Return the task count for small but compute-heavy rows: the partition count, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def task_count_for_size(spark: SparkSession, amount: int, most_per_task: int) -> int:
    """Return the task count for ``amount`` rows or bytes, rounded up to a positive multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(amount / most_per_task / n_cores), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the explicitly configured shuffle partition count, if any, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
        spark.sparkContext.defaultParallelism,
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on a salted key to distribute ``rows`` across all tasks, even with few keys, without a broadcast.

    ``lookup`` must have one row per key. Each of its rows is replicated once per shuffle partition.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    ).repartition(key, "_salt")
    return (
        rows.withColumn("_salt", F.pmod(F.hash("*"), n_salts))
        .join(salted_lookup, [key, "_salt"])
        .drop("_salt")
    )


def run_concurrently(*steps: Callable) -> list:
    """Run independent steps concurrently to use otherwise idle cores, and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
