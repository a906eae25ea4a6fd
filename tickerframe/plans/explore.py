"""Exploratory analysis of price files: missing values, row previews, and the highest return and volatility."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import filter_recent_years, union_by_name
from tickerframe.operators.gaps import fill_gaps
from tickerframe.operators.indicators import (
    with_daily_return,
    with_moving_averages,
    with_volatility,
)
from tickerframe.operators.ordering import head_per_ticker, head_rows
from tickerframe.operators.rankings import highest_mean_return, most_volatile_month
from tickerframe.parallelism import run_concurrently
from tickerframe.plans.ingest import panel_from_files, validate_files
from tickerframe.sources.file_gaps import GapReport, report_gaps
from tickerframe.sources.price_files import (
    STANDARD_LAYOUT,
    FileLayout,
    ticker_partition_count,
)
from tickerframe.sources.stored_table import store
from tickerframe.sources.ticker_table import TickerTable


@dataclass(frozen=True)
class Exploration(GapReport):
    """The reports written by :func:`explore`, in reading order, starting with the inherited gap reports."""

    skipped_files: DataFrame
    first_rows_per_ticker: DataFrame
    first_rows: DataFrame
    findings: DataFrame


def explore(
    files: DataFrame,
    as_of: datetime.date,
    output: str,
    years: int | None = 10,
    layout: FileLayout = STANDARD_LAYOUT,
) -> Exploration:
    """Count and fill missing values, then write a recent ``filled_panel`` with returns, moving averages and volatility.

    ``findings`` reports the ticker with the 'highest_mean_return' and the 'most_volatile_month'.
    """
    validated = validate_files(files, output, count_values=True, layout=layout)
    recent_panel = filter_recent_years(
        fill_gaps(panel_from_files(validated.files, layout, further_columns=True)),
        as_of,
        years,
    )
    # With bucketed reads, a task sorts no more rows than one write task wrote. A plain scan packs files by compressed size.
    table = TickerTable(
        files.sparkSession,
        f"{output}/filled_panel",
        buckets=ticker_partition_count(validated.files),
    )
    panel, *gap_reports = run_concurrently(
        lambda: table.write(
            with_volatility(with_moving_averages(with_daily_return(recent_panel)))
        ),
        *[
            partial(store, report, f"{output}/{name}")
            for name, report in vars(report_gaps(validated.inventory)).items()
        ],
    )
    first_rows_per_ticker, first_rows, return_finding, volatility_finding = (
        run_concurrently(
            lambda: store(
                head_per_ticker(panel.select(recent_panel.columns)),
                f"{output}/first_rows_per_ticker",
            ),
            lambda: store(head_rows(panel), f"{output}/first_rows"),
            lambda: _label_finding(
                "highest_mean_return", highest_mean_return(panel), "mean_return"
            ),
            lambda: _label_finding(
                "most_volatile_month", most_volatile_month(panel), "volatility"
            ),
        )
    )
    findings = union_by_name(return_finding, volatility_finding).select(
        "finding", "ticker", "trade_month", "figure"
    )
    return Exploration(
        *gap_reports,
        validated.skipped,
        first_rows_per_ticker,
        first_rows,
        store(findings, f"{output}/findings"),
    )


def _label_finding(name: str, top_ranked: DataFrame, metric_column: str) -> DataFrame:
    return top_ranked.withColumnRenamed(metric_column, "figure").withColumn(
        "finding", F.lit(name)
    )
