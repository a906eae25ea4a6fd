"""The task count scales with input size, so the size of each task stays bounded."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, day, make_panel, get_last_write_plan
from tests.test_physical_plans import physical_plan
from tickerframe import parallelism
from tickerframe.models import linear
from tickerframe.operators.samples import chronological_split
from tickerframe.operators.versions import (
    build_auto_partitioned_series,
    build_price_panel,
)
from tickerframe.plans import explore, ingest, usable
from tickerframe.queries import inputs
from tickerframe.sources import price_files

FILE_TEXT = "Date,Close,Extra\n2024-01-02,1,4\n2024-01-03,2,\n2024-01-04,3,6\n"


@pytest.fixture
def usual_tasks(spark):
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@pytest.fixture
def many_files(spark, usual_tasks, monkeypatch):
    """Price files with twice as much text as the default number of tasks should process."""
    monkeypatch.setattr(price_files, "TEXT_BYTES_PER_TASK", 10 * len(FILE_TEXT))
    path = F.concat(F.lit("t"), "id", F.lit(".txt")).alias("file_path")
    return spark.range(0, 20 * usual_tasks, 1, 1).select(
        path, F.lit(FILE_TEXT).alias("file_text")
    )


def test_extra_column_fill_task_count_scales_with_input_size(
    many_files, usual_tasks, tmp_path
):
    features = ingest.prepare_features(many_files, day("2025-01-01"), str(tmp_path))
    assert len(features.inputFiles()) > usual_tasks
    filled = features.filter("trade_date = '2024-01-03'").select(
        "further_columns.Extra.number_value"
    )
    assert [value for (value,) in filled.collect()] == [5] * 20 * usual_tasks


def test_usable_records_task_count_scales_with_input_size(
    many_files, usual_tasks, tmp_path
):
    accounting = usable.prepare_usable_records(
        many_files, day("2025-01-01"), str(tmp_path)
    ).accounting
    assert len(list(tmp_path.glob("features/*/*.parquet"))) > usual_tasks
    assert [(row.n_records, row.n_incomplete) for row in accounting.collect()] == [
        (3, 3)
    ] * 40 * usual_tasks


def test_record_accounting_shuffle_partitions_scale_with_input_size(
    spark, many_files, usual_tasks, tmp_path
):
    usable.prepare_usable_records(many_files, day("2025-01-01"), str(tmp_path))
    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\)",
        get_last_write_plan(spark, f"{tmp_path}/accounting"),
    )
    assert shuffles and all(
        "trade_date" not in keys and int(n_partitions) > usual_tasks
        for keys, n_partitions in shuffles
    )


def test_bars_are_shuffled_once_unless_tickers_are_skewed(spark, odd_dir, monkeypatch):
    bars = inputs.bars(spark, odd_dir)
    series, n_partitions = build_auto_partitioned_series(bars)
    assert physical_plan(series).count("Exchange") == 1
    monkeypatch.setattr(
        parallelism, "ROWS_PER_TASK", bars.count() // (2 * n_partitions)
    )
    monkeypatch.setattr(parallelism, "CROWDED_TICKER_ROWS", 50)
    preaggregated, n_scaled_partitions = build_auto_partitioned_series(bars)
    assert n_scaled_partitions > n_partitions and "partial_max_by" in physical_plan(
        preaggregated
    )
    for df in (series, preaggregated):
        assert_same_rows(df, build_price_panel(bars))


def test_explore_task_count_scales_with_input_size(many_files, usual_tasks, tmp_path):
    findings = explore.explore(many_files, day("2025-01-01"), str(tmp_path)).findings
    assert len(list(tmp_path.glob("filled_panel/*/*.parquet"))) > usual_tasks
    assert [row.ticker for row in findings.collect()] == ["t0", "t0"]


def test_first_rows_per_ticker_uses_bucketed_scan_without_shuffle(
    spark, many_files, tmp_path
):
    first_rows = explore.explore(
        many_files, day("2025-01-01"), str(tmp_path)
    ).first_rows_per_ticker
    plan = get_last_write_plan(spark, f"{tmp_path}/first_rows_per_ticker")
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert sorted(first_rows.groupBy("row_no", "close_price").count().collect()) == [
        (row_no, row_no, many_files.count()) for row_no in (1, 2, 3)
    ]


def test_linear_fit_processes_one_ticker_at_a_time(spark, monkeypatch):
    original_fit_block = linear.fit_block

    def fit_one_ticker(samples, n_samples, width):
        if len(samples) > 1:
            raise MemoryError(f"{len(samples)} tickers at once")
        return original_fit_block(samples, n_samples, width)

    monkeypatch.setattr(linear, "fit_block", fit_one_ticker)
    closes = {
        f"t{i}": [float(row * row % 7 + i) for row in range(20)] for i in range(20)
    }
    models = linear.fit_linear(chronological_split(make_panel(spark, **closes)))
    assert [(row.status, row.n_samples) for row in models.collect()] == [
        ("ok", 11)
    ] * 20
