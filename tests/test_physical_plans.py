"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.versions import get_valid_closes
from tickerframe.plans.ingest import get_loadable_files, panel_from_files
from tickerframe.queries import (
    indicators,
    inputs,
    models,
    panel,
    rankings,
    samples,
    scoring,
    strategy,
)
from tickerframe.sources import price_files


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        panel.fill_gaps,
        indicators.technical_features,
        rankings.monthly_volatility,
        samples.forest_samples,
        samples.lag_features,
        scoring.direction_accuracy,
        strategy.trade_ledger,
        strategy.next_day_signal_backtest,
    ],
)
def test_time_series_queries_stay_in_jvm_and_shuffle_once_after_deduplication(
    spark, odd_dir, query
):
    plan = physical_plan(query(spark, odd_dir))
    _, _, scan_stage = plan.split("Exchange hashpartitioning")
    assert plan.count("Sort [") == 1 and "partial_max_by" in scan_stage
    assert not re.search("Python|Arrow|SinglePartition|SortAggregate", plan)


@pytest.mark.parametrize("large_file_bytes", [price_files.LARGE_FILE_BYTES, 10_000])
def test_small_files_are_shuffled_once_as_text(
    spark, odd_dir, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(price_files, "LARGE_FILE_BYTES", large_file_bytes)
    files_df = get_loadable_files(inputs.files(spark, odd_dir), str(tmp_path))
    plan = physical_plan(
        build_technical_features(panel_from_files(files_df), inputs.AS_OF)
    )
    small_files_plan, _ = plan.split("price_files.parquet")
    post_shuffle_plan, _ = small_files_plan.split("Exchange")
    assert "Generate" in post_shuffle_plan and post_shuffle_plan.count("Sort [") == 1


@pytest.mark.parametrize(
    "query", [models.forest_predictions, models.forest_importances]
)
def test_forest_queries_add_no_shuffle_and_omit_unused_trees(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert (
        plan.count("Exchange") == 2
        and plan.count("Sort [") == 1
        and "trees#" not in plan
    )


def test_training_summary_fits_forests_on_bucketed_split_without_shuffle(
    spark, odd_dir
):
    plan = physical_plan(models.training_summary(spark, odd_dir))
    assert "Bucketed: true" in plan and "REPARTITION" not in plan
    assert "Exchange" not in plan.rpartition("FlatMapGroupsInArrow")[2]


@pytest.mark.parametrize(
    "query", [scoring.common_day_comparison, strategy.holdout_backtest]
)
def test_model_comparisons_shuffle_once_after_deduplication(spark, odd_dir, query):
    assert physical_plan(query(spark, odd_dir)).count("Exchange") == 2


def test_error_by_horizon_shuffles_only_closes_by_ticker_once(
    spark, odd_dir, spark_settings
):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    plan = physical_plan(scoring.error_by_horizon(spark, odd_dir))
    assert len(re.findall(r"- Exchange hashpartitioning\(ticker#\d+, \d", plan)) == 1
    assert plan.count("daily_bars.parquet") == 1


@pytest.mark.parametrize("query", [scoring.model_leaderboard, rankings.monthly_leaders])
def test_low_cardinality_join_keys_are_salted(spark, odd_dir, spark_settings, query):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    lines = [
        line
        for line in physical_plan(query(spark, odd_dir)).splitlines()
        if not re.search("Project|Filter", line)
    ]
    unaggregated_exchanges = [
        line
        for line, child in pairwise(lines)
        if "Exchange" in line and "partial_" not in child
    ]
    assert unaggregated_exchanges and all(
        "_salt" in line for line in unaggregated_exchanges
    )


@pytest.mark.parametrize(
    "query", [indicators.rsi, rankings.mean_daily_return, models.arima_fit]
)
def test_close_price_queries_prune_other_price_columns(spark, odd_dir, query):
    assert (
        "struct<bar_id:bigint,ticker:string,trade_date:date,close_price:double>"
        in physical_plan(query(spark, odd_dir))
    )


def test_filters_are_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(ticker,zqxfund.us)" in physical_plan(
        panel.select_ticker(spark, odd_dir)
    )
    assert "GreaterThanOrEqual(trade_date,2015-06-16)" in physical_plan(
        panel.recent_years(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        models.linear_predictions,
        models.walk_forward_linear,
        models.arima_forecasts,
        scoring.align_forecast_paths,
        scoring.model_comparison,
        scoring.common_day_comparison,
        strategy.holdout_backtest,
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(
    spark, odd_dir, spark_settings, query
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", physical_plan(query(spark, odd_dir))
    )


def test_deduplicating_hot_key_shuffles_one_row_per_partition(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.enabled": False})
    bars_df = spark.range(0, 1_000_000, 1, 4).select(
        F.col("id").alias("bar_id"),
        F.when(F.col("id") >= 0, "hot").alias("ticker"),
        F.to_date(F.lit("2024-01-02")).alias("trade_date"),
        F.col("id").cast("double").alias("close_price"),
    )
    closes_df = get_valid_closes(bars_df)
    assert [row.close_price for row in closes_df.collect()] == [999_999]
    node = closes_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.metrics().apply("shuffleRecordsWritten").value() == 4


def test_prediction_does_not_shuffle_stored_trees(spark, odd_dir, spark_settings):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    nodes, exchange_outputs = [
        models.stored_forest_predictions(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
    ], []
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        exchange_outputs += (
            [node.output().toString()] if node.nodeName() == "Exchange" else []
        )
    assert exchange_outputs and not any(
        "trees#" in columns for columns in exchange_outputs
    )
