"""Tests for indicators, rankings and samples against hand-computed values."""

import numpy as np
import pytest
from pytest import approx

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    day,
    make_panel,
)
from tests.odd_tables import walk
from tickerframe.errors import InputError
from tickerframe.operators import indicators, rankings, samples
from tickerframe.operators.cleaning import drop_incomplete_rows

PRICE_PATTERNS = {
    "ramp": range(1, 41),
    "fall": range(40, 0, -1),
    "flat": [50.1] * 40,
    "zig": [100 + step // 2 + 2 * (step % 2) for step in range(40)],
}


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(
        indicators.with_indicators(make_panel(spark, **PRICE_PATTERNS)).toArrow()
    )


@pytest.mark.parametrize(
    ("name", "first_row", "first_values"),
    [
        ("daily_return", 2, (1, -0.025, 0, 0.02)),
        ("ma_7", 7, (4, 37, 50.1, 102.142857)),
        ("volume_ratio", 10, (1, 1, 1, 1)),
        ("rsi", 14, (100, 0, None, 70)),
        ("bb_width", 20, (23.664319, 23.664319, 0, 12.481565)),
        ("ma_30", 30, (15.5, 25.5, 50.1, 108)),
        ("volatility_30", 31, (0.192994, 0.018350, 0, 0.014207)),
    ],
)
def test_indicator_is_null_until_window_is_full(
    features, name, first_row, first_values
):
    for ticker, value in zip(PRICE_PATTERNS, first_values, strict=True):
        assert collect_column(features, name, ticker)[:first_row] == approx(
            [None] * (first_row - 1) + [value], abs=1e-6
        )


def test_warm_up_rows_and_flat_windows_are_incomplete(features):
    counts = drop_incomplete_rows(features).groupBy("ticker").count()
    assert dict(counts.collect()) == {"ramp": 10, "fall": 10, "zig": 10}


def test_constant_window_has_exactly_zero_stddev_after_spike(spark):
    last_row = (
        indicators.with_indicators(make_panel(spark, a=[0.1, 9e8] + [12.24] * 31))
        .orderBy("trade_date")
        .tail(1)[0]
    )
    assert (
        last_row.bb_width,
        last_row.volatility_30,
        last_row.daily_return,
        last_row.rsi,
    ) == (0, 0, 0, None)


def test_null_close_propagates_only_to_windows_containing_it(spark):
    averages = indicators.with_moving_averages(
        make_panel(spark, a=[1, 2, 3, None, 5, 6, 7]), [1, 3]
    )
    assert collect_column(averages, "ma_3") == [None, None, 2, None, None, None, 6]
    assert collect_column(averages, "ma_1") == collect_column(averages, "close_price")


def test_with_indicators_matches_chained_transforms(spark, features):
    chained = (
        make_panel(spark, **PRICE_PATTERNS)
        .transform(indicators.with_daily_return)
        .transform(indicators.with_moving_averages)
        .transform(indicators.with_volatility)
        .transform(indicators.with_rsi)
        .transform(indicators.with_bollinger_bands)
        .transform(indicators.with_volume_ratio)
    )
    assert_same_rows(chained.select(features.columns), features, rel=0, abs=0)


def test_reapplying_indicators_overwrites_existing_columns(features):
    assert_same_rows(indicators.with_indicators(features), features)
    assert indicators.with_bollinger_bands(features, 5).columns.count("bb_width") == 1


def test_cutoff_applies_after_gap_filling_and_before_indicators(spark):
    features_df = indicators.build_technical_features(
        make_panel(spark, a=[None, 10, None, None, 16, None]), day("2030-01-03")
    )
    assert collect_column(features_df, "close_price") == [12, 14, 16, 16]
    assert collect_column(features_df, "daily_return") == approx(
        [None, 1 / 6, 1 / 7, 0]
    )


def test_rankings_and_tie_breaking(spark):
    closes = {
        "c": [100, 110, 121, 121],
        "a": [10, 11, 12.1, 12.1],
        "b": [100, 100, 120, 96],
        "lone": [1],
    }
    returns = rankings.compute_gap_filled_returns(
        make_panel(spark, start="2020-01-30", **closes)
    )
    assert_same_rows(rankings.highest_mean_return(returns), [("a", 0.2 / 3)])
    assert_same_rows(
        rankings.most_volatile_month(returns), [("b", "2020-02", 0.08**0.5)]
    )
    assert_same_rows(
        rankings.monthly_leaders(returns), [("2020-02", 3, "a", 0.05, "b", 0.08**0.5)]
    )


def test_rankings_are_empty_without_returns(spark):
    returns = rankings.compute_gap_filled_returns(
        make_panel(spark, lone=[1], zero=[0, 0, 0])
    )
    assert (
        rankings.highest_mean_return(returns).isEmpty()
        and rankings.most_volatile_month(returns).isEmpty()
    )


def test_split_sizes_and_sample_counts(spark):
    panel = make_panel(
        spark, **{str(n): range(1, n + 1) for n in (1, 7, 10, 25, 26)}
    ).selectExpr("*", "1D AS rsi")
    split_df = samples.chronological_split(panel)

    def count_by_split(df):
        counts = collect_by_key(
            df.groupBy("ticker")
            .pivot("split_name", ["train", "test"])
            .count()
            .fillna(0),
            "ticker",
        )
        return {int(ticker): row[1:] for ticker, row in counts.items()}

    assert count_by_split(split_df) == {
        1: (0, 1),
        7: (5, 2),
        10: (8, 2),
        25: (20, 5),
        26: (20, 6),
    }
    assert count_by_split(samples.build_lag_samples(split_df)) == {
        10: (3, 0),
        25: (15, 0),
        26: (15, 1),
    }
    assert count_by_split(samples.build_next_close_samples(split_df)) == {
        7: (4, 1),
        10: (7, 1),
        25: (19, 4),
        26: (19, 5),
    }


def test_samples_use_available_features_in_canonical_order(spark):
    split_df = samples.chronological_split(
        make_panel(spark, a=walk(np.random.default_rng(0), 9))
    )
    labelled_df = samples.build_next_close_samples(
        split_df.selectExpr("*", "1D AS volatility_30", "2D AS ma_7", "3D AS other")
    )
    assert labelled_df.columns[3:-2] == ["ma_7", "volatility_30"]
    with pytest.raises(InputError, match="none of the features"):
        samples.build_next_close_samples(split_df)
