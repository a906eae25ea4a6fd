"""Tests for deduplication, filtering, gap filling and ordering, using hand-computed examples."""

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from tests.helpers import (
    assert_same_rows,
    collect_column,
    day,
    make_df,
    make_panel,
    run_sql,
)
from tickerframe.errors import UnknownTickerError
from tickerframe.operators import gaps
from tickerframe.operators.cleaning import filter_recent_years, select_ticker
from tickerframe.operators.ordering import head_rows
from tickerframe.operators.versions import bars_in_force
from tickerframe.plans.maintain import store_sorted_panel
from tickerframe.queries.panel import approx_panel_coverage

# A weekend separates the third and fourth days, so interpolating by date would give different values.
CLOSES_WITH_GAPS = [None, 10, None, None, 16, None]


def test_deduplication_keeps_latest_bar_even_with_missing_values(spark):
    trade_date = day("2024-01-02")
    rows = [
        (1, "a", trade_date, 5, "X"),
        (3, "a", trade_date, math.nan, None),
        (3, "a", trade_date, math.nan, None),
    ]
    rows += [
        (2, "a", trade_date, 6, "Y"),
        (4, "A", trade_date, 7, "Z"),
        (5, "a", None, 8, "Z"),
    ]
    bars_df = make_df(
        spark,
        rows,
        "bar_id bigint, ticker string, trade_date date, close_price double, venue string",
    )
    assert_same_rows(
        bars_in_force(bars_df),
        [("a", trade_date, 3, None, None), ("A", trade_date, 4, 7.0, "Z")],
    )


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (gaps.interpolate_linear, [None, 10, 12, 14, 16, 16]),
        (gaps.forward_fill, [None, 10, 10, 10, 16, 16]),
        (gaps.backward_fill, [10, 10, 16, 16, 16, None]),
        (gaps.fill_gaps, [10, 10, 12, 14, 16, 16]),
    ],
)
def test_gap_filling_is_per_ticker_and_idempotent(spark, fill, expected):
    filled_df = fill(make_panel(spark, a=CLOSES_WITH_GAPS, b=[None] * 3))
    assert collect_column(filled_df, "close_price", "a") == expected
    assert collect_column(filled_df, "close_price", "b") == [None] * 3
    assert_same_rows(fill(filled_df), filled_df)


def test_fill_gaps_fills_only_selected_columns_and_handles_special_characters(spark):
    panel_df = make_panel(spark, a=CLOSES_WITH_GAPS).selectExpr(
        "*", "close_price AS `adj. close`"
    )
    filled_df = gaps.fill_gaps(panel_df, ["adj. close"])
    assert collect_column(filled_df, "adj. close") == [10, 10, 12, 14, 16, 16]
    assert collect_column(filled_df, "close_price") == CLOSES_WITH_GAPS


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=12),
        min_size=5,
        max_size=20,
    )
)
def test_fill_gaps_matches_pandas(spark, all_closes):
    filled_pdf = gaps.fill_gaps(
        make_panel(spark, **{f"t{n}": closes for n, closes in enumerate(all_closes)})
    ).toPandas()
    for n, closes in enumerate(all_closes):
        expected = pd.Series(closes, dtype=float).interpolate(limit_direction="both")
        actual = (
            filled_pdf[filled_pdf.ticker == f"t{n}"]
            .sort_values("trade_date")
            .close_price
        )
        assert list(actual) == approx(list(expected), abs=1e-6, nan_ok=True)


@pytest.mark.parametrize(
    ("as_of", "years", "first"),
    [
        ("2024-02-29", 10, "2014-02-28"),
        ("2015-03-03", 1, "2014-03-03"),
        ("2099-01-01", None, "2014-02-26"),
    ],
)
def test_filter_recent_years_uses_inclusive_calendar_year_cutoff(
    spark, as_of, years, first
):
    recent_df = filter_recent_years(
        make_panel(spark, start="2014-02-26", a=range(6)), day(as_of), years
    )
    assert collect_column(recent_df, "trade_date")[0] == day(first)


def test_unknown_ticker_error_lists_all_available_tickers(spark):
    tickers = sorted(f"t{n}" for n in range(70))
    with pytest.raises(
        UnknownTickerError, match="'T1' not found. The 70 available tickers"
    ) as exc_info:
        select_ticker(make_panel(spark, **dict.fromkeys(tickers, [1, 2])), "T1")
    assert list(exc_info.value.tickers()) == tickers
    assert exc_info.value.path in str(exc_info.value)
    assert (
        list(pd.read_parquet(exc_info.value.path.removeprefix("file:")).ticker)
        == tickers
    )


def test_head_rows_spans_tickers_in_code_point_order(spark):
    head_df = head_rows(make_panel(spark, a=[4, 5, 6], B=[1, 2, 3]), 5)
    assert (
        collect_column(head_df, "close_price", order="row_no")
        == collect_column(head_df, "row_no", order="row_no")
        == [1, 2, 3, 4, 5]
    )


def test_sorted_panel_has_consecutive_row_numbers_across_files(
    spark, spark_settings, tmp_path
):
    spark_settings(
        {"spark.sql.files.maxRecordsPerFile": 7, "spark.sql.adaptive.enabled": False}
    )
    panel_df = make_panel(spark, b=range(101, 201), A=range(1, 41), a=range(41, 101))
    stored_df = store_sorted_panel(panel_df, str(tmp_path))
    assert len(stored_df.inputFiles()) > 20
    assert collect_column(stored_df, "row_no", order="close_price") == list(
        range(1, 201)
    )
    file_order_pdf = pd.concat(
        pd.read_parquet(path) for path in sorted(tmp_path.rglob("part-*.parquet"))
    )
    assert list(file_order_pdf.close_price) == list(range(1, 201))


def test_approx_coverage_is_close_to_exact_counts(spark, data_dir):
    statement = """
        SELECT coalesce(trade_year, 'all'), count(*), count(DISTINCT ticker)::DOUBLE,
               count(DISTINCT (ticker, trade_date))::DOUBLE
        FROM (SELECT *, strftime(trade_date, '%Y') AS trade_year FROM daily_bars WHERE trade_date IS NOT NULL)
        GROUP BY ROLLUP (trade_year)"""
    estimates = [
        (*row[:2], *map(float, row[2:]))
        for row in approx_panel_coverage(spark, data_dir).collect()
    ]
    assert_same_rows(estimates, run_sql(statement, data_dir), rel=0.03)
