"""Bucketed tables avoid shuffles in per-ticker operations and let lookups skip most of the data."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, day, count_scanned_rows
from tests.test_physical_plans import physical_plan
from tickerframe.models.linear import fit_linear, predict_linear
from tickerframe.operators.cleaning import filter_by_tickers, select_ticker
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.samples import chronological_split
from tickerframe.plans import maintain
from tickerframe.queries import inputs, models
from tickerframe.schemas import BAR_NUMERIC_COLUMNS
from tickerframe.sources.stored_table import StoredTable
from tickerframe.sources.ticker_table import TickerTable

DAYS = 500


def make_synthetic_panel(spark, n_tickers: int):
    return spark.range(n_tickers * DAYS).selectExpr(
        f"concat('t', id % {n_tickers}) AS ticker",
        f"date_add('2020-01-01', int(id div {n_tickers})) AS trade_date",
        *[f"double(id) AS {name}" for name in BAR_NUMERIC_COLUMNS],
        "'X' AS venue",
    )


def test_ticker_lookup_and_small_merge_scan_few_rows(spark, tmp_path):
    table = maintain.panel_table(spark, str(tmp_path))
    panel = make_synthetic_panel(spark, 600)
    maintain.initialize_panel(table, panel)
    updates = panel.filter("close_price < 3").withColumns(
        {"update_id": F.lit(1), "close_price": F.lit(-1.0)}
    )
    assert (
        3 * DAYS
        <= count_scanned_rows(
            spark, lambda: maintain.merge_updates(table, updates), "/panel/"
        )
        < 30 * DAYS
    )

    ticker_df = select_ticker(maintain.panel_table(spark, str(tmp_path)).read(), "t1")
    assert DAYS <= count_scanned_rows(spark, ticker_df.collect, "/panel/") < 10 * DAYS
    assert sorted(row.close_price for row in ticker_df.collect()) == [
        -1,
        *range(601, 600 * DAYS, 600),
    ]


@pytest.mark.parametrize("most_listed", [1, 100])
def test_ticker_filter_uses_join_above_in_list_limit(spark, most_listed):
    panel = make_synthetic_panel(spark, 5)
    filtered_df = filter_by_tickers(panel, make_synthetic_panel(spark, 2), most_listed)
    assert ("Join" in physical_plan(filtered_df)) == (most_listed == 1)
    assert_same_rows(filtered_df, panel.filter("ticker < 't2'"))
    assert filter_by_tickers(panel, panel.limit(0), most_listed).isEmpty()


def test_unbucketed_and_empty_tables_support_read_and_upsert(spark, tmp_path):
    panel = make_synthetic_panel(spark, 3)
    StoredTable(spark, f"{tmp_path}/plain").write(panel.filter("ticker != 't0'"))
    assert (
        TickerTable(spark, f"{tmp_path}/empty", buckets=2)
        .write(panel.limit(0))
        .isEmpty()
    )
    for name, updates in (("plain", panel.filter("ticker != 't1'")), ("empty", panel)):
        table = TickerTable(spark, f"{tmp_path}/{name}")
        table.upsert(updates)
        assert_same_rows(chronological_split(table.read()), chronological_split(panel))


def test_stored_and_computed_features_produce_same_fits(spark, data_dir):
    assert_same_rows(
        models.stored_feature_fits(spark, data_dir),
        fit_linear(inputs.read_split_features(spark, data_dir)),
    )
