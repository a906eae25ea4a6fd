"""Tests for extra (undeclared) columns in feature preparation and for exploration reports, using synthetic files."""

import csv
import io
import re

import pandas as pd
import pyarrow.parquet as pq

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    collect_column,
    day,
    run_sql,
    weekdays,
)
from tests.test_price_files import files_of
from tickerframe.operators.further_columns import explode_extra_columns
from tickerframe.plans.explore import explore
from tickerframe.plans.ingest import prepare_features
from tickerframe.queries import files, files_sql, inputs
from tickerframe.sources.price_files import FILE_COLUMNS, MISSING_MARKERS


def test_extra_column_types_are_inferred_per_file(spark, tmp_path):
    texts = {
        "a.txt": "Date,X,Note,Void\n2010-01-04,10,old,\n2024-01-02,oops,,\n2024-01-02,NA,,\n2024-01-03,30, new ,null\n",
        "b.txt": "X,Date\n,2024-01-02\n1,2024-01-03\n3.1K,2024-01-04\nbad,date\n",
        "c.txt": "Date,Close\n2024-01-02,1\n",
    }
    features = prepare_features(
        files_of(spark, texts), day("2025-01-01"), str(tmp_path)
    )
    jan_2, jan_3, jan_4 = weekdays(3, "2024-01-02")
    expected = [
        *[
            ("a", jan_2, "X", 20.0, None),
            ("a", jan_2, "Note", None, "old"),
            ("a", jan_2, "Void", None, None),
        ],
        *[
            ("a", jan_3, "X", 30.0, None),
            ("a", jan_3, "Note", None, " new "),
            ("a", jan_3, "Void", None, None),
        ],
        *[
            ("b", jan_2, "X", None, "1"),
            ("b", jan_3, "X", None, "1"),
            ("b", jan_4, "X", None, "3.1K"),
        ],
    ]
    assert_same_rows(explode_extra_columns(features), expected)
    assert (
        collect_by_key(features, "ticker", "trade_date")["c", jan_2].further_columns
        == {}
    )


def test_extra_columns_do_not_affect_features(spark, odd_dir, tmp_path):
    features = prepare_features(
        inputs.files(spark, odd_dir), inputs.AS_OF, str(tmp_path)
    )
    assert_same_rows(
        features.drop("further_columns"),
        run_sql(files_sql.PREPARE_FEATURES_FROM_FILES, odd_dir),
    )


def test_query_matches_per_file_gap_filling(spark, data_dir):
    audit = run_sql(files_sql.AUDIT_PRICE_FILES, data_dir).to_pylist()
    loadable_paths = {row["file_path"] for row in audit if row["n_records"]}
    last_records_sql = f"SELECT ticker, trade_date, max(record_no) AS n FROM ({files_sql.LOAD_PRICE_FILES}) GROUP BY ALL"
    deduped = (
        run_sql(last_records_sql, data_dir)
        .drop_null()
        .to_pandas()
        .sort_values("trade_date")
    )
    expected = []
    for file in pq.read_table(f"{data_dir}/price_files.parquet").to_pylist():
        if file["file_path"] not in loadable_paths:
            continue
        ticker = file["file_path"][:-4]
        text = file["file_text"].removeprefix("\ufeff")
        records, ticker_rows = (
            list(filter(None, csv.reader(io.StringIO(text, newline="")))),
            deduped[deduped.ticker == ticker],
        )
        for name in set(records[0]) - {"", *FILE_COLUMNS}:
            fields = [
                "".join(records[n][records[0].index(name) :][:1]) for n in ticker_rows.n
            ]
            values = pd.Series(
                [None if field in MISSING_MARKERS else field for field in fields],
                dtype="string",
            )
            is_numeric = all(
                re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", v)
                for v in values.dropna()
            )
            filled = (
                (values.astype("Float64").interpolate() if is_numeric else values)
                .ffill()
                .bfill()
            )
            for date, value in zip(
                ticker_rows.trade_date,
                filled.to_numpy(object, na_value=None),
                strict=True,
            ):
                if date >= day("2015-06-16"):
                    expected.append(
                        (
                            ticker,
                            date,
                            name,
                            *((value, None) if is_numeric else (None, value)),
                        )
                    )
    assert_same_rows(files.prepare_further_columns(spark, data_dir), expected)


def test_exploration_reports(spark, tmp_path):
    records = [
        f"{date},{'' if n == 1 else 10 + n},{'NA' if n == 2 else 5 * n}"
        for n, date in enumerate(weekdays(12))
    ]
    csv_text = "\n".join(["Date,Close,OpenInt", *records])
    texts = {
        "a.txt": csv_text,
        "b.txt": csv_text.replace("OpenInt", "Volume"),
        "c.txt": "",
    }
    reports = explore(files_of(spark, texts), day("2025-01-01"), str(tmp_path))

    assert_same_rows(reports.skipped_files, [("c.txt", "c", "empty")])
    missing_counts = {"a": (1, 1, 12), "b": (1, 12, 1)}
    column_names = ("Close", "OpenInt", "Volume")
    expected_missing = [
        (t, name, 12, missing_counts[t][n])
        for t in "ab"
        for n, name in enumerate(column_names)
    ]
    assert_same_rows(
        reports.of_ticker("a").union(reports.of_ticker("b")), expected_missing
    )
    assert_same_rows(
        reports.missing_values, [row for row in expected_missing if row[3] < 12]
    )
    preview_df = reports.first_rows_per_ticker
    assert collect_column(preview_df, "close_price", "a") == [10, 11, 12, 13, 14]
    assert collect_column(preview_df, "volume", "b") == [0, 5, 10, 15, 20]
    assert [
        extras["OpenInt"].number_value
        for extras in collect_column(preview_df, "further_columns", "a")
    ] == [0, 5, 10, 15, 20]
    assert (
        collect_column(reports.first_rows, "ticker", order="row_no")
        == ["a"] * 12 + ["b"] * 3
    )
    assert collect_column(reports.first_rows, "ma_7", "a") == [None] * 6 + [
        13,
        14,
        15,
        16,
        17,
        18,
    ]
