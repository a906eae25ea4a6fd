"""Tests for per-file date format detection. All file contents are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, day, make_df
from tests.test_price_files import files_of, write_texts
from tickerframe.errors import InputError, InvalidDateError
from tickerframe.functions.date_formats import COMMON_DATE_FORMATS, parse_date_strict
from tickerframe.plans.ingest import load_prices, panel_from_files
from tickerframe.sources import price_files
from tickerframe.sources.price_files import FileLayout, find_date_errors, parse_prices
from tickerframe.sources.price_folder import read_price_folder
from tickerframe.sources.stored_table import StoredTable

MIXED_DATE_LAYOUT = FileLayout(date_candidates=COMMON_DATE_FORMATS)

# ticker -> (expected format, is_ambiguous, [(raw Date field, expected date), ...])
CASES = {
    "iso": (
        "yyyy-MM-dd",
        False,
        [
            ("2024-02-29", "2024-02-29"),
            ("2024-03-01", "2024-03-01"),
            ("20240302", None),
        ],
    ),
    "compact": ("yyyyMMdd", False, [('"20240105"', "2024-01-05"), ("20240230", None)]),
    "slashes": ("yyyy/MM/dd", False, [("2024/01/05", "2024-01-05"), ("", None)]),
    "american": (
        "MM/dd/yyyy",
        False,
        [("01/02/2024", "2024-01-02"), ("01/13/2024", "2024-01-13")],
    ),
    "european": (
        "dd/MM/yyyy",
        False,
        [("01/02/2024", "2024-02-01")] * 5 + [("13/02/2024", "2024-02-13")],
    ),
    "either": (
        "MM/dd/yyyy",
        True,
        [("01/02/2024", "2024-01-02"), ("03/04/2024", "2024-03-04")],
    ),
    "tied": ("yyyyMMdd", True, [("05-Jan-2020", None), ("20200106", "2020-01-06")]),
    "named": (
        "dd-MMM-yyyy",
        False,
        [("05-Sep-2020", "2020-09-05"), ("06-SEP-2020", None), ("7-Sep-2020", None)],
    ),
    "none": (None, False, [("soon", None), (" 2024-01-05", None)]),
}
TEXTS = {
    f"{ticker}.txt": "Venue,Date\n"
    + "".join(f"2001-01-01,{field}\n" for field, _ in records)
    for ticker, (_, _, records) in CASES.items()
} | {"broken.txt": "Date\n1,2\n"}
RECORDS = [
    (ticker, n, date_format, is_ambiguous, date and day(date))
    for ticker, (date_format, is_ambiguous, records) in CASES.items()
    for n, (_, date) in enumerate(records, start=1)
]


@pytest.mark.parametrize("source", ["table", "table in pieces", "folder in pieces"])
def test_detects_best_matching_date_format_per_file(
    spark, tmp_path, monkeypatch, caplog, source
):
    if source == "table in pieces":
        monkeypatch.setattr(price_files, "LARGE_FILE_BYTES", 50)
        monkeypatch.setattr(price_files, "RECORDS_PER_PIECE", 1)
    from_folder = source.startswith("folder")
    files = (
        read_price_folder(spark, write_texts(tmp_path / "in", TEXTS), 50)
        if from_folder
        else files_of(spark, TEXTS)
    )
    prices = load_prices(files, f"{tmp_path}/out", MIXED_DATE_LAYOUT)
    assert_same_rows(
        prices.select(
            "ticker", "record_no", "date_format", "is_ambiguous", "trade_date"
        ),
        RECORDS,
    )
    report = StoredTable(spark, f"{tmp_path}/out/date_formats").read()
    assert_same_rows(
        report.select("ticker", "date_format", "is_ambiguous"),
        {(row[0], *row[2:4]) for row in RECORDS},
    )
    assert report.filter("ticker = 'either'").first().leading_formats == [
        "MM/dd/yyyy",
        "dd/MM/yyyy",
    ]
    assert (
        "2 files fit several date formats" in caplog.text
        and "1 malformed" in caplog.text
    )
    expected_keys = {(row[0], row[-1]) for row in RECORDS if row[-1]}
    assert_same_rows(
        panel_from_files(files, MIXED_DATE_LAYOUT).select("ticker", "trade_date"),
        expected_keys,
    )


def test_strict_parsing_accepts_only_dates_that_round_trip(spark):
    fields = [
        "00000101",
        "+20240105",
        "2024015",
        "202401050",
        "２０２４0105",
        "20240105\n",
        "15821010",
        "00010101",
        None,
    ]
    parsed_df = make_df(spark, zip(fields), "field string").select(
        parse_date_strict(F.col("field"), "yyyyMMdd").cast("string")
    )
    assert [date for (date,) in parsed_df.collect()] == [None] * 6 + [
        "1582-10-10",
        "0001-01-01",
        None,
    ]


def test_custom_date_formats_and_strict_validation(spark):
    layout = FileLayout(date_candidates=["d.M.yyyy", "MMMM d, yyyy"])
    files = files_of(
        spark, {"a.txt": "Date\n5.11.2024\n5x11x2024", "b.txt": 'Date\n"March 7, 2024"'}
    )
    dates = parse_prices(files, layout).select("trade_date")
    assert_same_rows(dates, [(day("2024-11-05"),), (None,), (day("2024-03-07"),)])
    with pytest.raises(InvalidDateError, match="5x11x2024"):
        find_date_errors(files, layout, strict=True)
    with pytest.raises(InputError, match="the field yy;"):
        parse_prices(files, FileLayout(date_candidates=["dd/MM/yy"]))
