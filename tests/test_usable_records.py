"""Tests for header layouts and usable records when extra columns are required. All file contents are synthetic."""

import pytest

from tests.helpers import assert_same_rows, day, weekdays
from tests.test_price_files import files_of
from tickerframe.errors import InputError
from tickerframe.plans.usable import prepare_usable_records
from tickerframe.sources import price_files
from tickerframe.sources.file_gaps import count_values, report_gaps

AS_OF = day("2025-01-01")


def make_price_file_text(**extra_columns: str) -> str:
    """Build CSV text with an undated, an out-of-range and a superseded record, plus 60 days (30 for indicator warm-up)."""
    dates = ["", "2001-01-02", "2020-01-01", *weekdays(60)]
    records = [
        [str(date), "1,1,1", str(10 + n * n % 7), "100,X", *extra_columns.values()]
        for n, date in enumerate(dates)
    ]
    return "\n".join(
        map(
            ",".join,
            [["Date,Open,High,Low,Close,Volume,Venue", *extra_columns], *records],
        )
    )


@pytest.fixture
def files(spark):
    extra_columns = {
        "full": {"A": "1", "B": "x"},
        "part": {"B": "2"},
        "hollow": {"B": "3", "A": "NA"},
    }
    return files_of(
        spark,
        {
            f"{ticker}.txt": make_price_file_text(**columns)
            for ticker, columns in extra_columns.items()
        }
        | {"bad.txt": "Day,C\n"},
    )


def test_every_record_is_accounted_for_in_both_scopes(files, tmp_path):
    result = prepare_usable_records(files, AS_OF, str(tmp_path), "folder")
    usable_counts = {("full", "file"): 30, ("full", "folder"): 30, ("part", "file"): 30}
    keys = [
        (ticker, scope)
        for ticker in ("full", "part", "hollow")
        for scope in ("file", "folder")
    ]
    expected = [
        (
            *key,
            63,
            1,
            1,
            1,
            30,
            30 - usable_counts.get(key, 0),
            usable_counts.get(key, 0),
        )
        for key in keys
    ]
    assert_same_rows(result.accounting, expected)
    rows = result.usable_rows.collect()
    assert len(rows) == 30 and {
        (row.ticker, row.further_columns["B"].text_value) for row in rows
    } == {("full", "x")}
    with pytest.raises(InputError, match="file or folder"):
        prepare_usable_records(files, AS_OF, str(tmp_path), "all")


def test_record_counts_are_unchanged_when_file_is_chunked(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(price_files, "LARGE_FILE_BYTES", 100)
    monkeypatch.setattr(price_files, "RECORDS_PER_PIECE", 4)
    files = files_of(
        spark,
        {
            "large.txt": make_price_file_text(),
            "undated.txt": "Date,Close\n,1\nsoon,2\n",
        },
    )
    accounting = prepare_usable_records(files, AS_OF, str(tmp_path)).accounting.filter(
        "column_scope = 'file'"
    )
    assert_same_rows(
        accounting,
        [
            ("large", "file", 63, 1, 1, 1, 30, 0, 30),
            ("undated", "file", 2, 2, 0, 0, 0, 0, 0),
        ],
    )


def test_gap_report_grows_linearly_with_file_specific_columns(spark):
    contents = {f"t{n}.txt": f"Date,Close,Own{n}\nx,1,\ny,,2\n" for n in range(300)} | {
        "twin.txt": "Own0,Date,Close\n"
    }
    report = report_gaps(count_values(files_of(spark, contents)))
    assert [
        df.count() for df in (*vars(report).values(), report.column_coverage())
    ] == [300, 301, 600, 301]
    assert report.header_layouts.filter("n_files = 2").first()[1:] == (
        ["Close", "Own0"],
        2,
        2,
    )
    assert report.column_coverage().filter("column_name = 'Own0'").first() == (
        "Own0",
        1,
        2,
        598,
        599,
    )
    expected = [("t7", f"Own{n}", 2, 2 - (n == 7)) for n in range(300)] + [
        ("t7", "Close", 2, 1)
    ]
    assert_same_rows(report.of_ticker("t7"), expected)
    assert report.of_ticker("absent").isEmpty()
