"""Tests for validating and parsing price files from a table or a folder on disk. All file contents are synthetic."""

import csv
import io
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    day,
    make_df,
    count_scanned_rows,
    run_sql,
)
from tickerframe.errors import InvalidDateError, NoPriceFilesError
from tickerframe.plans.ingest import load_prices, prepare_features
from tickerframe.queries.catalog import all_queries, all_statements
from tickerframe.sources import price_files
from tickerframe.sources.file_gaps import missing_values
from tickerframe.sources.price_files import (
    FileLayout,
    audit_files,
    find_date_errors,
    parse_prices,
)
from tickerframe.sources.price_folder import read_price_folder
from tickerframe.sources.stored_table import StoredTable
from tickerframe.sources.tables import read_table


def files_of(spark, texts: dict):
    return make_df(spark, texts.items(), "file_path string, file_text string")


def write_folder(folder: Path, data_dir: str) -> str:
    """Write each row of the price files table to disk, using invalid UTF-8 bytes for unreadable files."""
    for file in pq.read_table(f"{data_dir}/price_files.parquet").to_pylist():
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"\xff\xfe" if file["file_text"] is None else file["file_text"].encode()
        )
    return str(folder)


def write_texts(folder: Path, texts: dict) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_folder_with_bad_files(folder: Path) -> str:
    """Write a valid file, a file with a colon in its name, and a circular symlink that cannot be opened."""
    write_texts(
        folder,
        dict.fromkeys(("good.txt", "NYSE:IBM.txt"), "Date,Close\n2024-01-02,1\n"),
    )
    (folder / "damaged.txt").symlink_to("damaged.txt")
    return str(folder)


def test_audit_files_assigns_status_per_failure_type(spark, odd_dir):
    statuses = {
        row.file_path: row.status
        for row in audit_files(read_table(spark, odd_dir, "price_files")).collect()
    }
    assert {path: status for path, status in statuses.items() if status != "ok"} == {
        **dict.fromkeys(
            (
                ".hidden.txt",
                ".txt",
                "old/nested.txt",
                "upper.TXT",
                "a.csv",
                "a.txt.bak",
            ),
            "ignored",
        ),
        "unreadable.txt": "unreadable",
        **dict.fromkeys(("empty.txt", "blank lines.txt"), "empty"),
        **dict.fromkeys(("prose.txt", "semicolons.txt", "lower case.txt"), "no_date"),
        **dict.fromkeys(("long record.txt", "open quote.txt"), "malformed"),
    }


def test_fields_are_mapped_by_header_name_and_parsed_strictly(spark, odd_dir):
    rows = collect_by_key(
        parse_prices(read_table(spark, odd_dir, "price_files")), "ticker", "record_no"
    )
    assert rows["reordered", 1][2:] == (
        day("2024-01-03"),
        None,
        None,
        None,
        5.1,
        7,
        None,
        {"OpenInt": "0"},
    )
    assert rows["reordered", 2].close_price == 12.5
    assert rows["quoted", 1][6:] == (None, None, 'A "B"', {"Remark": "x,\ny"})
    assert rows["quoted", 2][6:] == (0.5, None, "NA", {"Remark": None})
    assert (
        rows["equal names", 1].close_price,
        rows["equal names", 1].other_columns,
    ) == (1, {"close": "4"})
    assert rows["bad numbers", 1][3:9] == (None,) * 6
    assert rows["bad numbers", 2][3:9] == (5, 0, None, None, None, '5" disk')
    assert [rows["bad dates", record_no].trade_date for record_no in range(1, 9)] == [
        None
    ] * 8


def test_parsing_matches_stdlib_csv_on_random_text(spark):
    rng = np.random.default_rng(0)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        ',"x,""y""\n",',
        ',"",',
        ',"\r\n"\n',
        'b"c',
        '"',
    ]
    texts = {
        f"{n}.txt": "Date,Venue,B,C,D,E\n" + "".join(rng.choice(fragments, 12))
        for n in range(3000)
    }
    expected = {}
    for path, text in texts.items():
        # Append a sentinel line to detect unclosed quotes, which consume it as part of the field.
        *records, last_record = [
            record
            for record in csv.reader(io.StringIO(f"{text}\nend", newline=""))
            if record
        ]
        if last_record == ["end"] and max(map(len, records)) == 6:
            for record_no, record in enumerate(records[1:], start=1):
                expected[path[:-4], record_no] = [
                    field or None for field in (record + [""] * 6)[1:6]
                ]
    rows = collect_by_key(parse_prices(files_of(spark, texts)), "ticker", "record_no")
    assert len(expected) > 500
    assert {
        key: [row.venue, *map(row.other_columns.get, "BCDE")]
        for key, row in rows.items()
    } == expected


def test_long_files_and_fields_are_not_truncated(spark):
    remark = '""x,\r' * 100_000
    files_df = files_of(
        spark,
        {
            "a.txt": f'Date,Remark\n2024-01-02,"{remark}"\n'
            + "2024-01-03,\r\n" * 100_000
        },
    )
    assert audit_files(files_df).first()[2:] == ("ok", 2, 100_001)
    assert parse_prices(files_df).first().other_columns["Remark"] == remark.replace(
        '""', '"'
    )


@pytest.mark.parametrize(
    ("name", "records_per_piece"),
    [
        ("load_price_files", 1),
        ("load_price_files", 7),
        ("file_date_check", 2),
        ("file_missing_values", 2),
        ("prepare_features_from_files", 2),
        ("explore_price_files", 3),
        ("stream_price_files", 7),
    ],
)
def test_chunking_files_does_not_change_results(
    spark, odd_dir, monkeypatch, name, records_per_piece
):
    monkeypatch.setattr(price_files, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(price_files, "RECORDS_PER_PIECE", records_per_piece)
    assert_same_rows(
        all_queries()[name](spark, odd_dir), run_sql(all_statements()[name], odd_dir)
    )


def test_large_file_is_parsed_in_parallel_to_avoid_skew(spark):
    files_df = files_of(
        spark,
        {
            "hot.txt": "Date,Close\n" + "2024-01-02,1\n" * 400_000,
            "cold.txt": "Date\n2024-01-02",
        },
    )
    partition_counts = (
        parse_prices(price_files.repartition_for_parsing(files_df))
        .groupBy("ticker", F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(n_rows for *_, n_rows in partition_counts) == 400_001
    assert sum(row.ticker == "hot" for row in partition_counts) == min(
        spark.sparkContext.defaultParallelism, 82
    )


def test_absent_column_counts_as_missing_in_every_row(spark):
    files_df = files_of(
        spark,
        {
            "a.txt": "Date,Close\nx,1\ny,NA\nz\n",
            "b.txt": "Extra,Date\n",
            "c.txt": "Lost\n",
        },
    )
    assert_same_rows(
        missing_values(files_df), [("a", "Close", 3, 2), ("a", "Extra", 3, 3)]
    )


def test_strict_mode_rejects_invalid_dates_but_allows_missing_dates(spark, tmp_path):
    assert (
        find_date_errors(
            files_of(spark, {"a.txt": "Date,Close\n,1\n"}), strict=True
        ).count()
        == 1
    )
    with pytest.raises(InvalidDateError, match="Record 2 of ticker 'a'.*2023-02-29"):
        load_prices(
            files_of(spark, {"a.txt": "Date\n2024-02-29\n2023-02-29"}),
            str(tmp_path),
            strict_dates=True,
        )
    assert not StoredTable(spark, f"{tmp_path}/prices").exists()


def test_prepare_features_supports_custom_date_format_and_extra_numeric_columns(
    spark, tmp_path
):
    files_df = files_of(
        spark,
        {
            "a.txt": "Date,Close,OpenInt\n04.01.2024,3,30\n02.01.2024,1,10\n03.01.2024,2,\n"
        },
    )
    layout = FileLayout("dd.MM.yyyy", {"OpenInt": "open_interest"})
    features_df = prepare_features(
        files_df, day("2025-01-01"), str(tmp_path), layout=layout
    )
    expected = [
        (day("2024-01-02"), 10.0),
        (day("2024-01-03"), 20.0),
        (day("2024-01-04"), 30.0),
    ]
    assert_same_rows(features_df.select("trade_date", "open_interest"), expected)


def test_load_prices_reports_skipped_files_and_stores_extra_columns(
    spark, tmp_path, caplog
):
    texts = {
        "a.txt": "Date,OpenInt\n2024-01-02,7\n",
        "b.txt": "Day\n",
        "c.txt": None,
        "d.csv": "",
    }
    load_prices(files_of(spark, texts), str(tmp_path))
    assert StoredTable(spark, f"{tmp_path}/prices").read().first().other_columns == {
        "OpenInt": "7"
    }
    skipped_df = StoredTable(spark, f"{tmp_path}/skipped_files").read()
    assert_same_rows(
        skipped_df, [("b.txt", "b", "no_date"), ("c.txt", "c", "unreadable")]
    )
    assert "1 unreadable, 1 no_date" in caplog.text


@pytest.mark.parametrize(
    ("texts", "message"),
    [
        ({}, "No file is named"),
        ({"a.csv": "Date\n"}, "No file is named"),
        ({"a.txt": ""}, "loads: 1 empty"),
    ],
)
def test_load_prices_raises_without_loadable_files(spark, tmp_path, texts, message):
    (folder := tmp_path / "files").mkdir()
    for name, text in texts.items():
        (folder / name).write_text(text)
    for files_df in (files_of(spark, texts), read_price_folder(spark, str(folder))):
        with pytest.raises(NoPriceFilesError, match=message):
            load_prices(files_df, f"{tmp_path}/out")


def test_missing_folder_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(NoPriceFilesError, match="does not exist"):
        read_price_folder(spark, f"{tmp_path}/nowhere")


def test_folder_source_matches_table_source(spark, data_dir, tmp_path):
    table_df = read_table(spark, data_dir, "price_files")
    folder_df = read_price_folder(
        spark, write_folder(tmp_path / "prices [new] 100%", data_dir)
    )
    assert_same_rows(audit_files(folder_df), audit_files(table_df))
    assert_same_rows(
        load_prices(folder_df, f"{tmp_path}/out {{1}}"), parse_prices(table_df)
    )


def test_load_prices_skips_unreadable_files_and_handles_special_characters(
    spark, tmp_path
):
    files_df = read_price_folder(spark, write_folder_with_bad_files(tmp_path / "files"))
    assert_same_rows(
        load_prices(files_df, f"{tmp_path}/out").select("ticker"),
        [("good",), ("NYSE:IBM",)],
    )
    skipped_df = StoredTable(spark, f"{tmp_path}/out/skipped_files").read()
    assert_same_rows(skipped_df, [("damaged.txt", "damaged", "unreadable")])


@pytest.mark.parametrize("name", ["load_price_files", "explore_price_files"])
def test_job_scans_text_twice_even_with_large_file(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(price_files, "LARGE_FILE_BYTES", 10_000)
    n_files = read_table(spark, odd_dir, "price_files").count()
    assert (
        count_scanned_rows(
            spark, lambda: all_queries()[name](spark, odd_dir), "price_files.parquet"
        )
        == 2 * n_files
    )


def test_subfolders_are_ignored_even_if_named_like_partitions(spark, tmp_path):
    for path in ("a.txt", "year=2024/b.txt", "old/a.txt", "old/deep=1/c.txt"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text("Date\n2024-01-02\n")
    assert [
        row.ticker
        for row in parse_prices(read_price_folder(spark, str(tmp_path))).collect()
    ] == ["a"]
