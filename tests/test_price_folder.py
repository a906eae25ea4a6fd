"""Tests comparing byte-range reads of folders on disk with whole-file reads. All file contents are synthetic."""

import os
import uuid

import numpy as np
import pytest
from pyarrow import fs
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_sql
from tests.test_price_files import files_of, write_folder, write_texts
from tickerframe.errors import InputError
from tickerframe.plans.ingest import load_prices, get_loadable_files, prepare_features
from tickerframe.queries import files_sql, inputs, streams_sql
from tickerframe.session import get_shared_dir
from tickerframe.sources import record_ranges
from tickerframe.sources.filesystem import size_in_bytes
from tickerframe.sources.price_files import (
    audit_files,
    repartition_for_parsing,
    parse_prices,
)
from tickerframe.sources.price_folder import (
    list_folder,
    execute_read_plan,
    read_price_folder,
)
from tickerframe.sources.stored_table import StoredTable
from tickerframe.sources.task_files import TaskFolder
from tickerframe.streaming.files import PriceFileLoader


@pytest.mark.parametrize("split_bytes", [1, 7, 30])
def test_split_reads_match_whole_file_statuses_and_records(
    spark, tmp_path, split_bytes
):
    rng = np.random.default_rng(split_bytes)
    headers = [
        "Date,Venue,B,C,D,E\n",
        '﻿"B\n,",Venue,"Date",C,D,E\r\n',
        "\n\r\nVenue,B,C,D,E,Date\n",
        "Day,B\n",
    ]
    fragments = [
        "a",
        "é",
        " ",
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        ',"x,""y""\n",',
        ',"",',
        ',"\r\n\n"\n',
        'b"c',
        '"',
    ]
    texts = {
        f"{n}.txt": headers[n % 7 % 4] + "".join(rng.choice(fragments, n % 30))
        for n in range(900)
    }
    texts |= {
        "blank.txt": "\r\n" * 30,
        "header.txt": "Date" + "\n" * 50,
        "open.txt": 'Date,"B\n' + "1,2\n" * 20,
    }
    folder_df = read_price_folder(spark, write_texts(tmp_path, texts), split_bytes)
    table_df = files_of(spark, texts)
    expected_audit = audit_files(table_df).collect()
    assert {row.status for row in expected_audit} == {
        "ok",
        "malformed",
        "no_date",
        "empty",
    }
    assert_same_rows(audit_files(folder_df), expected_audit)
    assert_same_rows(parse_prices(folder_df), parse_prices(table_df))


def test_split_reads_do_not_change_end_to_end_results(spark, odd_dir, tmp_path):
    folder = write_folder(tmp_path / "files", odd_dir)
    features_df = prepare_features(
        read_price_folder(spark, folder, 20), inputs.AS_OF, f"{tmp_path}/out"
    )
    assert_same_rows(
        features_df.drop("further_columns"),
        run_sql(files_sql.PREPARE_FEATURES_FROM_FILES, odd_dir),
    )
    skipped_sql = f"SELECT file_path, ticker, status FROM ({files_sql.AUDIT_PRICE_FILES}) WHERE n_columns IS NULL"
    skipped_df = StoredTable(spark, f"{tmp_path}/out/skipped_files").read()
    assert_same_rows(
        skipped_df, run_sql(f"{skipped_sql} AND status <> 'ignored'", odd_dir)
    )
    loader = PriceFileLoader(spark, f"{tmp_path}/job")
    assert_same_rows(
        loader.catch_up(loader.watch(folder, 200)),
        run_sql(streams_sql.STREAM_PRICE_FILES, odd_dir),
    )


def test_large_file_is_split_across_tasks_without_copying_or_shuffling_text(
    spark, tmp_path
):
    text = "Date,Venue\n" + "".join(
        f"2024-01-02,{uuid.uuid4()}\n" for _ in range(20_000)
    )
    folder = write_texts(tmp_path / "in", {"a.txt": text})
    bytes_before = size_in_bytes(spark, get_shared_dir(spark))
    partitioned_df = repartition_for_parsing(
        get_loadable_files(read_price_folder(spark, folder, 10_000), f"{tmp_path}/out")
    )
    chunks = partitioned_df.select(
        F.spark_partition_id().alias("task"), F.length("file_text").alias("size")
    ).collect()
    assert max(row.size for row in chunks) < 10_100
    assert len({row.task for row in chunks}) == min(
        spark.sparkContext.defaultParallelism, len(chunks)
    )
    assert size_in_bytes(spark, get_shared_dir(spark)) - bytes_before < len(text) / 10
    assert (
        "Exchange"
        not in partitioned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("MapInArrow")[0]
    )


def write_nested_files(folder) -> list[tuple]:
    """Write files at three directory depths and return the expected listing."""
    paths = [
        f"{parent}{n} é.txt"
        for parent in ("", "old/", "old/older/", "other/")
        for n in range(60)
    ]
    for size, path in enumerate(paths):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(b"x" * size)
    (folder / "nothing").mkdir()
    return [
        (path, size, (folder / path).stat().st_mtime_ns // 1000)
        for size, path in enumerate(paths)
    ]


def test_list_folder_parallelizes_metadata_lookups(spark, tmp_path):
    expected = [
        *write_nested_files(tmp_path),
        ("broken.txt", None, None),
        ("?.txt", None, None),
        ("?/a.txt", None, None),
    ]
    (tmp_path / "broken.txt").symlink_to(tmp_path / "nowhere")
    non_utf8_name = os.fsdecode(b"\xff")
    (tmp_path / non_utf8_name).mkdir()
    for name in (f"{non_utf8_name}.txt", f"{non_utf8_name}/a.txt"):
        (tmp_path / name).touch()
    listing = (
        list_folder(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:3] for row in listing], expected)
    assert len({row.task for row in listing}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_object_store_is_listed_per_subfolder(tmp_path):
    expected = write_nested_files(tmp_path / "bucket")
    folder = TaskFolder(tmp_path.as_uri())
    # Simulate an object store with a non-local filesystem whose paths start with a bucket name.
    folder.filesystem, folder.root = (
        fs.SubTreeFileSystem(str(tmp_path), folder.filesystem),
        "bucket/",
    )
    listing = [
        tuple(file.values())
        for entry in folder.entries()
        for file in folder.files_of(entry)
    ]
    assert_same_rows(listing, expected)
    deleted_entry = {"name": b"gone", "is_folder": True}
    assert [
        *folder.files_of(deleted_entry),
        *TaskFolder(tmp_path.as_uri()).files_of(deleted_entry),
    ] == []


def test_reads_byte_range_at_offset_beyond_4_gib(spark, tmp_path):
    start, record = 5 * 2**30, b"2024-01-02,7\n"
    # The file is sparse, so the gap between the header and the record uses no disk space.
    with open(tmp_path / "vast.txt", "wb") as file:
        file.write(b"Date,Close\n")
        file.seek(start)
        file.write(record)
    byte_range = {
        "header_end": 11,
        "start": start,
        "end": start + len(record),
        "records_before": 2**32,
    }
    byte_range["is_malformed"] = False
    read_plan_df = list_folder(spark, str(tmp_path)).withColumns(
        {name: F.lit(value) for name, value in byte_range.items()}
    )
    prices_df = parse_prices(execute_read_plan(read_plan_df, str(tmp_path), tasks=1))
    assert_same_rows(prices_df.select("record_no", "close_price"), [(2**32 + 1, 7.0)])


def test_error_in_later_split_skips_entire_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(record_ranges, "MAX_RECORD_BYTES", 500)
    valid_text = "Date,Close\n" + "2024-01-02,1\n" * 40
    suffixes = {
        "good": "",
        "wide": "a,b,c\n",
        "open": 'a,"b\n',
        "endless": "x" * 200_000,
    }
    suffixes["tall"] = '"' + "x\n" * 400 + '"'
    folder = write_texts(
        tmp_path / "in",
        {f"{name}.txt": valid_text + suffix for name, suffix in suffixes.items()},
    )
    (tmp_path / "in/latin.txt").write_bytes(f"{valid_text}é,1\n".encode("latin-1"))
    prices_df = load_prices(read_price_folder(spark, folder, 100), f"{tmp_path}/out")
    assert_same_rows(prices_df.groupBy("ticker").count(), [("good", 40)])
    skip_reasons = dict(
        StoredTable(spark, f"{tmp_path}/out/skipped_files")
        .read()
        .drop("file_path")
        .collect()
    )
    unreadable = dict.fromkeys(("endless", "tall", "latin"), "unreadable")
    assert skip_reasons == {"wide": "malformed", "open": "malformed"} | unreadable


def test_file_modified_after_validation_fails_job(spark, tmp_path):
    folder = write_texts(tmp_path / "in", {"a.txt": "Date\n2024-01-02\n"})
    validated_df = get_loadable_files(
        read_price_folder(spark, folder), f"{tmp_path}/out"
    )
    os.utime(tmp_path / "in/a.txt", (1e9, 1e9))
    with pytest.raises(SparkRuntimeException, match="a.txt changed"):
        parse_prices(repartition_for_parsing(validated_df)).collect()


def test_falls_back_to_spark_reader_when_tasks_cannot_open_folder(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    text = "Date,Close\n2024-01-02,1\n"
    # Write one file through Hadoop, then overwrite it so it no longer matches its checksum sidecar.
    corrupt_path = spark._jvm.org.apache.hadoop.fs.Path(f"{tmp_path}/in/damaged.txt")
    stream = corrupt_path.getFileSystem(hadoop_conf).create(corrupt_path)
    stream.write(text.replace("1", "7").encode())
    stream.close()
    write_texts(tmp_path / "in", {"a+b c.txt": text, "damaged.txt": text})
    hadoop_conf.set("fs.viewfs.mounttable.prices.link./in", (tmp_path / "in").as_uri())
    prices_df = load_prices(
        read_price_folder(spark, "viewfs://prices/in"), f"{tmp_path}/out"
    )
    assert_same_rows(prices_df.select("ticker", "close_price"), [("a+b c", 1.0)])
    skipped_df = StoredTable(spark, f"{tmp_path}/out/skipped_files").read()
    assert_same_rows(skipped_df, [("damaged.txt", "damaged", "unreadable")])
    with pytest.raises(InputError, match="Tasks cannot open"):
        list_folder(spark, "viewfs://prices/in")
