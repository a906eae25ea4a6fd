"""Tests for incrementally syncing a stored price table with a source folder. All file contents are synthetic."""

import os

import pytest

from tests.helpers import assert_same_rows, day
from tests.test_price_files import write_texts
from tickerframe.errors import NoPriceFilesError
from tickerframe.plans.mirror import PriceMirror
from tickerframe.sources.stored_table import StoredTable


def closes(*values) -> str:
    return "Date,Close\n" + "".join(
        f"2024-01-{n:02},{value}\n" for n, value in enumerate(values, start=1)
    )


def write_folder_snapshot(folder, **files) -> str:
    """Write a price file for each ``ticker=(mtime, text)`` argument and return the folder path."""
    write_texts(
        folder,
        {f"{ticker}.txt": text for ticker, (_, text) in files.items()}
        | {"notes.md": ""},
    )
    for ticker, (mtime, _) in files.items():
        os.utime(folder / f"{ticker}.txt", (mtime, mtime))
    return str(folder)


def stored_closes(mirror):
    return mirror.prices().select("ticker", "record_no", "close_price")


def test_only_added_and_changed_files_are_read(spark, tmp_path):
    mirror = PriceMirror(spark, f"{tmp_path}/out")
    initial_files = {
        ticker: (1, closes(1, 2))
        for ticker in ("same", "touched", "shorter", "broken", "gone")
    }
    mirror.sync_folder(
        write_folder_snapshot(tmp_path / "1", **initial_files, mended=(1, "Day\n"))
    )
    # "same" has new content but the same size and mtime, so an unexpected re-read would change the result.
    updated_folder = write_folder_snapshot(
        tmp_path / "2",
        same=(1, closes(8, 9)),
        touched=(2, closes(3, 4)),
        shorter=(1, closes("")),
        broken=(2, closes(1, '"')),
        mended=(2, closes(5)),
        _new=(0, closes(6, 7, 8)),
    )
    jan_1, jan_2, jan_3 = (day(f"2024-01-0{n}") for n in (1, 2, 3))
    assert_same_rows(
        mirror.sync_folder(updated_folder, split_bytes=40).files,
        [
            ("same.txt", "unchanged", "ok", 2, 2, 2, jan_2),
            ("touched.txt", "changed", "ok", 2, 2, 2, jan_2),
            ("shorter.txt", "changed", "ok", 2, 1, 0, jan_1),
            ("broken.txt", "changed", "malformed", 2, 0, 0, None),
            ("gone.txt", "removed", None, 2, 0, 0, None),
            ("mended.txt", "changed", "ok", 0, 1, 1, jan_1),
            ("_new.txt", "added", "ok", 0, 3, 3, jan_3),
        ],
    )
    expected = {
        "same": (1, 2),
        "touched": (3, 4),
        "shorter": (None,),
        "mended": (5,),
        "_new": (6, 7, 8),
    }
    rows = [
        (ticker, n, close)
        for ticker, series in expected.items()
        for n, close in enumerate(series, start=1)
    ]
    assert sorted(stored_closes(mirror).collect()) == sorted(rows)
    assert_same_rows(mirror.skipped_files(), [("broken.txt", "broken", "malformed")])

    versions = set((tmp_path / "out").glob("*/*"))
    assert (
        PriceMirror(spark, f"{tmp_path}/out")
        .sync_folder(updated_folder)
        .changes.isEmpty()
    )
    assert set((tmp_path / "out").glob("*/*")) == versions
    with pytest.raises(NoPriceFilesError):
        mirror.sync_folder(f"{tmp_path}/unmounted")


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_interrupted_sync_is_rolled_back_when_folder_reverts(
    spark, tmp_path, monkeypatch, writes_before_stop
):
    mirror = PriceMirror(spark, f"{tmp_path}/out")
    original_upsert = StoredTable.upsert
    writes = []
    original_folder = write_folder_snapshot(
        tmp_path / "1", a=(1, closes(1)), b=(1, closes(2))
    )
    mirror.sync_folder(original_folder)

    def upsert_until_interrupted(table, df):
        if len(writes) == writes_before_stop:
            raise InterruptedError
        writes.append(original_upsert(table, df))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", upsert_until_interrupted)
        mirror.sync_folder(
            write_folder_snapshot(tmp_path / "2", a=(2, closes(7, 8)), c=(2, closes(9)))
        )
    mirror.sync_folder(original_folder)
    assert_same_rows(stored_closes(mirror), [("a", 1, 1.0), ("b", 1, 2.0)])
    assert_same_rows(
        mirror.manifest().select("ticker", "status"), [("a", "ok"), ("b", "ok")]
    )


def test_unreadable_file_is_retried_on_request(spark, tmp_path):
    mirror = PriceMirror(spark, f"{tmp_path}/out")
    folder = write_folder_snapshot(tmp_path / "in")
    assert mirror.sync_folder(folder).files.isEmpty()
    (tmp_path / "in/a.txt").write_bytes(b"\xff" * len(closes(1)))
    os.utime(tmp_path / "in/a.txt", (1, 1))
    assert mirror.sync_folder(folder).files.first().status == "unreadable"
    mirror.sync_folder(
        write_folder_snapshot(tmp_path / "in", a=(1, closes(1))), retry_unreadable=True
    )
    assert_same_rows(stored_closes(mirror), [("a", 1, 1.0)])
