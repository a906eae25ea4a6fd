"""Streaming job results are independent of input order, batching, failures and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    PREDICTION_SCHEMA,
    assert_same_rows,
    day,
    make_df,
    make_panel,
    count_scanned_rows,
    run_sql,
    weekdays,
)
from tests.test_price_files import write_folder, write_folder_with_bad_files
from tickerframe.queries import files_sql, inputs, streams, streams_sql
from tickerframe.schemas import BAR_NUMERIC_COLUMNS
from tickerframe.sources.stored_table import StoredTable
from tickerframe.sources.tables import read_table, stream_table
from tickerframe.streaming.bars import BarsInForce, LatestIndicators, MonthlyReturns
from tickerframe.streaming.files import PriceFileLoader
from tickerframe.streaming.forecasts import AccountValues, ForecastScores
from tickerframe.streaming.signals import NextCloseSignals

JOBS = [
    (BarsInForce, "daily_bars", streams_sql.STREAM_BAR_UPSERTS),
    (LatestIndicators, "daily_bars", streams_sql.STREAM_LATEST_INDICATORS),
    (MonthlyReturns, "daily_bars", streams_sql.STREAM_MONTHLY_VOLATILITY),
    (ForecastScores, "model_forecasts", streams_sql.STREAM_FORECAST_SCORES),
    (AccountValues, "model_forecasts", streams_sql.STREAM_ACCOUNT_VALUES),
]


class Inbox:
    """Streams a table as three files. Its rows are shuffled, so later files also contain older versions."""

    def __init__(self, spark, source_dir: str, name: str, folder: Path):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.rows = pq.read_table(f"{source_dir}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()

    def deliver(self, *parts: int):
        """Write the given thirds of the table and return a stream over all files written so far."""
        for part in parts:
            part_rows = self.rows.take(list(range(part, len(self.rows), 3)))
            pq.write_table(
                part_rows, self.folder / f"{self.name}.parquet" / f"part-{part}.parquet"
            )
        return stream_table(self.spark, str(self.folder), self.name, files_per_batch=1)


def run_with_restart(job_factory, source: Inbox, monkeypatch):
    """Process one batch, fail right after the next batch's first write, and restart with the remaining input."""
    job_factory().catch_up(source.deliver(0))
    original_upsert = StoredTable.upsert

    def upsert_and_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "upsert", upsert_and_fail)
        job_factory().catch_up(source.deliver(1))
    return job_factory().catch_up(source.deliver(2))


@pytest.mark.parametrize(
    ("job", "table", "statement"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_job_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, monkeypatch, job, table, statement
):
    source = Inbox(spark, odd_dir, table, tmp_path)
    result = run_with_restart(
        lambda: job(spark, f"{tmp_path}/job"), source, monkeypatch
    )
    assert_same_rows(result, run_sql(statement, odd_dir))


@pytest.mark.parametrize(
    ("job", "table", "statement"), JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_replay_after_in_order_batches_is_idempotent(
    spark, odd_dir, tmp_path, job, table, statement
):
    input_df = read_table(spark, odd_dir, table).select(*job.INPUT_COLUMNS)
    stream_job = job(spark, str(tmp_path))
    date_col, cutoff = (
        ("trade_date", "2024-11-20")
        if table == "daily_bars"
        else ("target_date", "2020-01-03")
    )
    for predicate in (
        f"{date_col} < '{cutoff}'",
        f"{date_col} >= '{cutoff}'",
        f"{date_col} = '{cutoff}' AND ticker < 'h'",
    ):
        stream_job.apply(input_df.filter(predicate))
    assert_same_rows(stream_job.result(), run_sql(statement, odd_dir))


def test_appending_days_to_account_scans_only_retracted_forecasts(spark, tmp_path):
    def make_forecasts(*rows):
        records = [
            (forecast_id, "a", "m", day(f"2024-0{month}-04"), *prices)
            for forecast_id, month, *prices in rows
        ]
        return make_df(spark, records, f"forecast_id bigint, {PREDICTION_SCHEMA}")

    job = AccountValues(spark, str(tmp_path))
    job.apply(make_forecasts((1, 1, 100, 110), (2, 2, 120, 120), (9, 3, 50, None)))
    next_batch = make_forecasts((3, 3, 50, 10), (4, 4, 150, 100))
    assert (
        count_scanned_rows(
            spark, lambda: job.apply(next_batch), f"{tmp_path}/forecasts"
        )
        == 1
    )
    assert_same_rows(
        job.result(), [("a", "m", day("2024-04-04"), 0.0, 15_000.0, 15_000.0, 2)]
    )


def test_signals_recover_from_failure_without_refitting_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    def make_job():
        return NextCloseSignals(spark, f"{tmp_path}/job").prepare(
            inputs.closes(spark, odd_dir)
        )

    result = run_with_restart(
        make_job, Inbox(spark, odd_dir, "bar_updates", tmp_path), monkeypatch
    )
    assert_same_rows(result, streams.stream_next_close_signals(spark, odd_dir))
    assert len(list((tmp_path / "job" / "linear_models").iterdir())) == 1


@pytest.mark.parametrize(
    "job",
    [BarsInForce, MonthlyReturns, ForecastScores, AccountValues, NextCloseSignals],
)
def test_late_correction_scans_small_fraction_of_stored_rows(spark, tmp_path, job):
    def make_versioned_rows(version: int):
        id_exprs = [
            f"{version}L AS {name}" for name in ("bar_id", "forecast_id", "update_id")
        ]
        date_exprs = [
            f"date_add(DATE '2012-01-02', 7 * int(id div 32)) AS {name}"
            for name in ("trade_date", "target_date")
        ]
        numeric_exprs = [
            f"50 + {version} * sin(id) AS {name}"
            for name in (*BAR_NUMERIC_COLUMNS, "actual")
        ]
        other_exprs = [
            "string(id % 32) AS ticker",
            "'m' AS model_name",
            "'X' AS venue",
            "50D AS predicted",
        ]
        return spark.range(32 * 650).selectExpr(
            *id_exprs, *date_exprs, *numeric_exprs, *other_exprs
        )

    def make_job(folder: str):
        stream_job = job(spark, f"{tmp_path}/{folder}")
        closes = make_panel(
            spark, "2010-01-01", **{str(ticker): range(40, 50) for ticker in range(32)}
        ).drop("volume")
        return stream_job.prepare(closes) if job is NextCloseSignals else stream_job

    history = make_versioned_rows(1).select(*job.INPUT_COLUMNS)
    correction = (
        make_versioned_rows(5)
        .filter("ticker = '3' AND trade_date = '2013-12-30'")
        .select(*job.INPUT_COLUMNS)
    )
    incremental_job = make_job("stepwise")
    single_batch_job = make_job("at once")
    incremental_job.apply(history)
    n_stored = (
        incremental_job.result().count() if job is MonthlyReturns else history.count()
    )
    assert (
        0
        < count_scanned_rows(
            spark, lambda: incremental_job.apply(correction), "stepwise"
        )
        < 0.05 * n_stored
    )
    single_batch_job.apply(history.union(correction))
    assert_same_rows(incremental_job.result(), single_batch_job.result())


def test_signals_fall_back_to_history_when_buffered_closes_are_deleted(spark, tmp_path):
    def make_updates(*rows):
        return make_df(
            spark,
            rows,
            "ticker string, trade_date date, update_id bigint, close_price double",
        )

    dates = weekdays(60)
    job = NextCloseSignals(spark, str(tmp_path))
    job.prepare(make_panel(spark, a=range(100, 160)).drop("volume"))
    job.apply(make_updates(("a", dates[19], 1, 124)))
    job.apply(make_updates(*[("a", date, 2, None) for date in dates[20:]]))
    assert_same_rows(job.result(), [("a", dates[19], 124.0, 121.0, "SELL")])


def test_job_without_input_returns_empty_result(spark, odd_dir, tmp_path):
    stream = Inbox(spark, odd_dir, "model_forecasts", tmp_path).deliver()
    assert ForecastScores(spark, f"{tmp_path}/job").catch_up(stream).isEmpty()


def test_late_bar_rewrites_only_its_month_and_next_traded_month(spark, tmp_path):
    def make_bars(*rows):
        records = [
            (bar_id, ticker, day(date), close) for bar_id, ticker, date, close in rows
        ]
        return make_df(
            spark,
            records,
            "bar_id bigint, ticker string, trade_date date, close_price double",
        )

    job = MonthlyReturns(spark, str(tmp_path))
    job.apply(
        make_bars(
            *[
                (n, ticker, f"2024-{n:02}-15", 10 * n)
                for n in (1, 2, 6, 7)
                for ticker in "ab"
            ]
        )
    )
    job.apply(make_bars((0, "a", "2024-04-30", 40)))
    rewritten = spark.read.parquet(
        str(max((tmp_path / "monthly_returns").iterdir())), recursiveFileLookup=True
    )
    assert_same_rows(
        rewritten.drop("days"),
        [("a", "2024-04", 1, 1.0, None), ("a", "2024-06", 1, 0.5, None)],
    )
    assert job.result().count() == 9


def test_files_are_loaded_exactly_once_on_batch_replay(spark, odd_dir, tmp_path):
    source = Inbox(spark, odd_dir, "price_files", tmp_path)
    loader = PriceFileLoader(spark, f"{tmp_path}/job")
    loader.catch_up(source.deliver(0, 1))
    # Without its commit file, Spark treats the last batch as incomplete and replays it.
    for commit_file in tmp_path.glob("job/checkpoint/*/commits/*1*"):
        commit_file.unlink()
    assert_same_rows(
        loader.catch_up(source.deliver(2)),
        run_sql(streams_sql.STREAM_PRICE_FILES, odd_dir),
    )
    assert_same_rows(
        loader.prices().drop("other_columns"),
        run_sql(files_sql.LOAD_PRICE_FILES, odd_dir),
    )
    assert (
        "open quote.txt",
        "open quote",
        "malformed",
    ) in loader.skipped_files().collect()


def test_folder_watch_picks_up_every_file(spark, odd_dir, tmp_path):
    folder = write_folder(tmp_path / "files", odd_dir)
    loader = PriceFileLoader(spark, f"{tmp_path}/job")
    initial_rows = loader.catch_up(loader.watch(folder)).collect()
    assert_same_rows(initial_rows, run_sql(streams_sql.STREAM_PRICE_FILES, odd_dir))

    queries = loader.start(loader.watch(folder), "1 second")
    try:
        for name in ("restored.txt", "_restored.txt"):
            (tmp_path / name).write_text("Date,Close\n2001-01-02,1\n")
            os.utime(tmp_path / name, (1e9, 1e9))
            (tmp_path / name).rename(Path(folder, name))
        loader.sweep(folder)
        loader.sweep(folder)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    added_rows = [
        (ticker, "ok", 1, 1, day("2001-01-02"), day("2001-01-02"))
        for ticker in ("restored", "_restored")
    ]
    assert_same_rows(loader.catch_up(loader.watch(folder)), initial_rows + added_rows)


def test_folder_watch_tolerates_unreadable_file_and_unusual_file_names(spark, tmp_path):
    folder = write_folder_with_bad_files(tmp_path / "files")
    loader = PriceFileLoader(spark, f"{tmp_path}/job")
    for _ in range(2):
        statuses = loader.catch_up(loader.watch(folder)).select(
            "ticker", "status", "n_records"
        )
        assert_same_rows(
            statuses,
            [("good", "ok", 1), ("NYSE:IBM", "ok", 1), ("damaged", "unreadable", 0)],
        )
    assert_same_rows(loader.skipped_files(), [("damaged.txt", "damaged", "unreadable")])
