"""Run a job from the command line, and print the first rows of each of its results."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from tickerframe.errors import InputError, UnknownTickerError
from tickerframe.functions.date_formats import COMMON_DATE_FORMATS
from tickerframe.models.arima_orders import ArimaOrder
from tickerframe.operators.cleaning import select_ticker
from tickerframe.operators.samples import chronological_split
from tickerframe.operators.strategy import DEFAULT_STRATEGY, Strategy
from tickerframe.plans import evaluate, explore, ingest, maintain, study, usable
from tickerframe.plans.compare_orders import compare_orders
from tickerframe.plans.mirror import PriceMirror
from tickerframe.queries import inputs
from tickerframe.queries.catalog import all_queries
from tickerframe.session import build_session, new_work_dir
from tickerframe.sources.price_files import FileLayout
from tickerframe.sources.price_folder import read_price_folder
from tickerframe.sources.stored_table import StoredTable, store
from tickerframe.sources.tables import stream_table
from tickerframe.streaming.bars import BarsInForce, LatestIndicators, MonthlyReturns
from tickerframe.streaming.base import IncrementalJob
from tickerframe.streaming.files import PriceFileLoader
from tickerframe.streaming.forecasts import AccountValues, ForecastScores
from tickerframe.streaming.signals import NextCloseSignals

Results = dict[str, DataFrame]

AUTO = "auto"

STORED_TABLES = {"panel": maintain.panel_table, "features": maintain.feature_table}

# Each incremental job, and the input table that it follows.
STREAM_JOBS = {
    "bars": (BarsInForce, "daily_bars"),
    "indicators": (LatestIndicators, "daily_bars"),
    "months": (MonthlyReturns, "daily_bars"),
    "signals": (NextCloseSignals, "bar_updates"),
    "scores": (ForecastScores, "model_forecasts"),
    "accounts": (AccountValues, "model_forecasts"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command that ``argv`` names, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickerframe").setLevel(logging.INFO)
    try:
        for title, rows in args.run(build_session(), args).items():
            print(title.replace("_", " ").capitalize())
            _sort_for_display(rows).show(args.rows, truncate=False)
    except InputError as error:
        print(f"tickerframe: {error}", file=sys.stderr)
        if isinstance(error, UnknownTickerError):
            sys.stderr.writelines(f"  {ticker!r}\n" for ticker in error.tickers())
        return 1
    return 0


def _load(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Load a folder of price files into one stored price table."""
    prices = ingest.load_prices(
        read_price_folder(spark, args.folder),
        args.output,
        _build_layout(args),
        args.strict_dates,
    )
    reports = _read_skipped_files(spark, args.output)
    if args.date_format == AUTO:
        formats = StoredTable(spark, f"{args.output}/date_formats").read()
        reports.update(
            date_formats=formats, ambiguous_files=formats.filter("is_ambiguous")
        )
    return {**reports, "prices": prices}


def _sync(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Make the stored price table equal to a folder again, reading only the files that were added or changed."""
    mirror = PriceMirror(spark, args.output, _build_layout(args))
    changes = mirror.sync_folder(args.folder, args.retry_unreadable).changes
    tally = changes.groupBy("change_kind").count()
    return {"changes": tally, "files": changes, "skipped_files": mirror.skipped_files()}


def _explore(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show a folder's gaps and first rows, its highest mean return and its most volatile month."""
    files = read_price_folder(spark, args.folder)
    output = args.output or new_work_dir(spark, "explore")
    found = explore.explore(files, args.as_of, output, args.years, _build_layout(args))
    return {"column_coverage": found.column_coverage(), **vars(found)}


def _prepare(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Store a folder's gap-free recent prices with all indicators."""
    files = read_price_folder(spark, args.folder)
    features = ingest.prepare_features(
        files, args.as_of, args.output, args.years, _build_layout(args)
    )
    return {**_read_skipped_files(spark, args.output), "features": features}


def _usable(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Store the prepared rows that lack nothing, further columns included, and account for all other records."""
    files = read_price_folder(spark, args.folder)
    found = usable.prepare_usable_records(
        files,
        args.as_of,
        args.output,
        args.column_scope,
        args.years,
        _build_layout(args),
    )
    return {**_read_skipped_files(spark, args.output), **vars(found)}


def _show(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Show one ticker's rows of a stored panel or feature table, without reading the other tickers'."""
    table = STORED_TABLES[args.table](spark, args.stored)
    return _stored({args.table: select_ticker(table.read(), args.ticker)}, args.output)


def _arima(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Fit ARIMA models of the given orders to every ticker of daily_bars, and score their forecasts."""
    split = chronological_split(inputs.closes(spark, args.data_dir), args.train_ratio)
    return vars(
        compare_orders(
            split, args.orders, args.output or new_work_dir(spark, "arima-orders")
        )
    )


def _study(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Train three models per ticker, compare them, and backtest the best."""
    files = read_price_folder(spark, args.folder)
    output = args.output or new_work_dir(spark, "study")
    settings = study.StudySettings(
        args.years,
        args.train_ratio,
        arima_by_likelihood=args.by_likelihood,
        strategy=_build_strategy(args),
        arima_order=args.arima_order,
    )
    results = study.study_files(
        files,
        args.as_of,
        output,
        args.ticker,
        settings,
        _build_layout(args),
        args.column_scope,
    )
    return {**_read_skipped_files(spark, output), **vars(results)}


def _report(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Report a stored study's winners, their lead over buy and hold, and their first trades."""
    return _stored(vars(study.report_study(spark, args.study)), args.output)


def _predict(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Predict the days that bar_updates adds to daily_bars with stored forests, without a new fit."""
    history = inputs.panel(spark, args.data_dir)
    updates = inputs.updates(spark, args.data_dir)
    predictions = maintain.predict_new_days(
        args.forests, history, updates, args.as_of, args.years
    )
    return _stored({"predictions": predictions}, args.output)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Score logged forecasts, and backtest each ticker's best model."""
    output = args.output or new_work_dir(spark, "evaluate")
    return vars(
        evaluate.evaluate(
            inputs.predictions(spark, args.data_dir), output, _build_strategy(args)
        )
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Apply bar_updates to the stored panel, features and linear models, which the first run builds from daily_bars."""
    history = inputs.panel(spark, args.data_dir)
    updates = inputs.updates(spark, args.data_dir)
    tables = maintain.apply_updates(
        history, updates, args.as_of, args.output, args.years
    )
    return {"changes": tables.panel.groupBy("change_kind").count(), **vars(tables)}


def _watch(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Load each price file that has landed in a folder since the last run."""
    job = PriceFileLoader(spark, args.output)
    files = _run_stream_job(
        job,
        job.watch(args.folder),
        args.every,
        meanwhile=lambda: job.sweep(args.folder),
    )
    return {"files": files, "skipped_files": job.skipped_files()}


def _stream(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Bring a stored result up to date with the files added to an input table since the last run."""
    job_type, table = STREAM_JOBS[args.job]
    job = job_type(spark, args.output)
    if isinstance(job, NextCloseSignals):
        job.prepare(inputs.closes(spark, args.data_dir))
    return {
        args.job: _run_stream_job(
            job, stream_table(spark, args.data_dir, table), args.every
        )
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> Results:
    """Run a ready-made query on the input tables."""
    return _stored(
        {args.name: all_queries()[args.name](spark, args.data_dir)}, args.output
    )


def _stored(results: Results, output: str | None) -> Results:
    return {
        name: store(rows, f"{output}/{name}") if output else rows
        for name, rows in results.items()
    }


def _sort_for_display(rows: DataFrame) -> DataFrame:
    """Results lead with their key, so they are ordered by the columns before the first figure."""
    key = takewhile(
        lambda column: column[1] in ("string", "date", "int", "bigint"), rows.dtypes
    )
    return rows.orderBy(*[name for name, _ in key])


def _run_stream_job(
    job: IncrementalJob | PriceFileLoader,
    stream: DataFrame,
    seconds: int | None,
    meanwhile: Callable = lambda: None,
) -> DataFrame:
    if not seconds:
        return job.catch_up(stream)
    job.start(stream, f"{seconds} seconds")
    while not stream.sparkSession.streams.awaitAnyTermination(seconds):
        meanwhile()
    return job.result()


def _build_layout(args: argparse.Namespace) -> FileLayout:
    if args.date_format == AUTO:
        return FileLayout(
            other_numbers=dict(args.other_number), date_candidates=COMMON_DATE_FORMATS
        )
    return FileLayout(args.date_format, dict(args.other_number))


def _build_strategy(args: argparse.Namespace) -> Strategy:
    return Strategy(args.threshold_bp, args.capital)


def _read_skipped_files(spark: SparkSession, output: str) -> Results:
    return {"skipped_files": StoredTable(spark, f"{output}/skipped_files").read()}


def _years(text: str) -> int | None:
    return None if text == "all" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    folder, layout, tables, period, trading, following = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    folder.add_argument("folder", help="folder of <ticker>.txt price files")
    layout.add_argument(
        "--date-format",
        help=f"Spark pattern of dates that are not yyyy-MM-dd, or '{AUTO}' to recognise each file's",
    )
    layout.add_argument(
        "--other-number",
        nargs=2,
        action="append",
        default=[],
        metavar=("HEADER", "COLUMN"),
        help="a further numeric column of the files, and the name to give it",
    )
    tables.add_argument(
        "data_dir", help="folder of the input tables, each <name>.parquet"
    )
    period.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="default: today",
    )
    period.add_argument(
        "--years",
        type=_years,
        default=10,
        help="years of history before that day, or 'all'",
    )
    trading.add_argument(
        "--threshold-bp",
        type=int,
        default=DEFAULT_STRATEGY.threshold_bp,
        help="in basis points",
    )
    trading.add_argument(
        "--capital", type=float, default=DEFAULT_STRATEGY.capital, help="starting cash"
    )
    following.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, and look for input so often",
    )

    parser = argparse.ArgumentParser(prog="tickerframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *options: argparse.ArgumentParser, needs_output: bool):
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=options,
            help=run.__doc__,
            description=run.__doc__,
        )
        sub.add_argument(
            "--output", required=needs_output, help="folder to store the results in"
        )
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to print of each result"
        )
        sub.set_defaults(run=run)
        return sub

    load = command(_load, folder, layout, needs_output=True)
    load.add_argument(
        "--strict-dates", action="store_true", help="stop on an invalid date"
    )
    sync = command(_sync, folder, layout, needs_output=True)
    sync.add_argument(
        "--retry-unreadable",
        action="store_true",
        help="read such files again even if unchanged",
    )
    command(_explore, folder, layout, period, needs_output=False)
    command(_prepare, folder, layout, period, needs_output=True)
    scope = {
        "choices": usable.COLUMN_SCOPES,
        "help": "demand the further columns of a day's own file, or of all files",
    }
    command(_usable, folder, layout, period, needs_output=True).add_argument(
        "--column-scope", default="file", **scope
    )
    show = command(_show, needs_output=False)
    show.add_argument("stored", help="the output folder of prepare or update")
    show.add_argument("table", choices=STORED_TABLES)
    show.add_argument("ticker")
    arima = command(_arima, tables, needs_output=False)
    arima.add_argument("orders", nargs="+", type=ArimaOrder.parse, metavar="p,d,q")
    arima.add_argument(
        "--train-ratio", type=float, default=study.DEFAULT_STUDY.train_ratio
    )
    models = command(_study, folder, layout, period, trading, needs_output=False)
    models.add_argument("--ticker", help="study only this ticker")
    models.add_argument(
        "--train-ratio", type=float, default=study.DEFAULT_STUDY.train_ratio
    )
    models.add_argument(
        "--by-likelihood",
        action="store_true",
        help="fit ARIMA by exact maximum likelihood",
    )
    models.add_argument(
        "--arima-order",
        type=ArimaOrder.parse,
        metavar="p,d,q",
        help="in place of 5,1,0",
    )
    models.add_argument("--column-scope", **scope)
    command(_report, needs_output=False).add_argument(
        "study", help="the output folder of a study"
    )
    predict = command(_predict, tables, period, needs_output=False)
    predict.add_argument(
        "forests", help="a stored table of forests, such as <study>/forests"
    )
    command(_evaluate, tables, trading, needs_output=False)
    command(_update, tables, period, needs_output=True)
    command(_watch, folder, following, needs_output=True)
    command(_stream, tables, following, needs_output=True).add_argument(
        "job", choices=STREAM_JOBS
    )
    query = command(_query, tables, needs_output=False)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser
