"""Ingest price files into a price table or a feature table."""

import datetime
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickerframe.errors import NoPriceFilesError
from tickerframe.operators.further_columns import fill_extra_columns
from tickerframe.operators.indicators import build_technical_features
from tickerframe.operators.versions import deduplicate_series
from tickerframe.session import new_work_dir
from tickerframe.sources.price_files import (
    DATE_FORMAT_COLUMNS,
    SKIP_REASONS,
    STANDARD_LAYOUT,
    FileLayout,
    FilesBySize,
    find_date_errors,
    repartition_for_parsing,
    repartition_by_ticker,
    detect_date_formats,
    is_from_folder,
    parse_prices,
    ticker_partition_count,
    separate_large_files,
    skipped_files,
    build_inventory,
    ticker_from_path,
    with_file_date_votes,
)
from tickerframe.sources.stored_table import store
from tickerframe.sources.ticker_table import TickerTable

logger = logging.getLogger(__name__)


class ValidatedFiles(NamedTuple):
    """Validation result. ``files`` are ready to parse, with large ones chunked. ``n_files`` holds counts by status."""

    files: FilesBySize
    inventory: DataFrame
    skipped: DataFrame
    n_files: dict[str, int]


def validate_files(
    files: DataFrame,
    output: str,
    count_values: bool = False,
    layout: FileLayout = STANDARD_LAYOUT,
) -> ValidatedFiles:
    """Validate all files in one pass and write ``skipped_files``, listing each unloadable price file and the reason.

    If the layout has candidate date formats, also write ``date_formats``: each file's format and an ambiguity flag.
    """
    inventory_metrics = Observation()
    skip_metrics = Observation()
    n_ok = F.count_if(
        (F.col("status") == "ok") & (F.coalesce("records_before", F.lit(0)) == 0)
    ).alias("ok")
    n_chunks = F.count("records_before").alias("pieces")
    n_bytes = F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("bytes")
    observed = build_inventory(files, count_values, layout).observe(
        inventory_metrics, n_chunks, n_ok, n_bytes
    )
    inventory = store(observed, new_work_dir(files.sparkSession, "inventory"))
    reason_counts = [
        F.count_if(F.col("reason") == name).alias(name) for name in SKIP_REASONS
    ]
    skipped = store(
        skipped_files(inventory).observe(skip_metrics, *reason_counts),
        f"{output}/skipped_files",
    )
    if skip_summary := _format_skip_counts(skip_metrics.get):
        logger.warning(
            "Skipped price files (%s) are listed in %s/skipped_files",
            skip_summary,
            output,
        )
    if is_from_folder(files):
        files = _require_still_readable(files, skipped)
        inventory = inventory.join(skipped, "file_path", "left_anti")
    counts = inventory_metrics.get | skip_metrics.get
    prepared_files = separate_large_files(
        files, inventory if counts["pieces"] else None
    )._replace(n_bytes=counts.pop("bytes"))
    if layout.date_candidates:
        prepared_files = with_file_date_votes(
            prepared_files,
            _store_date_formats(inventory, layout, f"{output}/date_formats"),
        )
    return ValidatedFiles(prepared_files, inventory, skipped, counts)


def require_loadable(validated: ValidatedFiles) -> FilesBySize:
    """Return the files to parse. Raise :class:`NoPriceFilesError` if there are no price files or none is loadable."""
    if not validated.n_files["ok"]:
        skip_summary = _format_skip_counts(validated.n_files)
        raise NoPriceFilesError(
            f"No price file loads: {skip_summary}"
            if skip_summary
            else "No file is named <ticker>.txt"
        )
    return validated.files


def get_loadable_files(
    files: DataFrame, output: str, layout: FileLayout = STANDARD_LAYOUT
) -> FilesBySize:
    """Run :func:`validate_files` and :func:`require_loadable`, and return the files to parse."""
    return require_loadable(validate_files(files, output, layout=layout))


def load_prices(
    files: DataFrame,
    output: str,
    layout: FileLayout = STANDARD_LAYOUT,
    strict_dates: bool = False,
) -> DataFrame:
    """Write the records of all loadable files to the ``prices`` table and return it.

    With ``strict_dates``, an invalid date fails the job before anything is loaded; otherwise it is parsed as null.
    """
    repartitioned = repartition_for_parsing(
        get_loadable_files(files, output, layout), layout
    )
    if strict_dates:
        find_date_errors(repartitioned, layout, strict=True)
    return store(parse_prices(repartitioned, layout), f"{output}/prices")


def panel_from_files(
    files: DataFrame | FilesBySize,
    layout: FileLayout = STANDARD_LAYOUT,
    further_columns: bool = False,
) -> DataFrame:
    """Parse each file and keep its last record per date. ``further_columns`` adds undeclared columns, gap-filled."""
    records = parse_prices(repartition_by_ticker(files, layout), layout).drop(
        *DATE_FORMAT_COLUMNS
    )
    panel = deduplicate_series(records, "record_no")
    return fill_extra_columns(panel) if further_columns else panel.drop("other_columns")


def prepare_features(
    files: DataFrame,
    as_of: datetime.date,
    output: str,
    years: int | None = 10,
    layout: FileLayout = STANDARD_LAYOUT,
    further_columns: bool = True,
) -> DataFrame:
    """Write and return ``features``: the recent, gap-filled panel with all indicators and optional extra columns."""
    return store_features(
        get_loadable_files(files, output, layout),
        as_of,
        output,
        years,
        layout,
        further_columns,
    )


def store_features(
    files: FilesBySize,
    as_of: datetime.date,
    output: str,
    years: int | None = 10,
    layout: FileLayout = STANDARD_LAYOUT,
    further_columns: bool = True,
) -> DataFrame:
    """Like :func:`prepare_features`, but for already validated files. Writes a :class:`TickerTable`."""
    features = build_technical_features(
        panel_from_files(files, layout, further_columns), as_of, years
    )
    table = TickerTable(features.sparkSession, f"{output}/features")
    table.buckets = max(table.bucket_count(), ticker_partition_count(files))
    return table.write(features)


def _require_still_readable(files: DataFrame, skipped: DataFrame) -> DataFrame:
    """Fail the job if a validated file later becomes unreadable, rather than silently dropping it."""
    valid_files = files.filter(ticker_from_path(F.col("file_path")).isNotNull()).join(
        skipped, "file_path", "left_anti"
    )
    message = F.concat(
        "file_path",
        F.lit(" changed or became unreadable during the run; start it again"),
    )
    return valid_files.withColumn(
        "file_text", F.coalesce("file_text", F.raise_error(message))
    )


def _store_date_formats(
    inventory: DataFrame, layout: FileLayout, path: str
) -> DataFrame:
    """Write the detected date formats of all files and return those of the chunked files."""
    format_metrics = Observation()
    formats = store(
        detect_date_formats(inventory, layout).observe(
            format_metrics, F.count_if("is_ambiguous").alias("n")
        ),
        path,
    )
    if format_metrics.get["n"]:
        logger.warning(
            "%d files fit several date formats equally well; see %s",
            format_metrics.get["n"],
            path,
        )
    return formats.join(
        inventory.filter(F.col("records_before") == 0), "file_path", "left_semi"
    )


def _format_skip_counts(file_counts: dict[str, int]) -> str:
    return ", ".join(
        f"{file_counts[reason]} {reason}"
        for reason in SKIP_REASONS
        if file_counts[reason]
    )
