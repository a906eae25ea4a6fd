"""Parse the text of per-ticker CSV files into price rows.

The input is a DataFrame of ``(file_path, file_text)``: either the ``price_files`` table or a folder read by
:mod:`tickerframe.sources.price_folder`, whose large files are already chunked and repartitioned. Validation and
parsing need no shuffle, so :func:`audit_chunks` and :func:`parse_prices` also work on streaming DataFrames.
Use :func:`repartition_for_parsing` beforehand to balance the load.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import InputError, InvalidDateError
from tickerframe.functions import csv_text
from tickerframe.functions.date_formats import (
    count_format_matches,
    parse_date_by_format,
    leading_formats,
)
from tickerframe.functions.scalars import parse_date, parse_number
from tickerframe.parallelism import task_count_for_scan, task_count_for_size
from tickerframe.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS

# Maps CSV header names to output column names.
FILE_COLUMNS = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
    "Venue": "venue",
}

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Statuses that cause a price file to be skipped.
SKIP_REASONS = ("unreadable", "empty", "no_date", "malformed")

# Columns that date format detection adds to each record.
DATE_FORMAT_COLUMNS = ("date_format", "is_ambiguous")

# Files in a table that exceed this size are parsed in chunks of RECORDS_PER_PIECE records to avoid straggler tasks.
LARGE_FILE_BYTES = 2 * 2**20
RECORDS_PER_PIECE = 5_000
# Target raw text size for tasks that sort whole files' records. The parsed data is over ten times as large.
TEXT_BYTES_PER_TASK = 8 * 2**20

_PRICE_FILE_NAME = r"\A([^./][^/]*)\.txt\z"


@dataclass(frozen=True)
class FileLayout:
    """Parsing options for files that differ from the standard layout.

    ``date_format`` is a Spark pattern such as 'dd.MM.yyyy'. If the format varies by file, list the possible patterns
    in ``date_candidates``: each file then uses the one that parses the most dates, with ties going to the first.
    ``other_numbers`` declares additional numeric columns as ``{header name: column name}``, which are filled and
    validated like the prices.
    """

    date_format: str | None = None
    other_numbers: Mapping[str, str] = field(default_factory=dict)
    date_candidates: Sequence[str] = ()

    def __post_init__(self):
        if self.date_format and self.date_candidates:
            raise InputError("Give either the one date format or the candidates for it")


STANDARD_LAYOUT = FileLayout()


class FilesBySize(NamedTuple):
    """Unsplit ``small`` files and the chunks of valid large files (``pieces``, None if there are known to be none).

    ``n_bytes`` is the total text size, if measured.
    """

    small: DataFrame
    pieces: DataFrame | None
    is_dealt_out: bool = False
    n_bytes: int = 0


def ticker_from_path(file_path: Column) -> Column:
    """Return the file name without ``.txt``, or null for hidden files, other extensions and files in subfolders."""
    return F.nullif(F.regexp_extract(file_path, _PRICE_FILE_NAME, 1), F.lit(""))


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, plus column and record counts if it is 'ok'.

    The other statuses are 'ignored' (not named like a price file), 'unreadable', 'empty', 'no_date' (the
    header lacks ``Date``) and 'malformed' (an unclosed quote, or a record with more fields than the header).
    """
    return (
        merge_audits(audit_chunks(files))
        if is_from_folder(files)
        else audit_chunks(files)
    )


def audit_chunks(files: DataFrame) -> DataFrame:
    """Like :func:`audit_files`, but return one row per chunk for chunked files."""
    return _inspect(files).select(
        "file_path",
        "ticker",
        "status",
        _if_ok(F.size("header")).alias("n_columns"),
        _if_ok(F.size(csv_text.split_records(F.col("text"))) - 1)
        .cast("bigint")
        .alias("n_records"),
    )


def merge_audits(pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`audit_chunks` output to one row per file. A file is 'ok' only if all its chunks are."""
    merged = pieces.groupBy("file_path", "ticker").agg(
        _worst_status().alias("status"),
        F.max("n_columns").alias("n_columns"),
        F.sum("n_records").alias("n_records"),
    )
    return merged.withColumns(
        {name: _if_ok(F.col(name)) for name in ("n_columns", "n_records")}
    )


def skipped_files(audit: DataFrame) -> DataFrame:
    """Return one row per skipped price file in an audit or inventory, with the reason."""
    skipped = audit.filter(~F.col("status").isin("ok", "ignored"))
    return skipped.groupBy("file_path", "ticker").agg(_worst_status().alias("reason"))


def is_from_folder(files: DataFrame) -> bool:
    """Return whether the text comes from a folder, in which case every pass rereads the files."""
    return "is_malformed" in files.columns


def build_inventory(
    files: DataFrame, count_values: bool = False, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute the metadata that downstream steps need for each file or chunk, in one pass.

    Each row has ``ticker``, ``status``, ``column_names`` and ``n_bytes``. Chunks also have ``records_before`` and
    their text, unless it can be reread from a folder. ``count_values`` adds ``n_records`` and ``present``, the
    non-missing count per column. A layout with date candidates adds ``date_votes`` for :func:`detect_date_formats`.
    """
    chunked = split_large_files(files)
    is_table = not is_from_folder(files)
    inspected = _inspect(
        chunked.repartition(task_count_for_scan(files))
        if count_values and is_table
        else chunked
    )
    chunk_text = F.when(_is_chunk() & F.lit(is_table), F.col("file_text")).alias(
        "file_text"
    )
    names = _if_ok(_column_names("Date")).alias("column_names")
    n_bytes = F.octet_length("file_text").alias("n_bytes")
    columns = [
        "file_path",
        "ticker",
        "status",
        "records_before",
        chunk_text,
        names,
        n_bytes,
    ]
    if layout.date_candidates:
        inspected = _with_date_votes(inspected, layout)
        columns = [*columns, "date_votes"]
    if not count_values:
        return inspected.select(*columns)

    def count_non_missing(_: Column, place: Column) -> Column:
        return F.size(
            F.filter("rows", lambda row: ~_field_at(place, row).isin(*MISSING_MARKERS))
        )

    return inspected.withColumn(
        "rows", F.explode(F.array(_if_ok(_data_records())))
    ).select(
        *columns,
        F.array_size("rows").cast("bigint").alias("n_records"),
        _if_ok(
            F.transform_values(
                _column_index_map(_column_names("Date")), count_non_missing
            )
        ).alias("present"),
    )


def detect_date_formats(inventory: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the ``date_format`` that parses the most records of each valid file, or null if none matches.

    ``is_ambiguous`` is true if several ``leading_formats`` tie, as with slash-separated dates whose days are all 12
    or less. ``date_votes`` holds each candidate's match count, summed over all chunks of the file.
    """
    totals = F.array(
        *[
            F.sum(F.col("date_votes")[index])
            for index in range(len(layout.date_candidates))
        ]
    )
    per_file = (
        inventory.filter(F.col("status") == "ok")
        .groupBy("file_path", "ticker")
        .agg(totals.alias("date_votes"))
    )
    return _with_detected_date_format(per_file, layout).select(
        "file_path", "ticker", *DATE_FORMAT_COLUMNS, "leading_formats", "date_votes"
    )


def separate_large_files(files: DataFrame, chunked: DataFrame | None) -> FilesBySize:
    """Return the small ``files`` and the chunks in ``chunked``, a stored inventory (None if it has no chunks)."""
    if from_folder := is_from_folder(files):
        small = files.filter(~_is_chunk() & ~F.col("is_malformed"))
        chunked = None if chunked is None else files
    else:
        small = files.filter(~_is_large())
    chunks = (
        None
        if chunked is None
        else chunked.filter(_is_chunk()).select(
            "file_path", "file_text", "records_before"
        )
    )
    return FilesBySize(small.select("file_path", "file_text"), chunks, from_folder)


def with_file_date_votes(files: FilesBySize, formats: DataFrame) -> FilesBySize:
    """Join file-level match counts from :func:`detect_date_formats` to each chunk. Small files compute their own."""
    if files.pieces is None:
        return files
    return files._replace(
        pieces=files.pieces.join(formats.select("file_path", "date_votes"), "file_path")
    )


def repartition_for_parsing(
    files: DataFrame | FilesBySize, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Balance files and chunks across cores. Small files skip the shuffle if their scan has more tasks than cores."""
    small, chunks, is_repartitioned, _ = _as_files_by_size(files, layout)
    if not is_repartitioned:
        n_tasks = task_count_for_scan(small)
        small = (
            small
            if n_tasks > small.sparkSession.sparkContext.defaultParallelism
            else small.repartition(n_tasks)
        )
        chunks = None if chunks is None else chunks.repartition(n_tasks)
    return (
        small if chunks is None else small.unionByName(chunks, allowMissingColumns=True)
    )


def repartition_by_ticker(
    files: DataFrame | FilesBySize, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Repartition the compact raw text by ticker so that downstream per-ticker steps need no shuffle.

    Large files are first deduplicated in parallel to the last record per date, so the number of dates bounds their size.
    """
    files = _as_files_by_size(files, layout)
    texts, chunks, is_repartitioned, _ = files
    n_tasks = ticker_partition_count(files)
    if chunks is not None:
        deduplicated = _deduplicate_chunk_records(
            chunks if is_repartitioned else chunks.repartition(n_tasks), layout
        )
        texts = texts.unionByName(deduplicated, allowMissingColumns=True)
    return _with_ticker(texts).repartition(n_tasks, "ticker")


def ticker_partition_count(files: FilesBySize) -> int:
    """Return the partition count for :func:`repartition_by_ticker`.

    Scan partitions are sized by compressed bytes, so they would hold far too much text.
    """
    return max(
        task_count_for_scan(files.small),
        task_count_for_size(
            files.small.sparkSession, files.n_bytes, TEXT_BYTES_PER_TASK
        ),
    )


def split_large_files(files: DataFrame) -> DataFrame:
    """Split the records of each valid large file into chunks, repeating the header in every chunk.

    ``records_before`` counts the records in the file's preceding chunks, which preserves record numbering. It is null
    for unsplit files.
    """
    if is_from_folder(files):
        return files
    chunks = csv_text.split_record_chunks(F.col("text"), RECORDS_PER_PIECE)
    with_header = F.when(
        F.col("piece_no") > 0, F.concat("first_record", "piece")
    ).otherwise(F.col("piece"))
    records_before = F.when(F.col("piece_no") == 0, 0).otherwise(
        F.col("piece_no") * RECORDS_PER_PIECE - 1
    )
    large_texts = files.withColumns(
        {
            "whole": F.col("file_text"),
            "file_text": F.when(_is_large(), F.col("file_text")),
        }
    )
    return (
        _inspect(large_texts)
        .select("*", F.posexplode_outer(_if_ok(chunks)).alias("piece_no", "piece"))
        .withColumns(
            {
                "file_text": F.coalesce(with_header, "whole"),
                "records_before": records_before,
            }
        )
        .select("file_path", "file_text", "records_before")
    )


def parse_prices(files: DataFrame, layout: FileLayout = STANDARD_LAYOUT) -> DataFrame:
    """Parse valid files into one row per record, mapping columns by header name.

    ``record_no`` is the record's position in its file. Absent, empty and unparsable fields are null. Undeclared
    columns are kept as strings in the ``other_columns`` map, keyed by header name, so that one nonstandard file
    cannot change the table schema. A layout with date candidates adds the :data:`DATE_FORMAT_COLUMNS`.
    """
    columns = {**FILE_COLUMNS, **layout.other_numbers}
    inspected = _inspect_dates(files, layout).withColumn(
        "other_places", _column_index_map(_column_names(*columns))
    )
    return _extract_records(inspected, columns).select(
        "ticker",
        "record_no",
        *(DATE_FORMAT_COLUMNS if layout.date_candidates else ()),
        _parse_layout_date(F.col("trade_date"), layout).alias("trade_date"),
        *[parse_number(F.col(name)).alias(name) for name in BAR_NUMERIC_COLUMNS],
        _null_if_empty(F.col("venue")).alias("venue"),
        *[
            parse_number(F.col(name)).alias(name)
            for name in layout.other_numbers.values()
        ],
        F.transform_values(
            "other_places", lambda _, index: _null_if_empty(_field_at(index))
        ).alias("other_columns"),
    )


def count_records(
    files: FilesBySize, layout: FileLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Count each ticker's records (``n_records``), records with a valid date (``dated``) and distinct ``days``.

    The distinct count needs memory for every date, so it runs in :func:`ticker_partition_count` partitions rather
    than in the scan. Large files are first pre-aggregated in parallel to one count per date.
    """
    n_tasks = ticker_partition_count(files)
    records = parse_prices(
        repartition_for_parsing(files._replace(pieces=None), layout), layout
    )
    dates = records.select(*BAR_KEY, F.lit(1).alias("count"))
    if files.pieces is not None:
        chunks = (
            files.pieces if files.is_dealt_out else files.pieces.repartition(n_tasks)
        )
        dates = dates.unionByName(
            parse_prices(chunks, layout).groupBy(*BAR_KEY).count()
        )
    per_date = (
        dates.repartition(n_tasks, "ticker")
        .groupBy(*BAR_KEY)
        .agg(F.sum("count").alias("count"))
    )
    return per_date.groupBy("ticker").agg(
        F.sum("count").alias("n_records"),
        F.sum(F.when(F.isnotnull("trade_date"), F.col("count")).otherwise(0)).alias(
            "dated"
        ),
        F.count("trade_date").alias("days"),
    )


def find_date_errors(
    files: DataFrame, layout: FileLayout = STANDARD_LAYOUT, strict: bool = False
) -> DataFrame:
    """Return records whose date is 'missing' or 'invalid'. If ``strict``, raise on an invalid date."""
    records = _extract_records(_inspect_dates(files, layout), {"Date": "date_text"})
    errors = records.filter(
        _parse_layout_date(F.col("date_text"), layout).isNull()
    ).select(
        "ticker",
        "record_no",
        _null_if_empty(F.col("date_text")).alias("date_text"),
        F.when(F.col("date_text") != "", "invalid")
        .otherwise("missing")
        .alias("problem"),
    )
    if strict and (invalid := errors.filter(F.col("problem") == "invalid").first()):
        raise InvalidDateError(
            f"Record {invalid.record_no} of ticker {invalid.ticker!r} has the invalid date {invalid.date_text!r}"
        )
    return errors


def _as_files_by_size(
    files: DataFrame | FilesBySize, layout: FileLayout
) -> FilesBySize:
    if not isinstance(files, FilesBySize):
        files = separate_large_files(
            files, split_large_files(files.filter(_is_large()))
        )
    if (
        layout.date_candidates
        and files.pieces is not None
        and "date_votes" not in files.pieces.columns
    ):
        return with_file_date_votes(
            files,
            detect_date_formats(
                _with_date_votes(_inspect(files.pieces), layout), layout
            ),
        )
    return files


def _deduplicate_chunk_records(pieces: DataFrame, layout: FileLayout) -> DataFrame:
    file_key = [
        "file_path",
        "first_record",
        *(["date_votes"] if layout.date_candidates else []),
    ]
    records = F.array_join(F.collect_list("record"), "\r\n")
    return (
        _extract_records(_inspect_dates(pieces, layout), {"Date": "date_text"})
        .groupBy(*file_key, _parse_layout_date(F.col("date_text"), layout))
        .agg(F.max_by(F.array_join("fields", ","), "record_no").alias("record"))
        .groupBy(*file_key)
        .agg(F.concat_ws("\r\n", "first_record", records).alias("file_text"))
        .drop("first_record")
    )


def _inspect_dates(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Run :func:`_inspect` and, if the layout has date candidates, add each file's detected date format."""
    if not layout.date_candidates:
        return _inspect(files)
    inspected = _inspect(
        repartition_for_parsing(files, layout) if is_from_folder(files) else files
    )
    return _with_detected_date_format(_with_date_votes(inspected, layout), layout)


def _with_date_votes(inspected: DataFrame, layout: FileLayout) -> DataFrame:
    """Add per-format match counts as ``date_votes``, keeping any existing counts.

    Exploding a single-element array makes Spark evaluate each expression only once.
    """
    dates = F.transform(
        _data_records(), lambda fields: _field_at(F.col("date_place"), fields)
    )
    counts = count_format_matches(F.col("dates"), layout.date_candidates)
    counts = (
        F.coalesce("date_votes", counts)
        if "date_votes" in inspected.columns
        else counts
    )
    for name, value in {
        "date_place": _place(F.lit("Date")),
        "dates": _if_ok(dates),
        "date_votes": counts,
    }.items():
        inspected = inspected.withColumn(name, F.explode(F.array(value)))
    return inspected.drop("date_place", "dates")


def _with_detected_date_format(
    match_counts: DataFrame, layout: FileLayout
) -> DataFrame:
    df = match_counts.withColumn(
        "leading_formats", leading_formats(F.col("date_votes"), layout.date_candidates)
    )
    return df.withColumns(
        {
            "date_format": F.get("leading_formats", 0),
            "is_ambiguous": F.size("leading_formats") > 1,
        }
    )


def _parse_layout_date(text: Column, layout: FileLayout) -> Column:
    if layout.date_candidates:
        return parse_date_by_format(text, F.col("date_format"), layout.date_candidates)
    return parse_date(text, layout.date_format)


def _worst_status() -> Column:
    """Aggregate chunk statuses. Chunks share a header and are validated together, so only unreadable ones differ."""
    return F.max_by("status", F.col("status") == "unreadable")


def _is_chunk() -> Column:
    return F.isnotnull("records_before")


def _with_ticker(files: DataFrame) -> DataFrame:
    """Add ``ticker`` only if it is absent, which preserves any existing partitioning by ticker."""
    return (
        files
        if "ticker" in files.columns
        else files.withColumn("ticker", ticker_from_path(F.col("file_path")))
    )


def _is_large() -> Column:
    return F.coalesce(F.octet_length("file_text"), F.lit(0)) > LARGE_FILE_BYTES


def _inspect(files: DataFrame) -> DataFrame:
    """Add ``ticker``, ``text``, the array of ``header`` names and ``status`` to each file."""
    text = F.col("text")
    is_malformed = ~csv_text.is_well_formed(text, F.size("header"))
    status = (
        F.when(F.col("ticker").isNull(), "ignored")
        .when(text.isNull(), "unreadable")
        .when(F.col("first_record") == "", "empty")
        .when(~F.array_contains("header", "Date"), "no_date")
        .when(
            (
                F.col("is_malformed") | is_malformed
                if is_from_folder(files)
                else is_malformed
            ),
            "malformed",
        )
        .otherwise("ok")
    )
    return (
        _with_ticker(files)
        .withColumn("text", csv_text.strip_byte_order_mark(F.col("file_text")))
        .withColumn("first_record", csv_text.first_record(text))
        .withColumn(
            "header",
            F.transform(csv_text.fields(F.col("first_record")), csv_text.unquote),
        )
        .withColumn("status", status)
    )


def _extract_records(inspected: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return one row per data record, with its ``fields`` and the raw text of each requested column.

    Records are split into fields before the explode, so predicate pushdown stops at the generator
    instead of splitting each record again.
    """
    indices = {
        f"{column}_place": _place(F.lit(name)) for name, column in columns.items()
    }
    raw_values = {
        column: _field_at(F.col(f"{column}_place")) for column in columns.values()
    }
    records_before = (
        F.coalesce("records_before", F.lit(0))
        if "records_before" in inspected.columns
        else 0
    )
    return (
        inspected.withColumns(indices)
        .select("*", F.posexplode(_if_ok(_data_records())).alias("record_no", "fields"))
        .withColumns(
            {
                "record_no": F.col("record_no").cast("bigint") + 1 + records_before,
                **raw_values,
            }
        )
    )


def _data_records() -> Column:
    """Return the records after the header, each as an array of fields."""
    records = F.filter(
        csv_text.split_records(F.col("text")), lambda _, place: place > 0
    )
    return F.transform(records, csv_text.fields)


def _if_ok(value: Column) -> Column:
    """Return ``value`` for valid files, otherwise null. A filter would be pushed down and validate each file twice."""
    return F.when(F.col("status") == "ok", value)


def _column_names(*excluded: str) -> Column:
    return F.array_except("header", F.lit(["", *excluded]))


def _place(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or -1 if absent."""
    return F.array_position("header", name).cast("int") - 1


def _column_index_map(names: Column) -> Column:
    return F.map_from_arrays(names, F.transform(names, _place))


def _field_at(place: Column, fields: Column | str = "fields") -> Column:
    return csv_text.unquote(F.get(fields, place))


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
