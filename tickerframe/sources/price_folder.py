"""Read a folder of price files into rows of text for :mod:`tickerframe.sources.price_files`.

Both listing and reading run on executors, so the listing is never collected to the driver, a join with a manifest
determines which files are opened, and no text is copied. Large files can be of any size and are read in chunks that
each start with the file's header.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerframe.errors import InputError, NoPriceFilesError, require_at_least
from tickerframe.session import new_work_dir
from tickerframe.sources.filesystem import absolute_path, escape_glob, is_folder
from tickerframe.sources.price_files import ticker_from_path
from tickerframe.sources.record_ranges import compute_record_ranges
from tickerframe.sources.stored_table import store
from tickerframe.sources.task_files import ARROW_SCHEMES, TaskFolder, arrow_uri

# Files larger than this are scanned and read in splits of this size.
SPLIT_BYTES = 4 * 2**20

READS_SCHEMA = (
    "file_path string, size bigint, modified_us bigint, header_end bigint, start bigint, end bigint, "
    "records_before bigint, is_malformed boolean"
)

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.binary(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_us": pa.int64(),
    }
)
_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "modified_us": pa.int64()}
)
_TEXT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_text": pa.string(),
        "records_before": pa.int64(),
        "is_malformed": pa.bool_(),
    }
)
_LISTING_BATCH_ROWS = 10_000
_TEXT_BATCH_BYTES = 4 * 2**20
_TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**16


def read_price_folder(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return ``file_path`` and ``file_text`` for every file in ``folder``, with one row per chunk for large files.

    Only price files are opened. The text is null if a file is unreadable, is not UTF-8 or changes after this call.
    Falls back to :func:`scan_whole_files` if tasks cannot open the folder directly.
    """
    if arrow_uri(spark, folder) is None:
        return scan_whole_files(spark, folder)
    return read_listed_files(list_folder(spark, folder), folder, split_bytes)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_path``, ``size`` and ``modified_us`` (microseconds). Every action repeats the listing.

    Top-level entries can only be listed sequentially. They are then repartitioned across all cores to fetch file
    metadata and walk subfolders, since each of those operations costs a round trip on a network mount.
    """
    uri = _task_uri(spark, folder)

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(TaskFolder(uri).entries(), _ENTRY_SCHEMA)

    def fetch_file_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        return _to_record_batches(
            chain.from_iterable(map(TaskFolder(uri).files_of, entries)), _LISTING_SCHEMA
        )

    entries_df = spark.range(1, numPartitions=1).mapInArrow(
        list_entries, from_arrow_schema(_ENTRY_SCHEMA)
    )
    # Partition by name so that no entry is lost or duplicated if a retry after executor loss lists in another order.
    repartitioned = entries_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    return repartitioned.mapInArrow(
        fetch_file_metadata, from_arrow_schema(_LISTING_SCHEMA)
    )


def read_listed_files(
    listing: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like :func:`read_price_folder`, but read only the files in ``listing``."""
    read_plan, n_tasks = plan_reads(listing, folder, split_bytes)
    return execute_read_plan(read_plan, folder, n_tasks)


def plan_reads(
    listing: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, int]:
    """Store the byte ranges to read for each listed file or chunk, and return this plan with its task count."""
    require_at_least(1, split_bytes=split_bytes)
    spark = listing.sparkSession
    is_price_file = ticker_from_path(F.col("file_path")).isNotNull()
    files = store(listing.select(_LISTING_SCHEMA.names), new_work_dir(spark, "listing"))
    size = F.when(is_price_file, F.col("size"))
    is_large = F.coalesce(size, F.lit(0)) > split_bytes
    cost_bytes, n_large = files.agg(
        F.sum(size + _OPEN_COST_BYTES), F.count_if(is_large)
    ).first()
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((cost_bytes or 0) / _TASK_BYTES),
    )
    null_range = dict.fromkeys(
        ("start", "end", "records_before"), F.lit(None).cast("bigint")
    )
    read_plan = files.where(~is_large).withColumns(
        {"header_end": size, **null_range, "is_malformed": F.lit(False)}
    )
    if n_large:
        chunks = compute_record_ranges(
            files.where(is_large), _task_uri(spark, folder), split_bytes, n_tasks
        )
        read_plan = read_plan.unionByName(store(chunks, new_work_dir(spark, "pieces")))
    return read_plan, n_tasks


def execute_read_plan(read_plan: DataFrame, folder: str, tasks: int) -> DataFrame:
    """Read the text for a batch or streaming plan from :func:`plan_reads`, balanced across ``tasks`` partitions."""
    uri = _task_uri(read_plan.sparkSession, folder)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(uri)
        rows = []
        buffered_bytes = 0
        for read_spec in (
            read_spec for batch in batches for read_spec in batch.to_pylist()
        ):
            rows.append(read_spec | {"file_text": _read_text(source, read_spec)})
            buffered_bytes += _OPEN_COST_BYTES // 16 + len(rows[-1]["file_text"] or "")
            if buffered_bytes >= _TEXT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)

    def read_matching(condition: str) -> DataFrame:
        return (
            read_plan.where(condition)
            .repartition(tasks)
            .mapInArrow(read_ranges, from_arrow_schema(_TEXT_SCHEMA))
        )

    # Make records_before provably null or non-null in each union branch, so Spark can prune the one a filter excludes.
    whole_files = read_matching("records_before IS NULL").withColumn(
        "records_before", F.lit(None).cast("bigint")
    )
    return whole_files.unionByName(
        read_matching("records_before IS NOT NULL").fillna(0, "records_before")
    )


def scan_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each price file's ``file_path``, ``modified_at``, ``size`` and ``file_text`` with the binaryFile source.

    This works on any file system that Spark supports, with that source's limitations: the driver holds the listing,
    files must be under 2 GB, and empty files and names that start with an underscore or contain a colon are skipped.
    """
    _require_folder(spark, folder)
    options = dict.fromkeys(
        ("recursiveFileLookup", "ignoreCorruptFiles", "ignoreMissingFiles"), True
    )
    # A plus sign is literal in a URI path, so escape it to keep url_decode from turning it into a space.
    path = F.replace(
        F.regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    file_path = F.substr(
        F.url_decode(path), F.lit(len(absolute_path(spark, folder).rstrip("/")) + 2)
    )
    scan = spark.read.load(escape_glob(folder), "binaryFile", **options)
    files = scan.where(
        ticker_from_path(file_path).isNotNull() & ~file_path.contains(":")
    )
    files = files.withColumns(
        {
            "file_path": file_path,
            "file_text": F.try_validate_utf8(files.content.cast("string")),
        }
    )
    # Selecting only metadata does not open the files, so unreadable ones keep their row on the left of the join.
    listing = files.selectExpr(
        "file_path", "modificationTime AS modified_at", "length AS size"
    )
    return listing.join(files.select("file_path", "file_text"), "file_path", "left")


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not is_folder(spark, folder):
        raise NoPriceFilesError(f"The folder {folder} does not exist")


def _task_uri(spark: SparkSession, folder: str) -> str:
    _require_folder(spark, folder)
    if (uri := arrow_uri(spark, folder)) is None:
        raise InputError(
            f"Tasks cannot open {folder}; they know the schemes {', '.join(ARROW_SCHEMES)}"
        )
    return uri


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _LISTING_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _read_text(folder: TaskFolder, spec: dict) -> str | None:
    if spec["header_end"] is None:
        return None
    try:
        with folder.open(spec) as source:
            header = source.read_at(spec["header_end"], 0)
            records = (
                b""
                if spec["start"] is None
                else source.read_at(spec["end"] - spec["start"], spec["start"])
            )
        return (header + records).decode()
    except (OSError, UnicodeDecodeError):
        return None
