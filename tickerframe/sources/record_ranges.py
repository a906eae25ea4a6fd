"""Split large CSV files into record-aligned byte ranges, without any task reading a whole file.

A line feed ends a record only outside quotes, and a split's initial quote state depends on all preceding bytes.
Each split is therefore scanned independently for both initial states. A split either preserves the state, toggles it,
or resets it to a fixed value. The running parity of toggles since the last reset then gives each split's actual
initial state, using only one small row of statistics per split.

The grammar matches :mod:`tickerframe.functions.csv_text`, where a quote opens only at the start of a field.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickerframe.functions.csv_text import BYTE_ORDER_MARK
from tickerframe.functions.windows import preceding_frame, unbounded_frame, so_far
from tickerframe.sources.task_files import TaskFolder, read_lines

# A record must fit in task memory. Files with a longer record are reported as unreadable.
MAX_RECORD_BYTES = 128 * 2**20

# Per-split counts of record endings and of unquoted commas: in total, up to the first and last record endings, and
# the maximum between consecutive endings. The ``*_end`` fields are file offsets. ``open_end`` is the split's end
# offset, set only if the split ends inside quotes.
_SPLIT_STATS_FIELDS = (
    "n_records",
    "n_commas",
    "first_commas",
    "last_commas",
    "most_commas",
    "first_end",
    "last_end",
    "open_end",
)
_SPLIT_STATS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SPLIT_STATS_FIELDS, pa.int64())))


def compute_record_ranges(
    files: DataFrame, folder_uri: str, split_bytes: int, tasks: int
) -> DataFrame:
    """Return one row per chunk of the non-empty ``files``, with ``header_end``, ``start`` and ``end`` byte offsets.

    ``records_before`` counts the data records in the file's preceding chunks. A file that ``is_malformed`` or has no
    data records gets one header-only row with a null ``records_before``. Unreadable files also have a null
    ``header_end``.
    """

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(folder_uri)
        for batch in batches:
            split_stats = [
                _compute_split_stats(folder, split, split_bytes)
                for split in batch.to_pylist()
            ]
            yield batch.append_column(
                "surveys", pa.array(split_stats, _SPLIT_STATS_TYPE)
            )

    offsets = F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes))
    splits = files.withColumn("offset", F.explode(offsets)).repartition(tasks)
    schema = splits.withColumn(
        "surveys", F.lit(None).cast(from_arrow_type(_SPLIT_STATS_TYPE))
    ).schema
    return _splits_to_chunks(
        _resolve_split_stats(splits.mapInArrow(scan_splits, schema)),
        files.columns,
        split_bytes,
    )


def _resolve_split_stats(splits: DataFrame) -> DataFrame:
    """Select the statistics that match each split's actual initial quote state."""
    window = Window.partitionBy("file_path").orderBy("offset")
    open_from_outside, open_from_inside = (
        F.col("surveys")[state]["open_end"].isNotNull() for state in (0, 1)
    )
    reset = F.when(
        open_from_outside == open_from_inside,
        F.col("swaps") + open_from_outside.cast("int"),
    )
    state = (
        F.col("swaps")
        + F.coalesce(
            F.last(reset, ignorenulls=True).over(preceding_frame(window)), F.lit(0)
        )
    ) % 2
    return (
        splits.withColumn(
            "swaps",
            F.count(F.when(open_from_outside & ~open_from_inside, 1)).over(
                preceding_frame(window)
            ),
        )
        .withColumn("survey", F.get("surveys", state.cast("int")))
        .select(*splits.drop("surveys").columns, "survey.*")
    )


def _splits_to_chunks(
    splits: DataFrame, file_columns: list[str], split_bytes: int
) -> DataFrame:
    """Convert splits to chunks, each running from the last record boundary before its split to the last within it."""
    window = Window.partitionBy("file_path").orderBy("offset")
    commas_before = F.sum("n_commas").over(so_far(window)) - F.col("n_commas")
    cumulative_commas = {
        name: F.col(name) + commas_before for name in ("first_commas", "last_commas")
    }
    chunk_stats = {
        "start": F.coalesce(F.max("last_end").over(preceding_frame(window)), F.lit(0)),
        "spanning_commas": F.col("first_commas")
        - F.coalesce(F.max("last_commas").over(preceding_frame(window)), F.lit(0)),
        "records_so_far": F.sum("n_records").over(so_far(window)),
    }
    length = F.col("last_end") - F.col("start")
    is_unreadable = F.isnull("n_records") | F.coalesce(
        length > MAX_RECORD_BYTES + split_bytes, F.lit(False)
    )
    max_commas = F.max(F.greatest("spanning_commas", "most_commas"))
    header_commas = F.min("first_commas")
    has_extra_fields = F.coalesce(
        max_commas.over(unbounded_frame(window))
        > header_commas.over(unbounded_frame(window)),
        F.lit(False),
    )
    # If the header has an unclosed quote, use its first lines to check for a date column.
    first_end, first_open_end = (
        F.first(name, True).over(unbounded_frame(window))
        for name in ("first_end", "open_end")
    )
    file_stats = {
        "is_readable": ~F.max(is_unreadable).over(unbounded_frame(window)),
        "is_malformed": has_extra_fields
        | F.last("open_end").over(unbounded_frame(window)).isNotNull(),
        "header_end": F.coalesce(first_end, first_open_end, F.lit(0)),
        "has_data": F.max("records_so_far").over(unbounded_frame(window)) > 1,
    }
    is_splittable = F.col("is_readable") & ~F.col("is_malformed") & F.col("has_data")
    records_before = F.greatest(
        F.col("records_so_far") - F.col("n_records") - 1, F.lit(0)
    )
    split_has_data = (F.col("n_records") > 0) & (F.col("records_so_far") > 1)
    return (
        splits.withColumns(cumulative_commas)
        .withColumns(chunk_stats)
        .withColumns(file_stats)
        .where(F.when(is_splittable, split_has_data).otherwise(F.col("offset") == 0))
        .select(
            *file_columns,
            F.when(F.col("is_readable"), F.col("header_end")).alias("header_end"),
            F.when(is_splittable, F.greatest("start", "header_end")).alias("start"),
            F.when(is_splittable, F.col("last_end")).alias("end"),
            F.when(is_splittable, records_before).alias("records_before"),
            "is_malformed",
        )
    )


def _compute_split_stats(
    folder: TaskFolder, split: dict, split_bytes: int
) -> list[dict] | None:
    """Return statistics for starting outside and inside quotes, or None if the split is unreadable or not UTF-8."""
    try:
        with folder.open(split) as source:
            end = min(split["offset"] + split_bytes, split["size"])
            start, lines = read_lines(source, split["offset"], end, MAX_RECORD_BYTES)
        lines.decode()
    except (OSError, UnicodeDecodeError):
        return None
    if start == 0 and lines.startswith(bom := BYTE_ORDER_MARK.encode()):
        start, lines = len(bom), lines[len(bom) :]
    return list(_compute_line_stats(lines, start))


def _compute_line_stats(lines: bytes, start: int) -> Iterator[dict]:
    data = np.frombuffer(lines if lines.endswith(b"\n") else lines + b"\r\n", np.uint8)
    all_commas = np.flatnonzero(data == ord(","))
    newlines = np.flatnonzero(data == ord("\n"))
    line_ends = newlines[
        np.diff(newlines, prepend=-1) > 1 + (data[newlines - 1] == ord("\r"))
    ]
    # An even-length run of quotes preserves the state. An odd one closes a quoted field, or opens one at a field start.
    edges = np.flatnonzero(np.diff(data == ord('"'), prepend=False))
    odd_runs = edges[0::2][(edges[1::2] - edges[0::2]) % 2 == 1]
    can_open = np.isin(data[odd_runs - 1], list(b",\n"))
    for state in (0, 1):
        toggles = state + np.cumsum(can_open)
        in_quotes = (
            np.append(
                state,
                (toggles - np.maximum.accumulate(np.where(can_open, 0, toggles))) % 2,
            )
            == 1
        )
        commas, ends = (
            offsets[~in_quotes[np.searchsorted(odd_runs, offsets)]]
            for offsets in (all_commas, line_ends)
        )
        comma_counts = np.searchsorted(commas, ends)
        ends = start + np.minimum(ends + 1, len(lines))
        stats = {
            "n_records": len(ends),
            "n_commas": len(commas),
            "most_commas": np.diff(comma_counts).max(initial=0),
        }
        if len(ends):
            stats.update(
                first_commas=comma_counts[0],
                last_commas=comma_counts[-1],
                first_end=ends[0],
                last_end=ends[-1],
            )
        yield stats | {"open_end": start + len(lines) if in_quotes[-1] else None}
