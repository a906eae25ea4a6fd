"""DataFrame helpers shared by the corpus operators."""

import json
import string
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickerframe.session import materialize
from tickerframe.sources.filesystem import escape_glob

BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def lower_case_words(text: Column, pattern: str) -> Column:
    """Lowercase A-Z and extract all matches of ``pattern``. Non-ASCII letters keep their case."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(pattern),
        0,
    )


def nest_input_columns(
    rows: DataFrame, output_cols: Sequence[str], **temp_cols: Column
) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added ``temp_cols``.

    Columns in ``output_cols`` are excluded, so ``select("row.*", *output_cols)`` produces an operator's output.
    """
    input_cols = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.drop(*output_cols).columns
    ]
    return rows.select(
        F.struct(*input_cols).alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )


def literal_array(records: Iterable[Sequence], schema: str) -> Column:
    """Build a literal array of structs from tuples."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, record, strict=True)) for record in records]
    )
    return F.from_json(F.lit(records_json), ArrayType(struct_type))


def literal_frame(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, this needs no Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, schema))
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is at most ``max_bytes``.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    total_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (total_bytes or 0) <= max_bytes else df


def assign_bucketed_positions(
    rows: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Add a contiguous, zero-based ``position`` per ``group_col``, ordered by the ``lane`` bucket, then ``order_cols``.

    Each bucket is numbered independently and offset by the sizes of the preceding buckets, so no task holds an entire
    group. ``count_source`` is an optional, cheaper DataFrame to count, with the same groups and buckets as ``rows``.
    """
    bucket_counts = (
        (rows if count_source is None else count_source)
        .groupBy(group_col, "lane")
        .count()
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("lane")
    ) - F.col("count")
    # Repartition to avoid skew: offsets partitioned by group alone could send a whole group to one join task.
    offsets = bucket_counts.select(
        group_col, "lane", bucket_offset.alias("position")
    ).repartition(group_col, "lane")
    position_in_bucket = (
        F.row_number().over(Window.partitionBy(group_col, "lane").orderBy(*order_cols))
        - 1
    )
    return rows.join(offsets, [group_col, "lane"]).withColumn(
        "position", F.col("position") + position_in_bucket
    )


def with_stored_position(rows: DataFrame) -> DataFrame:
    """Add ``position``, each row's zero-based index across the numbered source Parquet files.

    This recovers the write order of a sorted table regardless of how files are assigned to tasks. Rows that are
    not read directly from Parquet have no stored order and get a null position.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_df = nest_input_columns(
            rows, ("position",), file=metadata["file_path"], index=metadata["row_index"]
        )
    except AnalysisException:
        return rows.withColumn("position", F.lit(None).cast("long"))
    file_offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    offsets = materialize(
        indexed_df.groupBy("file")
        .count()
        .select("file", file_offset.alias("rows_before"))
    )
    position = (F.col("rows_before") + F.col("index")).alias("position")
    return indexed_df.join(broadcast_if_small(offsets), "file").select(
        "row.*", position
    )
