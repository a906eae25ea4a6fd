"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from tickerframe.schemas import TABLE_SCHEMAS
from tickerframe.sources.filesystem import escape_glob

# Maximum input size of a micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 512 * 2**20

_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def file_stream_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int | str]:
    """Return file source options that ingest files of any age and limit the micro-batch size.

    By default Spark ignores files with a timestamp more than a week older than the newest it has seen, which
    could skip copied or restored files.
    """
    if files_per_batch:
        return {"maxFileAge": _MAX_FILE_AGE, "maxFilesPerTrigger": files_per_batch}
    return {
        "maxFileAge": _MAX_FILE_AGE,
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table with its declared schema, picking up files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **file_stream_options(spark, files_per_batch)
    )
    # A file stream accepts a single file only as a glob, hence the braces.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
