"""Ingest each price file exactly once as it arrives, skipping and recording invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerframe.sources.filesystem import escape_glob, is_folder
from tickerframe.sources.price_files import (
    audit_chunks,
    split_large_files,
    is_from_folder,
    merge_audits,
    parse_prices,
    skipped_files,
    ticker_from_path,
)
from tickerframe.sources.price_folder import (
    READS_SCHEMA,
    SPLIT_BYTES,
    list_folder,
    plan_reads,
    execute_read_plan,
)
from tickerframe.streaming.base import build_stream_writer

_PRICE_SCHEMA = (
    "ticker string, record_no bigint, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume double, venue string, other_columns map<string, string>"
)
_AUDIT_SCHEMA = (
    "file_path string, ticker string, status string, n_columns int, n_records bigint"
)


class PriceFileLoader:
    """A resumable loader that appends to the Parquet tables ``prices`` and ``audit`` in ``folder``.

    Files are validated and parsed independently, so the queries are stateless, and Spark's file sink makes each append
    exactly-once. Batches are partitioned evenly, so each writes one file per core regardless of its input file count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, files: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Load a stream of ``(file_path, file_text)``; ``interval`` is a Spark duration such as '1 minute'."""
        parallelism = self.spark.sparkContext.defaultParallelism
        partitioned = (
            files
            if is_from_folder(files)
            else split_large_files(files).repartition(parallelism)
        )
        tables = {"prices": parse_prices(partitioned), "audit": audit_chunks(files)}
        return [
            build_stream_writer(
                stream, f"{self.folder}/checkpoint/{name}", interval
            ).start(f"{self.folder}/{name}", "parquet")
            for name, stream in tables.items()
        ]

    def catch_up(self, files: DataFrame) -> DataFrame:
        """Load all available files and return the :meth:`result`."""
        queries = self.start(files)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def watch(self, price_folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Return a stream of the files that :meth:`sweep` discovers in ``price_folder``, starting with existing files.

        A file must be complete when it appears, and is loaded once even if it changes later.
        """
        self.sweep(price_folder, split_bytes)
        read_plan = self.spark.readStream.schema(READS_SCHEMA).parquet(
            escape_glob(f"{self.folder}/manifest")
        )
        return execute_read_plan(
            read_plan, price_folder, self.spark.sparkContext.defaultParallelism
        )

    def sweep(self, price_folder: str, split_bytes: int = SPLIT_BYTES) -> None:
        """Add new price files to the ``manifest`` table. Listing and comparison run in tasks; no contents are copied."""
        manifest_path = f"{self.folder}/manifest"
        new_files = list_folder(self.spark, price_folder).filter(
            ticker_from_path(F.col("file_path")).isNotNull()
        )
        if is_folder(self.spark, manifest_path):
            new_files = new_files.join(
                self._read("manifest", READS_SCHEMA), "file_path", "left_anti"
            )
            if new_files.isEmpty():
                return
        read_plan, _ = plan_reads(new_files, price_folder, split_bytes)
        # Write all splits of a file to the same part file, so an interruption cannot leave it partially registered.
        read_plan.repartition("file_path").write.mode("append").option(
            "maxRecordsPerFile", 0
        ).parquet(manifest_path)

    def prices(self) -> DataFrame:
        """Return the records of all files loaded so far."""
        return self._read("prices", _PRICE_SCHEMA)

    def skipped_files(self) -> DataFrame:
        """Return the files skipped so far, with the reason for each."""
        return skipped_files(self._audit())

    def result(self) -> DataFrame:
        """Return one row per processed price file, with its ``status`` and statistics of its loaded records."""
        price_stats = (
            self.prices()
            .groupBy("ticker")
            .agg(
                F.count("*").alias("n_records"),
                F.count("close_price").alias("n_closes"),
                F.min("trade_date").alias("first_date"),
                F.max("trade_date").alias("last_date"),
            )
        )
        file_statuses = (
            self._audit()
            .filter(F.col("status") != "ignored")
            .select("ticker", "status")
        )
        return file_statuses.join(price_stats, "ticker", "left").fillna(
            0, ["n_records", "n_closes"]
        )

    def _audit(self) -> DataFrame:
        return merge_audits(self._read("audit", _AUDIT_SCHEMA))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )
