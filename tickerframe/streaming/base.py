"""Base class and shared helpers for incremental jobs.

State is kept in stored tables rather than in Spark's state store, which would have to retain every key
indefinitely. Applying a batch is idempotent, so a batch that Spark replays after a restart is neither
lost nor double-counted. Date-keyed state is partitioned by month, so the cost of a batch scales with the
partitions it touches rather than with the total table size.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerframe.operators.versions import get_latest_versions
from tickerframe.sources.stored_table import StoredTable

_TICKER_BUCKETS = 16


def build_stream_writer(
    stream: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` or, if there is none, processes the available input and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


class IncrementalJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint in ``folder``."""

    # Spark cannot prune source columns from inside foreachBatch, so these are selected up front.
    INPUT_COLUMNS: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[StoredTable] = []

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the stored tables with one batch of :attr:`INPUT_COLUMNS`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches applied so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Apply each micro-batch of ``stream``; ``interval`` is a Spark duration such as '1 minute'."""
        writer = build_stream_writer(
            stream.select(*self.INPUT_COLUMNS), f"{self.folder}/checkpoint", interval
        )
        return writer.foreachBatch(lambda batch, _: self.apply(batch)).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result, which is empty if no input has ever arrived."""
        self.start(stream).awaitTermination()
        if not all(table.exists() for table in self._tables):
            self.apply(
                self.spark.createDataFrame(
                    [], stream.select(*self.INPUT_COLUMNS).schema
                )
            )
        return self.result()

    def table(
        self, name: str, *key: str, partition_by: Column | None = None
    ) -> StoredTable:
        """Register a stored table with the job and return it."""
        self._tables.append(
            StoredTable(self.spark, f"{self.folder}/{name}", key, partition_by)
        )
        return self._tables[-1]


def ticker_bucket() -> Column:
    """Return a hash partition expression for tables with few rows per ticker, so reads can be pruned by ticker."""
    return F.pmod(F.xxhash64("ticker"), _TICKER_BUCKETS)


def upsert_versions(table: StoredTable, batch: DataFrame, version_column: str) -> None:
    """Upsert the rows selected by :func:`filter_newer_versions`, reading only the partitions ``batch`` touches."""
    existing_rows = table.read(near=batch) if table.exists() else batch.limit(0)
    table.upsert(filter_newer_versions(batch, existing_rows, table.key, version_column))


def filter_newer_versions(
    batch: DataFrame, existing_rows: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Return the latest row per key in ``batch`` where the key is new or the version exceeds the existing one."""
    existing_versions = existing_rows.select(
        *key, F.col(version_column).alias("_stored")
    )
    is_newer = F.isnull("_stored") | (F.col(version_column) > F.col("_stored"))
    return (
        get_latest_versions(batch, key, version_column)
        .join(existing_versions, list(key), "left")
        .filter(is_newer)
        .drop("_stored")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the block and unpersist them on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
