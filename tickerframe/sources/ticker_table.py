"""A stored table of daily rows, optimized for per-ticker processing.

Files are bucketed by ticker, sorted by ticker and date, and written with small Parquet pages. Windows, model fits and
joins by ticker therefore need no shuffle, and a filter on a few tickers reads only the matching buckets and pages.

Spark supports bucketing only through its catalog, so each write or read registers an external table and drops it
immediately after use. The bucket count is stored in the files' column metadata, so any session can open them.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerframe.parallelism import get_shuffle_partitions
from tickerframe.schemas import BAR_KEY
from tickerframe.sources.filesystem import create_empty_file, has_entries
from tickerframe.sources.stored_table import StoredTable

# Parquet skips data at page granularity, so this is roughly how many extra rows a lookup reads.
PAGE_ROWS = 2048

_BUCKETS = "buckets"
_EXPAND_GLOBS = "__globPaths__"
_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": PAGE_ROWS,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    _EXPAND_GLOBS: False,
}


class TickerTable(StoredTable):
    """A :class:`StoredTable` bucketed by ``ticker`` and sorted by ``ticker`` and ``trade_date``.

    ``buckets`` also sets the number of tasks in a per-ticker job. It defaults to the existing table's bucket count, or
    to the session's number of shuffle partitions for a new table.
    """

    _ORDER: Sequence[str] = BAR_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("ticker",),
        buckets: int | None = None,
    ):
        super().__init__(spark, path, key)
        self.buckets = buckets
        self._schemas: dict[str, StructType] = {}

    def bucket_count(self) -> int:
        """Return the bucket count for the next write. Input with this many partitions by ticker needs no shuffle."""
        if self.buckets is None:
            existing_count = (
                _bucket_count(self._schema_of(self._live_versions()[0]))
                if self.exists()
                else None
            )
            self.buckets = existing_count or get_shuffle_partitions(self.spark)
        return self.buckets

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.bucket_count(), "ticker")

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        partitioned = self._dealt(rows).withMetadata(
            "ticker", {_BUCKETS: self.bucket_count()}
        )
        writer = (
            partitioned.write.bucketBy(self.buckets, "ticker")
            .sortBy(*self._ORDER)
            .options(**_WRITE_OPTIONS)
        )
        with self._table_name() as table_name:
            writer.saveAsTable(table_name, "parquet", path=folder)
        if has_entries(self.spark, folder):
            self._schemas[posixpath.basename(folder)] = partitioned.schema
        else:
            # Empty input produces no bucket files, so write an empty unbucketed file to preserve the schema.
            rows.limit(0).write.options(**_WRITE_OPTIONS).parquet(folder, mode="append")
        create_empty_file(self.spark, f"{folder}/_SUCCESS")

    def _scan(
        self, versions: Sequence, partitions: Sequence[str | None] | None = None
    ) -> DataFrame:
        schema = self._schema_of(versions[0])
        if len(versions) > 1 or (buckets := _bucket_count(schema)) is None:
            return super()._scan(versions)
        source_clause = f"({schema.toNullable().toDDL()}) USING parquet OPTIONS ({_EXPAND_GLOBS} false)"
        bucket_clause = f"CLUSTERED BY (ticker) SORTED BY ({', '.join(self._ORDER)}) INTO {buckets} BUCKETS"
        location = versions[0].path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} {source_clause} {bucket_clause} LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def _schema_of(self, version) -> StructType:
        """Return a version's schema, cached because inferring it runs a Spark job and versions are immutable."""
        folder_name = posixpath.basename(version.path)
        if folder_name not in self._schemas:
            self._schemas[folder_name] = super()._scan([version]).schema
        return self._schemas[folder_name]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit. Its files and query plans remain valid."""
        table_name = f"tickerframe_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class ModelTable(TickerTable):
    """A table with one large row per ticker, written and later joined on ticker without a shuffle.

    Each task writes one file if the input is already partitioned by ticker into ``buckets`` partitions.
    """

    _ORDER = ("ticker",)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows


def _bucket_count(schema: StructType) -> int | None:
    """Return the bucket count from the schema metadata, or None for unbucketed files."""
    return schema["ticker"].metadata.get(_BUCKETS)
