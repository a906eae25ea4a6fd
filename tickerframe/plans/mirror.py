"""Incrementally sync a stored price table with a folder whose files are added, modified and removed.

A manifest records each file's size and modification time as of its last read. A sync joins it with the folder listing
and opens only the files that differ. It marks those as pending, replaces their prices in a single write, and only then
commits their final status. The next run therefore completes an interrupted one, even if the folder has changed again.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.operators.cleaning import union_by_name
from tickerframe.plans.ingest import validate_files
from tickerframe.session import new_work_dir
from tickerframe.sources.price_files import (
    SKIP_REASONS,
    STANDARD_LAYOUT,
    FileLayout,
    repartition_for_parsing,
    parse_prices,
    skipped_files,
    ticker_from_path,
)
from tickerframe.sources.price_folder import (
    SPLIT_BYTES,
    list_folder,
    read_listed_files,
    scan_whole_files,
)
from tickerframe.sources.stored_table import StoredTable, store
from tickerframe.sources.task_files import arrow_uri

_FILE_KEY = ["file_path", "ticker"]
_FILE_STAT_COLUMNS = ["size", "modified_us"]


@dataclass(frozen=True)
class SyncReport:
    """The result of a sync.

    ``changes`` lists the price files whose ``change_kind`` is 'added', 'changed' or 'removed'. ``files`` also includes
    'unchanged' files, with each file's ``status`` and row counts before and after; reading it scans the price table.
    """

    changes: DataFrame
    files: DataFrame


class PriceMirror:
    """Maintains the ``prices`` and ``manifest`` tables in ``output``. Every run must use the same ``layout``."""

    def __init__(
        self, spark: SparkSession, output: str, layout: FileLayout = STANDARD_LAYOUT
    ):
        self.spark, self.layout = spark, layout
        self._prices = StoredTable(spark, f"{output}/prices", ["ticker"])
        self._manifest = StoredTable(spark, f"{output}/manifest", ["file_path"])

    def sync_folder(
        self,
        folder: str,
        retry_unreadable: bool = False,
        split_bytes: int = SPLIT_BYTES,
    ) -> SyncReport:
        """Sync the table with a folder. ``retry_unreadable`` treats previously unreadable files as changed.

        If only Spark's native reader can access the folder, unchanged files are also opened, but not parsed.
        """
        if arrow_uri(self.spark, folder) is None:
            return self.sync_files(
                scan_whole_files(self.spark, folder), retry_unreadable
            )
        listing = list_folder(self.spark, folder)
        return self._sync(
            listing,
            lambda to_read: read_listed_files(to_read, folder, split_bytes),
            retry_unreadable,
        )

    def sync_files(
        self, files: DataFrame, retry_unreadable: bool = False
    ) -> SyncReport:
        """Sync the table with a folder snapshot given as rows of ``file_path``, ``modified_at`` and ``file_text``."""
        size = (
            F.col("size")
            if "size" in files.columns
            else F.octet_length("file_text").cast("bigint")
        )
        listing = files.select(
            "file_path",
            size.alias("size"),
            F.unix_micros("modified_at").alias("modified_us"),
        )
        return self._sync(
            listing,
            lambda to_read: files.join(to_read, "file_path", "left_semi"),
            retry_unreadable,
        )

    def prices(self) -> DataFrame:
        """Return the price records of all successfully loaded files."""
        return self._prices.read().filter(F.isnotnull("record_no"))

    def manifest(self) -> DataFrame:
        """Return the folder's price files with their ``size``, ``modified_us`` and ``status`` as of the last read."""
        return self._manifest.read().filter(F.col("status") != "removed")

    def skipped_files(self) -> DataFrame:
        """Return the price files that failed to load, each with its skip reason."""
        return skipped_files(
            self.manifest().filter(F.col("status").isin(*SKIP_REASONS))
        )

    def _sync(
        self,
        listing: DataFrame,
        reader: Callable[[DataFrame], DataFrame],
        retry_unreadable: bool,
    ) -> SyncReport:
        source_files = listing.withColumn(
            "ticker", ticker_from_path(F.col("file_path"))
        ).filter(F.isnotnull("ticker"))
        changes = store(
            self._changes(source_files, retry_unreadable),
            new_work_dir(self.spark, "changes"),
        )
        previous_prices = self.prices() if self._prices.exists() else None
        if previous_prices is None or not changes.isEmpty():
            self._apply(
                changes, reader(changes.filter(F.col("change_kind") != "removed"))
            )
        previous_prices = (
            self.prices().limit(0) if previous_prices is None else previous_prices
        )
        return SyncReport(
            changes.drop(*_FILE_STAT_COLUMNS), self._files(changes, previous_prices)
        )

    def _changes(self, source_files: DataFrame, retry_unreadable: bool) -> DataFrame:
        if not self._manifest.exists():
            return source_files.select(
                *_FILE_KEY, *_FILE_STAT_COLUMNS, F.lit("added").alias("change_kind")
            )
        current = source_files.select(
            *_FILE_KEY, F.struct(*_FILE_STAT_COLUMNS).alias("now")
        )
        previous = self.manifest().select(
            *_FILE_KEY, F.struct(*_FILE_STAT_COLUMNS).alias("seen"), "status"
        )
        needs_retry = F.col("status").isin(
            ["pending", "unreadable"] if retry_unreadable else ["pending"]
        )
        kind = F.when(F.isnull("seen"), "added").when(F.isnull("now"), "removed")
        kind = kind.when(
            needs_retry | (F.col("now") != F.col("seen")), "changed"
        ).alias("change_kind")
        return (
            current.join(previous, _FILE_KEY, "full")
            .select(*_FILE_KEY, "now.*", kind)
            .filter(F.isnotnull("change_kind"))
        )

    def _apply(self, changes: DataFrame, files: DataFrame) -> None:
        self._manifest.upsert(
            changes.select(
                *_FILE_KEY, *_FILE_STAT_COLUMNS, F.lit("pending").alias("status")
            )
        )
        validated = validate_files(
            files, new_work_dir(self.spark, "screening"), layout=self.layout
        )
        records = parse_prices(
            repartition_for_parsing(validated.files, self.layout), self.layout
        )
        # A tombstone row (null record number) replaces a ticker's old rows even if it has no new records.
        self._prices.upsert(union_by_name(records, changes.select("ticker")))
        status = F.when(F.col("change_kind") == "removed", "removed").otherwise(
            F.coalesce("reason", F.lit("ok"))
        )
        changes_with_reasons = changes.join(validated.skipped, _FILE_KEY, "left")
        self._manifest.upsert(
            changes_with_reasons.select(
                *_FILE_KEY, *_FILE_STAT_COLUMNS, status.alias("status")
            )
        )

    def _files(self, changes: DataFrame, previous_prices: DataFrame) -> DataFrame:
        metrics = {
            "n_records": F.count("*"),
            "n_closes": F.count("close_price"),
            "last_date": F.max("trade_date"),
        }
        current_stats = (
            self.prices()
            .groupBy("ticker")
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
        )
        return (
            self.manifest()
            .join(changes, _FILE_KEY, "full")
            .join(
                previous_prices.groupBy("ticker").agg(
                    F.count("*").alias("n_records_before")
                ),
                "ticker",
                "left",
            )
            .join(current_stats, "ticker", "left")
            .select("file_path", "change_kind", "status", "n_records_before", *metrics)
            .fillna(
                {
                    "change_kind": "unchanged",
                    "n_records_before": 0,
                    "n_records": 0,
                    "n_closes": 0,
                }
            )
        )
