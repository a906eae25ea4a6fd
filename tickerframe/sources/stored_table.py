"""Versioned Parquet tables with atomic writes.

Every write goes to a new numbered subfolder and is committed once Spark creates its ``_SUCCESS``
marker. A job that fails mid-write therefore leaves the table unchanged, and nothing is overwritten
or deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerframe.errors import InputError
from tickerframe.sources.filesystem import escape_glob, find_paths, size_in_bytes

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d+)-(?P<kind>full|changes|combined)-[0-9a-f]+)/_SUCCESS",
    re.DOTALL,
)

# Compaction rewrites the full table only once the deltas reach this fraction of the snapshot size.
_REWRITE_RATIO = 0.25

_PARTITION = "partition"
_SCHEMA_FOLDER = "schema"


class _Version(NamedTuple):
    """A table version. ``kind`` is 'full' (snapshot), 'changes' (one upsert) or 'combined' (all upserts since the snapshot)."""

    number: int
    kind: str
    path: str


class StoredTable:
    """A merge-on-read table at ``path``: the latest full snapshot plus the deltas upserted since.

    An upsert writes only its input rows, as a delta. Deltas are compacted once there are ``max_changes`` of them, to
    keep reads cheap. ``partition_by`` is a low-cardinality expression derived from the key, such as its month.
    When it is set, each version has one subfolder per value, which allows partition pruning on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Column | None = None,
        max_changes: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_changes = max_changes
        self._partition = (
            None
            if partition_by is None
            else F.regexp_replace(partition_by.cast("string"), r"\W", "-")
        )
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally pruned to the partitions of the keys in ``near``.

        The returned DataFrame is not affected by later writes.
        """
        partitions = (
            None
            if near is None
            else [name for (name,) in near.select(self._partition).distinct().collect()]
        )
        snapshot, *deltas = self._live_versions()
        if not deltas:
            return self._scan([snapshot], partitions)
        self._require_key()
        changed_keys = self._scan(deltas, partitions).select(self.key).distinct()
        unchanged_rows = self._scan([snapshot], partitions).join(
            changed_keys, self.key, "left_anti"
        )
        return self._newest_rows(deltas, partitions).unionByName(unchanged_rows)

    def write(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with ``rows`` and return a DataFrame over the written files."""
        return self._scan([self._add_version(rows, "full")])

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing all existing rows with a matching key."""
        self._require_key()
        self._add_version(rows, "changes" if self.exists() else "full")
        snapshot, *deltas = self._live_versions()
        if len(deltas) < self.max_changes:
            return
        if self._size(*deltas) < _REWRITE_RATIO * self._size(snapshot):
            self._add_version(self._newest_rows(deltas), "combined")
        else:
            self._add_version(self.read(), "full")

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention job to remove."""
        versions = self._versions()
        live_versions = self._live_versions()
        return [version.path for version in versions if version not in live_versions]

    def _require_key(self) -> None:
        if not self.key:
            raise InputError(
                f"The table at {self.path} takes upserts, so it must be opened with its key"
            )

    def _versions(self) -> list[_Version]:
        matches = (
            _SUCCESS_MARKER_PATTERN.fullmatch(path)
            for path in find_paths(self.spark, self.path, "*/_SUCCESS")
        )
        return sorted(
            _Version(int(match["number"]), match["kind"], match["path"])
            for match in matches
            if match
        )

    def _live_versions(self) -> list[_Version]:
        live_versions: list[_Version] = []
        for version in self._versions():
            retained_versions = {
                "full": [],
                "combined": live_versions[:1],
                "changes": live_versions,
            }[version.kind]
            live_versions = [*retained_versions, version]
        if not live_versions:
            raise InputError(f"No table has been stored at {self.path}")
        return live_versions

    def _add_version(self, rows: DataFrame, kind: str) -> _Version:
        next_number = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        version = _Version(
            next_number,
            kind,
            f"{self.path}/{next_number:08d}-{kind}-{uuid.uuid4().hex[:12]}",
        )
        self._write_files(rows, version.path)
        return version

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        writer = rows.write
        if self._partition is not None:
            # Write an empty file to preserve the schema for reads that match no partition.
            rows.limit(0).write.parquet(f"{folder}/{_SCHEMA_FOLDER}")
            rebalanced = rows.withColumn(_PARTITION, self._partition).hint(
                "rebalance", _PARTITION
            )
            writer = rebalanced.write.partitionBy(_PARTITION).mode("append")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._schema = rows.schema

    def _scan(
        self,
        versions: Sequence[_Version],
        partitions: Sequence[str | None] | None = None,
    ) -> DataFrame:
        folders = [escape_glob(version.path) for version in versions]
        if partitions is not None:
            subfolders = ",".join(
                [
                    _SCHEMA_FOLDER,
                    *(f"{_PARTITION}={name}" for name in partitions if name),
                ]
            )
            folders = [f"{folder}/{{{subfolders}}}" for folder in folders]
        return self.spark.read.load(
            folders, "parquet", self._schema, recursiveFileLookup=True
        )

    def _size(self, *versions: _Version) -> int:
        return sum(size_in_bytes(self.spark, version.path) for version in versions)

    def _newest_rows(
        self, deltas: list[_Version], partitions: Sequence[str | None] | None = None
    ) -> DataFrame:
        scans = [self._scan([version], partitions) for version in deltas]
        if len(scans) == 1:
            return scans[0]
        versioned_scans = (
            scan.withColumn("_version", F.lit(index))
            for index, scan in enumerate(scans)
        )
        is_latest = F.col("_version") == F.max("_version").over(
            Window.partitionBy(self.key)
        )
        rows = reduce(DataFrame.unionByName, versioned_scans).withColumn(
            "_is_newest", is_latest
        )
        return rows.filter("_is_newest").drop("_version", "_is_newest")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return a DataFrame over the written files."""
    return StoredTable(rows.sparkSession, path).write(rows)
