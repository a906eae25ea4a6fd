"""Partition documents into size-balanced shards via fixed virtual slots, using only built-in functions.

Each document's text is hashed to one of thousands of slots, and a persisted, versioned map assigns slots to shards.
When the corpus or shard count changes, the map is updated incrementally, so only documents in reassigned slots
move. Identical texts share a slot and therefore a shard. The exception is a hot key, a text whose duplicates exceed
the target shard size: it is salted by document id across as many consecutive slots as the shards needed to hold it.

Only one number per slot and at most one hot key per shard are collected to the driver.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.frames import (
    broadcast_if_small,
    nest_input_columns,
    literal_frame,
    text_or_empty,
)
from tickerframe.session import materialize
from tickerframe.sources.filesystem import escape_glob
from tickerframe.sources.stored_table import StoredTable

OUTPUT_COLUMNS = ("virtual_slot", "position", "shard")

_RECORD_OVERHEAD_BYTES = 8
_MAP_SCHEMA = (
    "version int, n_shards int, virtual_slot int, shard int, bytes long, spread boolean"
)


class SlotMap(NamedTuple):
    """One slot map version: each slot's shard and size in bytes, and the base slots of salted texts (``spread``)."""

    version: int
    n_shards: int
    shards: list[int]
    loads: list[int]
    spread: list[int]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the map as a DataFrame with one row per slot."""
        rows = (
            (
                self.version,
                self.n_shards,
                slot,
                shard,
                self.loads[slot],
                slot in self.spread,
            )
            for slot, shard in enumerate(self.shards)
        )
        return literal_frame(spark, rows, _MAP_SCHEMA)


def record_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of its text plus a fixed overhead."""
    return F.octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    base_dir: str,
    n_shards: int,
    n_slots: int = 4096,
    file_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write the next slot map version to ``base_dir``, and add ``virtual_slot``, ``position`` and ``shard``.

    ``position`` is contiguous from 0 within each shard, ordered by id hash. Each task handles at most about
    ``file_bytes`` of a shard. ``n_slots`` cannot change after the first version is written to a directory.

    Null and empty texts are treated as identical, and their size is just the overhead. Duplicate rows each get a
    position, ``doc_id`` may be null, and documents larger than a shard are not split. Ties go to the lower shard id.
    Empty input returns an empty DataFrame. Existing ``OUTPUT_COLUMNS`` are overwritten; all other columns are
    preserved regardless of name.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            "There must be at least one shard, and at least as many slots as shards"
        )
    spark = docs.sparkSession
    previous_map = read_slot_map(docs.sparkSession, base_dir)
    if previous_map and len(previous_map.shards) != n_slots:
        raise ValueError(
            f"The map in {base_dir} has {len(previous_map.shards)} slots, and that number cannot change"
        )
    hashed_docs = nest_input_columns(
        docs,
        OUTPUT_COLUMNS,
        digest=F.xxhash64(text_or_empty()),
        draw=F.xxhash64("doc_id"),
        size=record_size(),
    )
    keys = materialize(hashed_docs.drop("row"))

    def collect_slot_loads(slot_col: Column) -> list[int]:
        totals = dict(keys.groupBy(slot_col).sum("size").collect())
        return [totals.get(slot, 0) for slot in range(n_slots)]

    slot_col = F.pmod("digest", n_slots).cast("int")
    loads, salt_counts = collect_slot_loads(slot_col), {}
    target_shard_bytes = sum(loads) / n_shards
    if skewed_slots := [
        slot for slot, load in enumerate(loads) if load > target_shard_bytes
    ]:
        hot_key_candidates = (
            keys.filter(slot_col.isin(skewed_slots))
            .groupBy("digest")
            .agg(F.ceil(F.sum("size") / target_shard_bytes).alias("parts"))
        )
        salt_counts = dict(hot_key_candidates.filter(F.col("parts") > 1).collect())
    if salt_counts:
        salts = [
            F.when(F.col("digest") == digest, F.pmod("draw", count))
            for digest, count in salt_counts.items()
        ]
        slot_col = ((slot_col + F.coalesce(*salts, F.lit(0))) % n_slots).cast("int")
        loads = collect_slot_loads(slot_col)
    salted_slots = sorted({digest % n_slots for digest in salt_counts})
    shards = balance_slots(
        loads, n_shards, previous_map.shards if previous_map else None
    )
    slot_map = SlotMap(
        previous_map.version + 1 if previous_map else 1,
        n_shards,
        shards,
        loads,
        salted_slots,
    )
    slot_map_df = (
        StoredTable(spark, f"{base_dir}/slot_map")
        .write(slot_map.to_frame(spark))
        .select("virtual_slot", "shard")
    )
    partitions_per_shard = max(math.ceil(target_shard_bytes / file_bytes), 1)
    partition_id = (
        F.col("shard") * partitions_per_shard
        + F.pmod(F.xxhash64("draw"), partitions_per_shard)
    ).cast("int")

    def assign_partitions(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("virtual_slot", slot_col)
            .join(F.broadcast(slot_map_df), "virtual_slot")
            .withColumn("lane", partition_id)
        )

    row_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets = materialize(
        assign_partitions(keys)
        .groupBy("shard", "lane")
        .count()
        .select("lane", row_offset.alias("position"))
    )
    # Use "lane" as the partition id to get one task each. Hash partitioning would cause collisions and cap the task
    # count at the session's shuffle partition setting.
    partitioned_docs = (
        assign_partitions(hashed_docs)
        .join(broadcast_if_small(offsets), "lane")
        .repartitionById(n_shards * partitions_per_shard, "lane")
    )
    position_in_partition = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("draw", "digest")
        )
        - 1
    )
    return partitioned_docs.withColumn(
        "position", F.col("position") + position_in_partition
    ).select("row.*", *OUTPUT_COLUMNS)


def write_shards(
    docs: DataFrame,
    base_dir: str,
    n_shards: int,
    n_slots: int = 4096,
    file_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to ``<base_dir>/version-<n>/shard=<k>`` and read it back."""
    spark = docs.sparkSession
    assigned = assign_shards(docs, base_dir, n_shards, n_slots, file_bytes)
    path = f"{base_dir}/version-{read_slot_map(spark, base_dir).version}"
    assigned.write.partitionBy("shard").parquet(path, compression="zstd")
    return spark.read.schema(assigned.schema).parquet(escape_glob(path))


def read_slot_map(spark: SparkSession, base_dir: str) -> SlotMap | None:
    """Return the latest slot map in ``base_dir``, or ``None`` if none exists. Older versions are retained."""
    table = StoredTable(spark, f"{base_dir}/slot_map")
    if not table.exists():
        return None
    rows = sorted(table.read().collect(), key=lambda row: row.virtual_slot)
    salted_slots = [row.virtual_slot for row in rows if row.spread]
    return SlotMap(
        rows[0].version,
        rows[0].n_shards,
        [row.shard for row in rows],
        [row.bytes for row in rows],
        salted_slots,
    )


def balance_slots(
    loads: Sequence[int],
    n_shards: int,
    previous_shards: Sequence[int] | None = None,
    tolerance: float = 0.01,
) -> list[int]:
    """Assign each slot to a shard, with few changes from ``previous_shards``.

    No slots are rebalanced while all shards are within ``tolerance`` of the mean load. Otherwise, each overloaded
    shard releases the slots that fit within its excess. Unassigned slots are then placed greedily, largest first, on
    the least-loaded shard.
    """
    shards = (
        [shard if shard < n_shards else None for shard in previous_shards]
        if previous_shards
        else [None] * len(loads)
    )
    slots_by_load_desc = sorted(range(len(loads)), key=lambda slot: -loads[slot])
    shard_loads = [0] * n_shards
    mean_load = sum(loads) / n_shards
    for slot, shard in enumerate(shards):
        if shard is not None:
            shard_loads[shard] += loads[slot]
    if any(
        abs(shard_load - mean_load) > tolerance * mean_load
        for shard_load in shard_loads
    ):
        for slot in slots_by_load_desc:
            if (
                shards[slot] is not None
                and 0 < loads[slot] <= shard_loads[shards[slot]] - mean_load
            ):
                shard_loads[shards[slot]] -= loads[slot]
                shards[slot] = None
    shard_heap = sorted(
        (shard_load, shard) for shard, shard_load in enumerate(shard_loads)
    )
    for slot in slots_by_load_desc:
        if shards[slot] is None and loads[slot]:
            shard_load, shards[slot] = shard_heap[0]
            heapq.heapreplace(shard_heap, (shard_load + loads[slot], shards[slot]))
    # Assign the remaining empty slots round-robin so that future documents are evenly distributed.
    return [
        slot % n_shards if shard is None else shard for slot, shard in enumerate(shards)
    ]
