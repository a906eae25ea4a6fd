"""Group near-duplicate documents by SimHash fingerprints, with pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is split into a ring of ``max_distance + 1`` segments. If two fingerprints are within that Hamming
distance, there is a starting segment from which every chain of consecutive segments stays below its proportional
share of the distance threshold: the first segment is equal, the first two differ in at most one bit, the first
three in at most two, and so on.

The shuffle key comes from the first two segments of the chain: all of the first, plus the half of the second that
has no differing bit. Longer chains prune a bucket's candidate pairs before the full Hamming distance check.
Fingerprints are deduplicated first, skewed buckets are split into tiles, and each task emits a spanning forest
instead of all its edges.
"""

import math
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerframe.llm.components import connected_components, union_components
from tickerframe.llm.frames import nest_input_columns, text_or_empty
from tickerframe.session import materialize

_BITS = 64
# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
_HASH_BATCH_SIZE = 2**15
_ROWS_PER_CELL = 2**16


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its group.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and groups are the connected components.
    The search is exact; ``tile_rows`` only bounds how many rows of a bucket a task compares at a time.

    Null or blank texts have fingerprint zero and are matched like any other. Duplicate input rows each produce an
    output row. A null ``doc_id`` still connects its neighbours but is ignored when choosing the component id. Empty
    input returns an empty DataFrame, and other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance, tile_rows)
    )
    members = materialize(
        distinct_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    fingerprint_components = members.drop("doc_id").join(component_ids, "root")
    return fingerprints.join(fingerprint_components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each group, with all input columns unchanged.

    Rows with the same ``doc_id``, including null, are deduplicated by keeping the first in text order.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(F.struct("doc_id").alias("key"))
    return (
        nest_input_columns(docs, (), key=F.struct("doc_id"))
        .join(canonical_keys, "key", "left_semi")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("row.text"))
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of the full text, with A-Z lowercased.

    Words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of more than half of the
    space-joined shingles, including duplicates. A text shorter than ``shingle_words`` is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.select(
        "doc_id",
        F.arrow_udf(fingerprint_batch, "long")(text_or_empty().cast("binary")).alias(
            "fingerprint"
        ),
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 4096
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full near-duplicate graph.

    Expects a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must lie between 0 and {_BITS // 2 - 1}")
    bit_offsets = [
        _BITS * i // (2 * max_distance + 2) for i in range(2 * max_distance + 3)
    ]
    half_masks = np.array(
        [(1 << end) - (1 << start) for start, end in pairwise(bit_offsets)], np.uint64
    ).reshape(-1, 2)
    segment_masks = half_masks[:, 0] | half_masks[:, 1]
    key_masks = (
        (segment_masks[:, None] | np.roll(half_masks, -1, axis=0))
        .ravel()
        .view(np.int64)
        .tolist()
    )

    blocking_keys = F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in key_masks]
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(blocking_keys).alias("chain", "key")
    )
    bucket_splits = entries.groupBy("chain", "key").agg(
        F.ceil(2 * F.count("*") / tile_rows).alias("parts")
    )
    n_cells = max(
        math.ceil(distinct_fingerprints.count() * len(key_masks) / _ROWS_PER_CELL),
        4
        * int(
            distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ),
    )
    bucket_splits = materialize(bucket_splits.filter(F.col("parts") > 2))
    return (
        entries.join(bucket_splits, ["chain", "key"], "left")
        .select("*", F.explode_outer(_assign_tiles(F.col("parts"))).alias("tile"))
        .withColumn("bucket", F.xxhash64("chain", "key", "tile"))
        # A cell is one applyInArrow group. Small buckets are batched into shared cells; each tile gets its own.
        .withColumn(
            "cell",
            F.when(F.col("tile").isNull(), F.pmod("bucket", n_cells)).otherwise(
                F.col("bucket")
            ),
        )
        .select(
            "cell", "bucket", F.shiftright("chain", 1).alias("start"), "fingerprint"
        )
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _find_cell_edges(cell, segment_masks), "a long, b long"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # Unlike their str equivalents, bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    while (hash_batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return (
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8").item()
    )


def _assign_tiles(n_splits: Column) -> Column:
    """Return a fingerprint's tile ids in a bucket with ``n_splits`` splits. Each pair of splits shares one tile."""
    split_id = F.pmod(F.xxhash64("fingerprint"), n_splits)
    other_split_ids = F.array_remove(F.sequence(F.lit(0), n_splits - 1), split_id)
    return F.transform(
        other_split_ids,
        lambda other_id: F.least(split_id, other_id) * n_splits
        + F.greatest(split_id, other_id),
    )


def _find_cell_edges(cell: pa.Table, segment_masks: np.ndarray) -> pa.Table:
    """Return a cell's spanning forest by comparing rows within each bucket at increasing offsets, vectorised."""
    cell = cell.sort_by([("bucket", "ascending"), ("fingerprint", "ascending")])
    buckets, chain_starts, fingerprints = (
        cell[name].to_numpy() for name in ("bucket", "start", "fingerprint")
    )
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    offset = 1
    while (active := active[active + offset < bucket_ends[active]]).size:
        candidates = active[roots[active] != roots[active + offset]]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        chain_masks = segment_masks
        for max_chain_distance in range(1, len(segment_masks) - 1):
            chain_masks = chain_masks | np.roll(segment_masks, -max_chain_distance)
            is_viable = (
                np.bitwise_count(diff_bits & chain_masks[chain_starts[candidates]])
                <= max_chain_distance
            )
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        candidates = candidates[np.bitwise_count(diff_bits) < len(segment_masks)]
        union_components(roots, candidates, candidates + offset)
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table({"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]})
