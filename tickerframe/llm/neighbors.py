"""Approximate nearest neighbours by inner product, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as 64-bit codes using a rotation learned by iterative quantisation (Gong and Lazebnik, 2011).
Codes are split into substrings, each with its own hash table. A code within a given Hamming radius of the query is
within a fraction of that radius in at least one substring, so probing those few buckets finds every such code. The
candidates are then reranked by exact inner product.

The same property is used to distribute the search. Rows are partitioned by table and by a prefix of that table's
substring, and each query is routed only to the partitions it probes. Skewed partitions are split into cells of bounded
size, so duplicate vectors and hot buckets cannot overload a task. The result does not depend on the partitioning.
Pruning does depend on the data: unclustered vectors need a radius at which a query probes every partition.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerframe.llm.frames import broadcast_if_small, literal_array
from tickerframe.parallelism import get_shuffle_partitions
from tickerframe.session import materialize

CODE_BITS = 64

_NEIGHBORS_SCHEMA = "query_id long, vec_id long, score double, distance int"
_MAX_SUBSTRING_BITS = 16
_ROTATION_STEPS = 30
# Approximate limit on vector components per cell, applied separately to indexed vectors and queries.
_CELL_VALUES = 2**22
_CELL_KEY = ["partition", "shard", "block"]


class Encoder(NamedTuple):
    """Encodes vectors of up to ``width`` dimensions as binary codes. ``longest`` is the maximum indexed L2 norm."""

    width: int
    longest: float
    mean: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return one unsigned 64-bit code per row."""
        signs = (
            _project_to_sphere(vectors, None if are_queries else self.longest)
            - self.mean
        ) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


class VectorIndex(NamedTuple):
    """Materialised ``rows`` (``vec_id``, ``embedding``, ``code``), their count ``size``, and their ``encoder``."""

    rows: DataFrame
    size: int
    encoder: Encoder


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Index ``vectors`` and run :func:`search` with a radius tuned to reach ``recall`` on a sample of the queries."""
    index = build_index(vectors)
    return search(index, queries, k, radius_for_recall(index, queries, k, recall))


def build_index(
    vectors: DataFrame, sample_size: int = 8192, seed: int = 0
) -> VectorIndex:
    """Learn the rotation from at most ``sample_size`` rows of ``vec_id`` and ``embedding``, then encode every row.

    Vectors that are null, empty or all zeros, contain a null or non-finite component, or have no id are dropped.
    Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, component: F.hypot(acc, component)
    )
    n_rows, width, max_norm = valid_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    width, max_norm = width or 1, max_norm or 1.0
    sample = _to_matrix(
        _sample(valid_df, n_rows, sample_size).toArrow()["embedding"], width
    )
    encoder = Encoder(
        width, max_norm, *_learn_rotation(_project_to_sphere(sample, max_norm), seed)
    )
    return VectorIndex(
        _encode_vectors(valid_df, encoder, are_queries=False), n_rows, encoder
    )


def radius_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 200,
) -> int:
    """Return the smallest Hamming radius that reaches ``recall`` on a sample of at most ``sample_size`` queries.

    Ground-truth neighbours are computed by brute force over the whole index.
    """
    valid_df = _filter_valid_vectors(queries)
    sample_df = _encode_vectors(
        _sample(valid_df, valid_df.count(), sample_size),
        index.encoder,
        are_queries=True,
    )
    ground_truth_df = _search_once(index, sample_df, sample_size, k, CODE_BITS)
    distances = sorted(
        row.distance for row in ground_truth_df.select("distance").collect()
    )
    return (
        distances[max(math.ceil(recall * len(distances)), 1) - 1]
        if distances
        else CODE_BITS
    )


def search(index: VectorIndex, queries: DataFrame, k: int, radius: int) -> DataFrame:
    """Find each query's top ``k`` neighbours within Hamming ``radius``; a radius of ``CODE_BITS`` is brute force.

    Returns ``query_id``, a one-based ``rank``, ``vec_id``, the inner product ``score`` and the Hamming ``distance``.
    A query with fewer than ``k`` results is retried with larger radii until it has ``k`` or has scanned every row.

    Matches on the query's own id are excluded, and ties go to the lower ``vec_id``. Rows are deduplicated by id,
    keeping the best score. Invalid queries are dropped as in :func:`build_index`. If either input is empty, so is
    the result.
    """
    pending_df = encode_queries(index, queries)
    results_df = None
    while (n_pending := pending_df.count()) or results_df is None:
        neighbors_df = materialize(
            _search_once(index, pending_df, n_pending, k, radius)
        )
        completed_ids_df = neighbors_df.filter(F.col("rank") == k).select("query_id")
        completed_df = (
            neighbors_df
            if radius >= CODE_BITS
            else neighbors_df.join(completed_ids_df, "query_id", "left_semi")
        )
        results_df = (
            completed_df if results_df is None else results_df.unionByName(completed_df)
        )
        if radius >= CODE_BITS:
            break
        pending_df = materialize(
            pending_df.join(
                completed_ids_df.withColumnRenamed("query_id", "vec_id"),
                "vec_id",
                "left_anti",
            )
        )
        radius += max(radius // 2, 4)
    return results_df


def encode_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return the valid queries, materialised with a ``code`` column."""
    return _encode_vectors(
        _filter_valid_vectors(queries), index.encoder, are_queries=True
    )


def route_to_cells(
    index: VectorIndex, queries: DataFrame, n_queries: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate the indexed rows and ``n_queries`` encoded queries so every pair within ``radius`` shares a cell."""
    parallelism = index.rows.sparkSession.sparkContext.defaultParallelism
    rows_per_cell = max(
        min(_CELL_VALUES // index.encoder.width, math.ceil(index.size / parallelism)), 1
    )
    prefix_bits = (index.size // rows_per_cell).bit_length()

    def estimate_shuffle_rows(n_tables: int) -> int:
        """Estimate the replicated row count. Each extra table copies every row but reduces the probe radius."""
        probe_counts = (
            math.comb(prefix_bits, n_flips)
            for table in range(n_tables)
            for n_flips in range((radius - table) // n_tables + 1)
        )
        return n_tables * index.size + n_queries * sum(probe_counts)

    n_tables = min(
        range(1, CODE_BITS // max(prefix_bits, 1) + 1), key=estimate_shuffle_rows
    )
    popcounts = np.bitwise_count(np.arange(2**prefix_bits)).astype(int)

    def assign_partitions(df: DataFrame, probe_radius: int) -> DataFrame:
        table_masks = (
            (
                table,
                np.flatnonzero(
                    popcounts <= (probe_radius - table) // n_tables
                ).tolist(),
            )
            for table in range(n_tables)
        )
        probes = literal_array(
            ((table, mask) for table, masks in table_masks for mask in masks),
            "table int, flip long",
        )
        prefix = F.expr(
            f"shiftrightunsigned(code, table * {CODE_BITS // n_tables}) & {2**prefix_bits - 1}"
        ).bitwiseXOR(F.col("flip"))
        partition = (prefix * n_tables + F.col("table")).alias("partition")
        return df.select("*", F.inline(probes)).select(*df.columns, partition)

    def count_splits(df: DataFrame, rows_per_split: int, output_col: str) -> DataFrame:
        return df.groupBy("partition").agg(
            F.ceil(F.count("*") / rows_per_split).alias(output_col)
        )

    postings_df = assign_partitions(index.rows, n_tables - 1)
    probes_df = assign_partitions(queries, radius)
    block_counts_df = count_splits(
        probes_df, max(_CELL_VALUES // index.encoder.width, 1), "blocks"
    )
    split_counts_df = broadcast_if_small(
        materialize(
            count_splits(postings_df, rows_per_cell, "shards").join(
                block_counts_df, "partition"
            )
        )
    )

    def assign_cells(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        cell_columns = {
            salt_col: F.pmod(F.xxhash64("vec_id"), f"{salt_col}s"),
            explode_col: F.expr(f"explode(sequence(0L, {explode_col}s - 1))"),
        }
        return (
            df.join(split_counts_df, "partition")
            .withColumns(cell_columns)
            .drop("shards", "blocks")
        )

    return assign_cells(postings_df, "shard", "block"), assign_cells(
        probes_df, "block", "shard"
    )


class SubstringTables:
    """Substring hash tables for one shard's codes, with the probe masks needed to cover a Hamming radius."""

    def __init__(self, codes: np.ndarray, radius: int):
        # Substrings of about log2(rows) bits give about one code per bucket.
        n_tables = math.ceil(
            CODE_BITS / np.clip(len(codes).bit_length() - 1, 4, _MAX_SUBSTRING_BITS)
        )
        bit_offsets = CODE_BITS * np.arange(n_tables + 1) // n_tables
        self.codes = codes
        self.shifts = bit_offsets[:-1].astype(np.uint64)
        self.sizes = 1 << np.diff(bit_offsets)
        self.bases = np.arange(n_tables) << _MAX_SUBSTRING_BITS
        buckets = self._buckets(codes[:, None]).ravel()
        self.postings = np.argsort(buckets, kind="stable") // n_tables
        self.bucket_sizes = np.bincount(
            buckets, minlength=n_tables << _MAX_SUBSTRING_BITS
        )
        self.bucket_ends = np.cumsum(self.bucket_sizes)
        # By the pigeonhole principle, a code outside every per-table radius differs in at least radius + 1 bits.
        flip_masks = [
            np.flatnonzero(
                np.bitwise_count(np.arange(size)) <= (radius - table) // n_tables
            )
            for table, size in enumerate(self.sizes)
        ]
        self.flips = np.concatenate(flip_masks)
        self.probes_per_table = [len(masks) for masks in flip_masks]
        self.radius = radius

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the sorted indices of all codes within the Hamming radius of ``code``."""
        probed_buckets = (
            np.repeat(self._buckets(code), self.probes_per_table) ^ self.flips
        )
        sizes = self.bucket_sizes[probed_buckets]
        ends = np.cumsum(sizes)
        posting_indices = np.repeat(
            self.bucket_ends[probed_buckets] - ends, sizes
        ) + np.arange(ends[-1])
        is_candidate = np.zeros(len(self.codes), bool)
        is_candidate[self.postings[posting_indices]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates.compress(
            np.bitwise_count(self.codes[candidates] ^ code) <= self.radius
        )

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self.shifts).astype(np.int64) & (self.sizes - 1) | self.bases


def _encode_vectors(
    vectors: DataFrame, encoder: Encoder, are_queries: bool
) -> DataFrame:
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            encoder.encode(_to_matrix(embeddings, encoder.width), are_queries).view(
                np.int64
            )
        )

    return materialize(
        vectors.withColumn("code", F.arrow_udf(encode, "long")("embedding"))
    )


def _search_once(
    index: VectorIndex, queries: DataFrame, n_queries: int, k: int, radius: int
) -> DataFrame:
    """Run one search pass for at most ``n_queries`` encoded queries, deduplicating pairs found in multiple tables."""
    encoder = index.encoder
    routed_dfs = route_to_cells(index, queries, n_queries, radius)
    n_partitions = (
        2 * get_shuffle_partitions(queries.sparkSession)
        + index.size * encoder.width // _CELL_VALUES
    )
    postings, probes = (
        df.toDF(*df.columns).repartition(n_partitions, *_CELL_KEY).groupBy(_CELL_KEY)
        for df in routed_dfs
    )

    def search_cell(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        columns = [
            np.concatenate(parts)
            for parts in zip(*_nearest_in_shard(encoder, shard, query_block, k, radius))
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "distance"])

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        postings.cogroup(probes)
        .applyInArrow(search_cell, _NEIGHBORS_SCHEMA)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(
            F.max("score").alias("score"),
            F.max_by("distance", "score").alias("distance"),
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
            "distance",
        )
        .filter(F.col("rank") <= k)
    )


def _nearest_in_shard(
    encoder: Encoder, shard: pa.Table, query_block: pa.Table, k: int, radius: int
) -> Iterator[tuple]:
    """Yield ``_NEIGHBORS_SCHEMA`` column arrays: empty arrays first, then the top ``k`` neighbours per query id."""
    yield np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(
        0, np.int32
    )
    ids = shard["vec_id"].to_numpy()
    codes = shard["code"].to_numpy().view(np.uint64)
    vectors = _to_matrix(shard["embedding"], encoder.width)
    tables = SubstringTables(codes, radius)
    query_block = query_block.sort_by("vec_id")
    queries = _to_matrix(query_block["embedding"], encoder.width)
    query_codes = encoder.encode(queries, are_queries=True)
    n_duplicates = len(ids) - len(np.unique(ids))
    # Prune most candidates in float32. Any within rounding error of the cutoff are kept and scored exactly.
    vectors_f32 = _project_to_sphere(vectors, encoder.longest)[:, :-1].astype(
        np.float32, order="C"
    )
    queries_f32 = _project_to_sphere(queries, None)[:, :-1].astype(
        np.float32, order="C"
    )
    buffer = np.empty_like(vectors_f32)
    tolerance = 2 * (encoder.width + 2) * np.finfo(np.float32).eps

    def rerank(query_idx: int, query_id: int) -> tuple:
        candidates = (
            tables.within_radius(query_codes[query_idx])
            if radius < CODE_BITS
            else np.arange(len(ids))
        )
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k + n_duplicates:
            approx_scores = (
                vectors_f32.take(
                    candidates, axis=0, out=buffer[: len(candidates)], mode="clip"
                )
                @ queries_f32[query_idx]
            )
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -k - n_duplicates)[-k - n_duplicates]
                - tolerance
            ]
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (vectors[candidates] * queries[query_idx]).sum(axis=1)
        return (
            ids[candidates],
            scores,
            np.bitwise_count(codes[candidates] ^ query_codes[query_idx]).astype(
                np.int32
            ),
        )

    query_ids, starts, counts = np.unique(
        query_block["vec_id"].to_numpy(), return_index=True, return_counts=True
    )
    for query_id, start, count in zip(query_ids, starts, counts, strict=True):
        neighbor_ids, scores, distances = map(
            np.concatenate, zip(*[rerank(start + i, query_id) for i in range(count)])
        )
        order = np.lexsort((neighbor_ids, -scores))
        order = order[np.sort(np.unique(neighbor_ids[order], return_index=True)[1])[:k]]
        yield np.full(len(order), query_id), neighbor_ids[order], scores[
            order
        ], distances[order]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    with_id_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    return with_id_df.filter(is_finite & is_nonzero)


def _sample(df: DataFrame, n_rows: int, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` of ``n_rows`` rows by hash, filtering most out before the per-task top-N."""
    sample_hash = F.xxhash64("vec_id", F.lit("sample"))
    return (
        df.filter(F.pmod(sample_hash, max(n_rows // (2 * sample_size), 1)) == 0)
        .orderBy(sample_hash, "embedding")
        .limit(sample_size)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``width`` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


def _project_to_sphere(vectors: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map to unit vectors with one extra dimension, reducing maximum inner product search to angular search.

    Indexed vectors are divided by ``max_norm``, and the extra component brings them to unit norm. Queries
    (``max_norm=None``) are divided by their own norm.
    """
    scale = max_norm or np.maximum(
        np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0), np.finfo(float).tiny
    )
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _learn_rotation(points: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and a PCA projection rotated to minimise binary quantisation error."""
    mean = points.sum(axis=0) / max(len(points), 1)
    principal_axes = np.linalg.eigh((points - mean).T @ (points - mean)).eigenvectors[
        :, -CODE_BITS:
    ]
    projected = (points - mean) @ principal_axes
    target = np.random.default_rng(seed).normal(
        size=(principal_axes.shape[1], CODE_BITS)
    )
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        # The small extra term preserves the rotation along directions with zero sample variance.
        target = projected.T @ np.sign(projected @ rotation) + 1e-9 * rotation
    return mean, principal_axes @ rotation
