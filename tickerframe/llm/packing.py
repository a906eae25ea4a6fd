"""Tokenise documents and pack them into training sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that fit. It then
swaps the shortest of them for two unpacked pieces if that leaves less unused capacity.

Pieces are hash-partitioned by id into pools of bounded size, and each pool is packed independently. This costs one
shuffle and wastes about half a sequence per pool, but avoids task skew from large sources or duplicate documents. To
preserve the order of a mix or curriculum, each consecutive run of documents gets its own pools.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerframe.llm.batches import (
    binary_array,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    slices_by_bytes,
)
from tickerframe.llm.frames import broadcast_if_small, text_or_empty
from tickerframe.llm.tokens import TOKEN_DTYPE, BatchEncoder, is_plain_byte_level
from tickerframe.session import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TYPICAL_TOKEN_BYTES = 3
_BYTES_PER_BATCH = 4 * 2**20
_PIECES_PER_BATCH = 256
_IDS_PER_RUN = 2**36
_POOL_KEY = ["run", "pools", "pool"]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 2048,
    eos_token_id: int = 0,
    pool_pieces: int = 8192,
    payload: Column | str = "token_ids",
    run: Column | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``eos_token_id``. Only documents longer than ``max_tokens``
    are split; the first piece may be shorter and the rest are full length. ``start`` is the piece's token offset in
    the document, and ``token_ids`` holds its ids as little-endian uint32 values. ``tokenizer_path`` points to a
    ``tokenizers`` file and defaults to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``. If only a value derived from
    ``token_ids`` is needed, pass it as ``payload`` to shuffle it in place of the ids.

    ``run`` numbers the parts of the corpus that must stay in order, e.g. ``position div 4096`` for a mix. Each
    sequence then contains pieces from a single run, and sequence ids increase with the run. A null run counts as 0.

    Null or empty text is encoded as just ``eos_token_id``. Duplicate rows are packed separately, a null ``doc_id``
    is passed through, pieces of equal length are placed in ``doc_id`` order, and empty input gives empty output.
    Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    run = F.lit(0) if run is None else F.coalesce(run, F.lit(0))
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        run.cast("long").alias("run"),
    )
    estimated_pieces = F.sum(
        1 + F.floor(F.octet_length("text") / (_TYPICAL_TOKEN_BYTES * max_tokens))
    )
    large_runs_df = (
        texts_df.groupBy("run")
        .agg(F.ceil(estimated_pieces / pool_pieces).alias("pools"))
        .filter(F.col("pools") > 1)
    )
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    pieces_df = (
        _tokenize_and_split(texts_df, path, max_tokens, eos_token_id)
        .select("run", "doc_id", "piece", "start", "length", payload)
        .join(broadcast_if_small(materialize(large_runs_df)), "run", "left")
        .fillna({"pools": 1})
        .withColumn("pool", F.pmod(F.xxhash64("doc_id", "piece", "length"), "pools"))
    )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        run_id, n_pools, pool_id = (part.as_py() for part in key)
        first_sequence_id = run_id * _IDS_PER_RUN + pool_id
        yield from _pack_pool(
            pa.Table.from_batches(batches).drop_columns(_POOL_KEY),
            first_sequence_id,
            n_pools,
            max_tokens,
        )
        _release_memory()

    schema = (
        f"{pieces_df.drop(*_POOL_KEY).schema.toDDL()}, sequence_id long, offset long"
    )
    return pieces_df.groupBy(_POOL_KEY).applyInArrow(pack_pool, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins, each a list of indices into ``lengths``. Lengths must be between 1 and ``capacity``."""
    indices_by_length = defaultdict(list)
    for index in reversed(range(len(lengths))):
        indices_by_length[lengths[index]].append(index)
    length_counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    bins = []
    while length_counts.any():
        bin_lengths, free_space = [], capacity
        while (
            candidate_lengths := np.flatnonzero(length_counts[: free_space + 1])
        ).size:
            longest = candidate_lengths[-1]
            n_items = min(length_counts[longest], free_space // longest)
            bin_lengths += [longest] * n_items
            length_counts[longest] -= n_items
            free_space -= longest * n_items
        if (
            free_space
            and len(bin_lengths) > 1
            and sum(pair := _best_fit_pair(length_counts, free_space + bin_lengths[-1]))
            > bin_lengths[-1]
        ):
            length_counts[bin_lengths.pop()] += 1
            np.subtract.at(length_counts, pair, 1)
            bin_lengths += pair
        bins.append([indices_by_length[length].pop() for length in bin_lengths])
    return bins


def _pack_pool(
    pool: pa.Table, first_sequence_id: int, n_pools: int, max_tokens: int
) -> list[pa.RecordBatch]:
    """Pack one of a run's ``n_pools`` pools and return its pieces ordered by sequence."""
    order = pc.sort_indices(pool, [(name, "ascending") for name in pool.column_names])
    lengths = pool["length"].take(order).to_numpy()
    sequences = best_two_fit(lengths.tolist(), max_tokens)
    row_indices = np.concatenate(sequences)
    piece_counts = np.array([len(sequence) for sequence in sequences])
    pool_offsets = sizes_to_offsets(lengths[row_indices])[:-1]
    offsets = pool_offsets - np.repeat(
        pool_offsets[sizes_to_offsets(piece_counts)[:-1]], piece_counts
    )
    packed = pool.take(order.take(row_indices)).append_column(
        "sequence_id", pa.array(segment_ids(piece_counts) * n_pools + first_sequence_id)
    )
    return packed.append_column("offset", pa.array(offsets)).to_batches(
        _PIECES_PER_BATCH
    )


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise retain during later stages."""
    pa.default_memory_pool().release_unused()


def _best_fit_pair(length_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum that fits, breaking ties by the smallest difference."""
    available = np.repeat(
        np.arange(free_space), np.minimum(length_counts[:free_space], 2)
    )
    complement_indices = (
        np.searchsorted(available, free_space - available, side="right") - 1
    )
    shorter_indices = np.flatnonzero(complement_indices > np.arange(len(available)))[
        ::-1
    ]
    if not shorter_indices.size:
        return []
    best_idx = shorter_indices[
        np.argmax(
            available[shorter_indices] + available[complement_indices[shorter_indices]]
        )
    ]
    return [available[complement_indices[best_idx]], available[best_idx]]


def _tokenize_and_split(
    texts_df: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    by_word = is_plain_byte_level(tokenizer)
    tokenizer_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        tokenizer.to_str()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(
                Tokenizer.from_str(tokenizer_broadcast.value), by_word
            )
            for row_slice in slices_by_bytes(batch["text"], _BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_token_id)
                doc_lengths = np.diff(offsets) + 1
                piece_counts = -(-doc_lengths // max_tokens)
                doc_idx, piece_idx = segment_ids(piece_counts), segment_positions(
                    piece_counts
                )
                end = (
                    doc_lengths[doc_idx]
                    - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
                )
                start = np.maximum(end - max_tokens, 0)
                token_ids = binary_array(
                    ids, sizes_to_offsets(end - start) * TOKEN_DTYPE.itemsize
                ).cast(pa.binary())
                passthrough_columns = [
                    batch[name][row_slice].take(doc_idx) for name in ("run", "doc_id")
                ]
                columns = [
                    *passthrough_columns,
                    piece_idx.astype(np.int32),
                    start,
                    end - start,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["run", "doc_id", "piece", "start", "length", "token_ids"]
                )
        del encoder
        _release_memory()

    return texts_df.mapInArrow(
        tokenize_partition,
        "run long, doc_id long, piece int, start long, length long, token_ids binary",
    )
