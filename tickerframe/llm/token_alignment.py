"""Align the tokens that a byte-level BPE tokenizer (A) and a SentencePiece model (B) produce for the same texts.

Alignments are used to transfer labels, logits or embeddings between vocabularies. Each tokenization is a sparse
token-by-byte incidence matrix, so ``A @ B.T`` gives the byte overlap of each token pair. Overlapping tokens form
groups, which end at token boundaries common to both sides. With G as a side's group-by-token-id matrix, ``G_a.T @ G_b``
counts the token pairs that share a group. The pairs are never enumerated, so a large group's cost depends only on its
tokens.

Texts are aligned in batches within their input partitions. Only counts of id pairs are shuffled.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerframe.llm.batches import (
    binary_array,
    bytes_and_offsets,
    sizes_to_offsets,
    segment_ids,
    slices_by_bytes,
)
from tickerframe.llm.frames import text_or_empty
from tickerframe.llm.pieces import PieceEncoder, piece_bytes
from tickerframe.llm.sparse_rows import (
    CsrMatrix,
    build_incidence_matrix,
    matmul,
    transpose,
)
from tickerframe.llm.tokens import BatchEncoder, get_token_bytes, is_plain_byte_level
from tickerframe.session import materialize, new_work_dir
from tickerframe.sources.stored_table import store

DEFAULT_TOKENIZER_A = "byte_bpe_50k.json"
DEFAULT_TOKENIZER_B = "piece_bpe_32k.model"

# Optional output columns in addition to the counts. Token positions and group indices are zero-based per document.
DETAIL_COLUMN_TYPES = {
    "a_tokens": "array<struct<id: int, group: int>>",
    "b_tokens": "array<struct<id: int, group: int>>",
    "overlaps": "array<struct<a_place: int, b_place: int, n_bytes: int>>",
    "pairs": "array<struct<a_id: int, b_id: int, n_links: long>>",
    "groups": "string",
}

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_ENCODE_BATCH_SIZE = 4 * 2**20
# Bytes of text per alignment batch, small enough for the matrices to fit in the CPU cache.
_ALIGN_BATCH_SIZE = 2**16
# Delimiter after a token in the ``groups`` string: within a side, between sides, between groups, and at the end.
_DELIMITERS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the requested ``details`` for each input row.

    Both tokenizers encode the text with a leading space and no special tokens; special token strings in the input are
    treated as plain text. A link is an A token and a B token in the same group. ``a_tokens`` and ``b_tokens`` give each
    token's group, which determines every link; ``pairs`` counts links per id pair; ``overlaps`` lists the links that
    share bytes; and ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``. The tokenizer files default to
    ``DEFAULT_TOKENIZER_A`` and ``DEFAULT_TOKENIZER_B`` in ``TOKENIZER_DIR``.

    A text that is null, empty or does not round-trip byte for byte through both tokenizers yields zero counts, empty
    lists and empty ``groups``. Long texts are not split, so memory use is proportional to text length. Duplicate rows
    and null ids are preserved, no tie-breaking is needed, empty input gives empty output, and all other columns are
    ignored regardless of name.
    """
    a = Tokenizer.from_file(
        a_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_A)
    )
    b = SentencePieceProcessor(
        model_file=b_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_B)
    )
    a.no_truncation()
    a.no_padding()
    by_word = is_plain_byte_level(a)
    token_bytes = (get_token_bytes(a), piece_bytes(b))
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(
        (a.to_str(), b.serialized_model_proto(), token_bytes)
    )
    column_names = [*_COUNT_COLUMNS, *details]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or _Aligner(*tokenizers_bc.value, by_word)
            for rows in slices_by_bytes(batch["text"], _ENCODE_BATCH_SIZE):
                for text_slice, alignment in aligner.align(batch["text"][rows]):
                    columns = [getattr(alignment, name)() for name in column_names]
                    yield pa.record_batch(
                        [batch["doc_id"][rows][text_slice], *columns],
                        ["doc_id", *column_names],
                    )

    schema = ", ".join(
        f"{name} {DETAIL_COLUMN_TYPES[name] if name in details else 'long'}"
        for name in ("doc_id", *column_names)
    )
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(align_partition, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Count each linked ``(a_id, b_id)`` pair across the corpus. Requires the ``pairs`` column.

    ``n_documents`` counts the rows that contain the pair, including duplicates. ``is_best`` flags the most frequent
    pair per A id, including ties. Counts are combined map-side, and the vocabulary size bounds the pairs per id.
    """
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n_documents"))
    )
    return counts.withColumn(
        "is_best",
        F.col("n_documents") == F.max("n_documents").over(Window.partitionBy("a_id")),
    )


def compute_transfer_weights(aligned: DataFrame) -> DataFrame:
    """Compute the sparse matrix that transfers embeddings or logits between vocabularies. Expects all detail columns.

    For each ``(a_id, b_id)``, ``n_bytes`` is the total byte overlap across all rows, including duplicates. ``a_share``
    is that overlap as a fraction of the A id's total bytes, so an id's shares sum to 1, and likewise for ``b_share``.
    Ids that never occur are omitted. Sums are combined map-side, and the vocabulary size bounds the pairs per id.
    """

    def resolve_token_ids(overlap: Column) -> Column:
        ids = [
            F.get(f"{side}_tokens", overlap[f"{side}_place"])["id"].alias(f"{side}_id")
            for side in "ab"
        ]
        return F.struct(*ids, overlap["n_bytes"].alias("n_bytes"))

    def compute_share(id_column: str) -> Column:
        return F.col("n_bytes") / F.sum("n_bytes").over(Window.partitionBy(id_column))

    return (
        aligned.select(F.inline(F.transform("overlaps", resolve_token_ids)))
        .groupBy("a_id", "b_id")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .withColumns(
            {"a_share": compute_share("a_id"), "b_share": compute_share("b_id")}
        )
    )


def score_alignments(
    aligned: DataFrame, max_broadcast_pairs: int = 500_000
) -> DataFrame:
    """Replace ``pairs`` with scores for how frequent each row's links are in the corpus, based on :func:`count_pairs`.

    ``n_best`` counts the links whose pair ``is_best``, and ``count_sum`` sums ``n_documents`` over the links. Both are
    0 for rows without links. Each row is scored separately and keeps its other columns, although existing ``n_best``
    and ``count_sum`` columns are overwritten.

    The alignments are written to storage once. Counts for up to ``max_broadcast_pairs`` of the most frequent pairs are
    broadcast, and the remaining pairs use a shuffle join, which then has no hot keys.
    """
    passthrough = aligned.drop("pairs", "n_best", "count_sum")
    row = F.struct(*[F.col(f"`{name}`") for name in passthrough.columns]).alias("row")
    indexed = aligned.select(
        F.monotonically_increasing_id().alias("row_no"), row, "pairs"
    )
    stored = store(indexed, new_work_dir(aligned.sparkSession, "alignments"))
    pair_key = (
        F.shiftleft(F.col("a_id").cast("long"), 32)
        .bitwiseOR(F.col("b_id"))
        .alias("pair")
    )
    counts = materialize(count_pairs(stored).select(pair_key, "n_documents", "is_best"))
    is_frequent = F.col("n_documents") >= _find_count_threshold(
        counts, max_broadcast_pairs
    )

    n_links = F.col("n_links")
    scores = {
        "n_best": F.when(F.col("is_best"), n_links),
        "count_sum": n_links * F.col("n_documents"),
    }
    # Aggregate frequent pairs into one row per document, under a negative join key that matches no pair and avoids skew.
    join_key = (
        F.when(F.isnull("n_documents"), F.col("pair"))
        .otherwise(-1 - F.col("row_no"))
        .alias("pair")
    )
    totals = (
        stored.select("row_no", F.inline("pairs"))
        .select("row_no", pair_key, n_links)
        .join(F.broadcast(counts.where(is_frequent)), "pair", "left")
        .groupBy("row_no", join_key)
        .agg(
            F.sum(n_links).alias("n_links"),
            *[F.sum(score).alias(name) for name, score in scores.items()],
        )
        .join(counts.where(~is_frequent), "pair", "left")
        .groupBy("row_no")
        .agg(
            *[
                F.sum(F.coalesce(name, score)).alias(name)
                for name, score in scores.items()
            ]
        )
    )
    return (
        stored.join(totals, "row_no", "left")
        .fillna(0, list(scores))
        .select("row.*", *scores)
    )


def _find_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` pairs have a count at or above it."""
    buckets = (
        counts.groupBy(F.length(F.bin("n_documents")).alias("bits"))
        .count()
        .orderBy(F.desc("bits"))
        .collect()
    )
    totals = accumulate(bucket["count"] for bucket in buckets)
    return next(
        (
            2**bucket.bits
            for bucket, total in zip(buckets, totals, strict=True)
            if total > max_pairs
        ),
        1,
    )


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch of texts: token ``ids``, per-text ``offsets`` and a token-by-byte matrix."""

    ids: np.ndarray
    offsets: np.ndarray
    by_byte: CsrMatrix


class _Aligner:
    """Encodes and aligns texts with both tokenizers, which are loaded once per task."""

    def __init__(
        self,
        a_json: str,
        b_proto: bytes,
        token_bytes: Sequence[pa.Array],
        by_word: bool,
    ):
        a = Tokenizer.from_str(a_json)
        b = SentencePieceProcessor(model_proto=b_proto)
        a.encode_special_tokens = True
        self.encoders = (BatchEncoder(a, by_word), PieceEncoder(b, token_bytes[1]))
        self.spellings = token_bytes
        ids = range(max(map(len, token_bytes)))
        self.numerals = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _DELIMITERS],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, "_Alignment"]]:
        prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
        encoded = [encoder.encode(prefixed) for encoder in self.encoders]
        ids_by_side = [
            pa.LargeListArray.from_arrays(offsets, ids) for ids, offsets in encoded
        ]
        for text_slice in slices_by_bytes(prefixed, _ALIGN_BATCH_SIZE):
            id_lists = [side[text_slice] for side in ids_by_side]
            decoded = [
                _decode_tokens(*side)
                for side in zip(id_lists, self.spellings, strict=True)
            ]
            is_valid = pc.greater(pc.binary_length(texts[text_slice]), 0)
            for _, decoded_texts in decoded:
                is_valid = pc.and_(
                    is_valid, pc.equal(decoded_texts, prefixed[text_slice])
                )
            if is_valid.false_count:
                id_lists = [
                    pc.if_else(is_valid, ids, pa.scalar([], ids.type))
                    for ids in id_lists
                ]
                decoded = [
                    _decode_tokens(*side)
                    for side in zip(id_lists, self.spellings, strict=True)
                ]
            yield text_slice, _Alignment(
                *[tokens for tokens, _ in decoded], self.numerals
            )


def _decode_tokens(
    id_lists: pa.Array, token_bytes: pa.Array
) -> tuple[_TokenBatch, pa.Array]:
    """Decode one list of token ids per text, returning the token batch and each text's decoded bytes."""
    ids = id_lists.flatten().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
    data, byte_offsets = bytes_and_offsets(token_bytes.take(ids))
    tokens = _TokenBatch(
        ids,
        offsets,
        build_incidence_matrix(byte_offsets, np.arange(len(data)), len(data)),
    )
    return tokens, binary_array(data, byte_offsets[offsets])


class _Alignment:
    """Token alignment for a batch of concatenated texts. Each public method returns the output column of that name."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch, id_strings: pa.Array):
        self.a, self.b, self.numerals = a, b, id_strings
        self.overlap = matmul(a.by_byte, transpose(b.by_byte))
        b_positions = self.overlap.columns
        offsets = self.overlap.offsets
        first_b = b_positions[offsets[:-1]]
        last_b = b_positions[offsets[1:] - 1]
        # An A token starts a new group unless it overlaps the same B token as the previous A token.
        group_starts = np.flatnonzero(first_b != np.concatenate([[-1], last_b])[:-1])
        self.a_cuts = np.append(group_starts, len(a.ids))
        self.b_cuts = np.append(first_b[group_starts], len(b.ids))
        self.group_offsets = np.searchsorted(self.a_cuts, a.offsets)

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self.group_offsets)

    def n_links(self) -> np.ndarray:
        links, _, offsets = self._links
        return np.diff(sizes_to_offsets(links.values)[offsets])

    def a_tokens(self) -> pa.Array:
        return self._grouped(self.a, self.a_cuts)

    def b_tokens(self) -> pa.Array:
        return self._grouped(self.b, self.b_cuts)

    def overlaps(self) -> pa.Array:
        offsets = self.overlap.offsets[self.a.offsets]
        text_idx = segment_ids(np.diff(offsets))
        positions = np.int32(
            [
                self.overlap.rows() - self.a.offsets[text_idx],
                self.overlap.columns - self.b.offsets[text_idx],
            ]
        )
        return _build_struct_lists(
            offsets,
            a_place=positions[0],
            b_place=positions[1],
            n_bytes=np.int32(self.overlap.values),
        )

    def pairs(self) -> pa.Array:
        links, a_ids, offsets = self._links
        return _build_struct_lists(
            offsets,
            a_id=np.int32(a_ids)[links.rows()],
            b_id=np.int32(links.columns),
            n_links=links.values,
        )

    def groups(self) -> pa.Array:
        a_codes = self.a.ids * len(_DELIMITERS)
        b_codes = self.b.ids * len(_DELIMITERS)
        a_codes[self.a_cuts[1:] - 1] += _DELIMITERS.index("|")
        b_codes[self.b_cuts[1:] - 1] += _DELIMITERS.index(";")
        b_codes[self.b.offsets[1:][self.n_b() > 0] - 1] += _DELIMITERS.index(
            ""
        ) - _DELIMITERS.index(";")
        interleaved = np.empty(len(a_codes) + len(b_codes), np.int64)
        interleaved[
            np.arange(len(a_codes)) + np.repeat(self.b_cuts[:-1], np.diff(self.a_cuts))
        ] = a_codes
        interleaved[
            np.arange(len(b_codes)) + np.repeat(self.a_cuts[1:], np.diff(self.b_cuts))
        ] = b_codes
        data, offsets = bytes_and_offsets(self.numerals.take(interleaved))
        return binary_array(data, offsets[self.a.offsets + self.b.offsets]).cast(
            pa.string()
        )

    @cached_property
    def _links(self) -> tuple[CsrMatrix, np.ndarray, np.ndarray]:
        """The (text, A id) by B id matrix of link counts, the A id of each row, and per-text entry offsets."""
        rows, row_keys = pd.factorize(segment_ids(self.n_a()) << 32 | self.a.ids)
        a_groups = build_incidence_matrix(self.a_cuts, rows, len(row_keys))
        links = matmul(
            transpose(a_groups),
            build_incidence_matrix(
                self.b_cuts, self.b.ids, self.b.ids.max(initial=0) + 1
            ),
        )
        first_rows = np.searchsorted(row_keys >> 32, np.arange(len(self.a.offsets)))
        return links, row_keys & 0xFFFFFFFF, links.offsets[first_rows]

    def _grouped(self, tokens: _TokenBatch, boundaries: np.ndarray) -> pa.Array:
        group_idx = (
            segment_ids(np.diff(boundaries))
            - self.group_offsets[segment_ids(np.diff(tokens.offsets))]
        )
        return _build_struct_lists(
            tokens.offsets, id=np.int32(tokens.ids), group=np.int32(group_idx)
        )


def _build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.int32(offsets),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
