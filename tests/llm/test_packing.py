"""Tests for sequence packing, checked against direct tokenizer output and a brute-force best-two-fit."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    sample_texts,
    with_clashing_columns,
)
from tickerframe.llm import packing, queries
from tickerframe.llm.tokens import BatchEncoder


def tokenizer_path(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def encode_with_eos(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def assert_contiguous_sequences(pieces, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *starts, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == starts and end <= capacity
    return len(sequences)


def test_pieces_cover_all_tokens_with_near_minimal_sequence_count(
    spark, tokenizer, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, " a" * 2047, " a" * 2048, " a" * 4095, *sample_texts()]
    pieces = queries.packed_pieces(
        spark, write_input_tables(tmp_path, documents=documents(spark, texts))
    ).collect()
    expected = []
    for doc_id, text in enumerate(texts):
        ids = encode_with_eos(tokenizer, text)
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                )
            )
    assert sorted(piece[:5] for piece in pieces) == expected
    assert (
        assert_contiguous_sequences(pieces, 2048)
        <= sum(piece.length for piece in pieces) // 2048 + 2
    )


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_document_tokens_round_trip_across_multiple_pools(spark, name):
    texts = [text[:200] for text in sample_texts()]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    packed = packing.pack_documents(
        documents(spark, texts), tokenizer_path(name), max_tokens=256, pool_pieces=20
    )
    assert_contiguous_sequences(packed.collect(), 256)
    unpacked = {
        doc_id: ids.tolist()
        for row in packing.assemble_sequences(packed).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    }
    assert unpacked == {
        doc_id: encode_with_eos(reference_tokenizer, text)
        for doc_id, text in enumerate(texts)
    }


def test_sequence_ids_follow_run_order_when_a_run_spans_multiple_pools(
    spark, tokenizer
):
    texts = [" a" * (n % 7 if n // 10 != 2 else 300 + n) for n in range(50)]
    run = F.when(F.col("doc_id") < 40, F.expr("4 - doc_id div 10"))
    pieces = packing.pack_documents(
        documents(spark, texts), max_tokens=16, pool_pieces=12, run=run
    ).collect()
    assert_contiguous_sequences(pieces, 16)
    assert sum(piece.length for piece in pieces) == sum(
        len(encode_with_eos(tokenizer, text)) for text in texts
    )
    sequence_ids, runs = zip(
        *sorted({(piece.sequence_id, 4 - piece.doc_id // 10) for piece in pieces}),
        strict=True
    )
    assert len(set(sequence_ids)) == len(sequence_ids) and list(runs) == sorted(runs)


FRAGMENTS = [
    *" \n\t.,'!|aZ9é×÷ß\u00a0\u0085\u2003東😀",
    "'s",
    "'ll",
    " the",
    "  ",
    "<|endoftext|>",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = BatchEncoder(tokenizer, by_word=True)
    encoder.encode(pa.array(texts[-1:]))
    ids, offsets = encoder.encode(pa.array(texts))
    assert [[*part.tolist(), 0] for part in np.split(ids, offsets[1:-1])] == [
        encode_with_eos(tokenizer, t) for t in texts
    ]


def test_best_two_fit_swaps_smallest_piece_for_a_pair_to_save_a_bin():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = packing.best_two_fit(lengths, 10)
    assert [[lengths[index] for index in indices] for indices in bins] == [
        [5, 3, 2],
        [4, 3, 3],
    ]


@given(st.lists(st.integers(1, 30), max_size=30))
def test_best_two_fit_matches_brute_force_search(lengths):
    remaining, expected = sorted(lengths, reverse=True), []
    while remaining:
        open_bin = []
        for length in list(remaining):
            if sum(open_bin) + length <= 30:
                open_bin.append(length)
                remaining.remove(length)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sum(open_bin) < sum(open_bin[:-1]) + sum(pair) <= 30
        ]
        if pairs and len(open_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted([*remaining, open_bin.pop()], reverse=True)
            for length in pair:
                open_bin.append(length)
                remaining.remove(length)
        expected.append(open_bin)
    bins = packing.best_two_fit(lengths, 30)
    assert [[lengths[index] for index in indices] for indices in bins] == expected
    assert sorted(index for indices in bins for index in indices) == list(
        range(len(lengths))
    )


def test_handles_duplicates_null_ids_extra_columns_and_empty_input(spark):
    docs = make_df(
        spark, [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    pieces = packing.pack_documents(
        with_clashing_columns(docs, "length", "pool")
    ).collect()
    assert [(piece.doc_id, piece.length, piece.offset) for piece in pieces] == [
        (1, 3, 0),
        (1, 3, 3),
        (None, 1, 6),
    ]
    assert packing.pack_documents(docs.limit(0)).collect() == []
