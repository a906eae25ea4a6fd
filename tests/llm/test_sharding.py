"""Tests for shard write/read round trips and slot map updates."""

import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_by_key, make_df
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    documents,
    prose,
    sample_rows,
)
from tickerframe.llm import queries, sharding


def assert_contiguous_and_balanced(
    rows, position_col: str, n_shards: int, tolerance: float
) -> None:
    positions, sizes = defaultdict(list), Counter()
    for row in rows:
        positions[row.shard].append(row[position_col])
        sizes[row.shard] += row["size"]
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )
    assert sorted(sizes) == list(range(n_shards)) and max(sizes.values()) <= (
        1 + tolerance
    ) * min(sizes.values())


def test_writes_all_documents_to_balanced_shards_and_colocates_duplicates(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in sample_rows("documents", "sf0.01")),
    ]
    actual = collect_by_key(
        queries.shard_listing(
            spark, write_input_tables(tmp_path, documents=documents(spark, texts))
        ),
        "doc_id",
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [(len(text) + 8, zlib.crc32(text), "bytes") for text in encoded]
    assert [actual[n][1:4] for n in range(len(texts))] == expected
    assert_contiguous_and_balanced(actual.values(), "slot", 24, 0.02)
    assert len({(text, actual[n].shard) for n, text in enumerate(encoded)}) == len(
        set(encoded)
    )


def test_hot_key_is_salted_across_shards_without_python_udfs(spark, tmp_path):
    docs = documents(spark, [prose(n if n % 3 else 0) for n in range(1500)])
    assigned = sharding.assign_shards(docs, str(tmp_path), 8, file_bytes=10_000)
    assert_contiguous_and_balanced(
        assigned.withColumn("size", sharding.record_size()).collect(),
        "position",
        8,
        0.02,
    )
    assert len(sharding.read_slot_map(spark, str(tmp_path)).spread) == 1
    assert not any(
        node in corpus.physical_plan(assigned) for node in ("Python", "Arrow")
    )


def test_partition_count_scales_with_data_size_and_texts_are_shuffled_once(
    spark, tmp_path
):
    assigned = sharding.assign_shards(
        documents(spark, map(prose, range(2000))), str(tmp_path), 4, file_bytes=40_000
    )
    record_sizes = assigned.selectExpr(
        "spark_partition_id() AS task", "octet_length(text) + 8 AS size"
    )
    partition_sizes = [
        size for _, size in record_sizes.groupBy("task").sum("size").collect()
    ]
    assert (
        len(partition_sizes) >= sum(partition_sizes) / 40_000
        and max(partition_sizes) < 1.3 * 40_000
    )
    assert (
        corpus.physical_plan(assigned)
        .partition("BroadcastHashJoin")[0]
        .count("Exchange")
        == 1
    )


@pytest.mark.parametrize(("copies", "parts"), [(30, 1), (50, 2)])
def test_shard_assignment_matches_reference_and_salts_only_hot_keys(
    spark, tmp_path, copies, parts
):
    def xxhash64(value: bytes) -> int:
        return xxhash.xxh64_intdigest(value, seed=42)

    base_slot = xxhash64(prose(0).encode()) % 4096
    colliding_text = next(
        text
        for text in map(str, range(10**6))
        if xxhash64(text.encode()) % 4096 == base_slot
    )
    texts = (
        [prose(0)] * copies
        + [colliding_text] * 3
        + [prose(n) for n in range(1, 998 - copies)]
    )
    salts = [
        xxhash64(n.to_bytes(8, "little")) % parts if n < copies else 0
        for n in range(1000)
    ]
    slots = [
        (xxhash64(text.encode()) + salt) % 4096
        for text, salt in zip(texts, salts, strict=True)
    ]
    loads = Counter()
    for slot, text in zip(slots, texts, strict=True):
        loads[slot] += len(text) + 8
    shard_loads, slot_map = [0] * 24, {}
    for slot in sorted(loads, key=lambda slot: (-loads[slot], slot)):
        slot_map[slot] = shard_loads.index(min(shard_loads))
        shard_loads[slot_map[slot]] += loads[slot]
    actual = collect_by_key(
        sharding.assign_shards(documents(spark, texts), str(tmp_path), 24), "doc_id"
    )
    assert [(actual[n].virtual_slot, actual[n].shard) for n in range(1000)] == [
        (slot, slot_map[slot]) for slot in slots
    ]
    assert (
        len({(text, actual[n].shard) for n, text in enumerate(texts)})
        == len(set(texts)) + parts - 1
    )


def test_adding_a_shard_moves_only_its_share_of_rows_and_retains_old_versions(
    spark, tmp_path
):
    docs = documents(spark, [prose(n, 20) for n in range(2000)])
    output_dir = str(tmp_path)
    versions = [
        sharding.write_shards(docs, output_dir, n_shards) for n_shards in (4, 4, 5)
    ]
    initial, rerun, resharded = (
        {row.doc_id: row.shard for row in df.collect()} for df in versions
    )
    moved_to = [
        shard for doc_id, shard in resharded.items() if shard != initial[doc_id]
    ]
    assert rerun == initial and set(moved_to) == {4} and 300 < len(moved_to) < 450
    assert sharding.read_slot_map(spark, output_dir).version == 3
    with pytest.raises(ValueError, match="4096 slots"):
        sharding.assign_shards(docs, output_dir, 5, n_slots=1024)


@given(
    st.lists(st.integers(0, 100), min_size=8, max_size=200),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_rebalanced_shard_load_exceeds_mean_by_at_most_one_slot(
    loads, prev_n_shards, n_shards
):
    shards = sharding.balance_slots(
        loads, n_shards, sharding.balance_slots(loads[::-1], prev_n_shards), tolerance=0
    )
    shard_loads = [
        sum(load for load, shard in zip(loads, shards, strict=True) if shard == n)
        for n in range(n_shards)
    ]
    assert set(shards) <= set(range(n_shards)) and max(shard_loads) <= sum(
        loads
    ) / n_shards + max(loads)


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, tmp_path):
    docs = make_df(
        spark, [(None, None), (None, None), (1, "a")], "doc_id long, text string"
    )
    stored = sharding.write_shards(
        corpus.with_clashing_columns(docs, "shard", "digest"), str(tmp_path / "odd"), 1
    )
    corpus.assert_clashing_columns_preserved(stored)
    assert sorted((row.shard, row.position) for row in stored.collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    assert (
        sharding.write_shards(docs.limit(0), str(tmp_path / "empty"), 3).collect() == []
    )
