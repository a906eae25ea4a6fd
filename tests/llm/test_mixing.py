"""Tests for source mixing, checked against a sequential earliest-deadline-first reference scheduler."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import make_df
from tests.llm import corpus
from tests.llm.corpus import write_input_tables, documents
from tickerframe.llm import mixing, queries

SOURCES = ["big"] * 200 + ["mid"] * 60 + ["small"] * 7 + [None] * 3


def collect_in_order(mixed_df) -> list:
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def assert_proportional_mix(sources: list, shares: dict, block_size: int = 1) -> None:
    counts = Counter()
    for length, source in enumerate(sources, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - share * length) < block_size
            for name, share in shares.items()
        )


def reference_schedule(shares: dict, n_slots: int) -> list[tuple]:
    """Return (slot, source, block, release, deadline) tuples, scanning every source for each slot."""
    blocks, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            name
            for name, share in shares.items()
            if math.floor(blocks[name] / share) <= slot
        ]
        deadline, name = min(
            (math.ceil((blocks[name] + 1) / shares[name]), name) for name in released
        )
        schedule.append(
            (
                slot,
                name,
                blocks[name],
                math.floor(blocks[name] / shares[name]),
                deadline,
            )
        )
        blocks[name] += 1
    return schedule


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.integers(1, 40) | st.integers(1, 2000), min_size=1, max_size=12),
    st.integers(1, 60),
)
@example([1000, 301, 7, 5, 3, 2, 2, 1, 1], 1)
@example([10**30, 10**28 + 1, 3 * 10**27, 1], 7)
def test_chunked_schedule_matches_reference_with_lag_below_one_block(
    spark, quotas, slots_per_chunk
):
    shares = {
        source_id: Fraction(quota, sum(quotas))
        for source_id, quota in enumerate(quotas)
    }
    schedule = sorted(
        mixing.build_pfair_schedule(spark, quotas, 900, slots_per_chunk).collect()
    )
    assert schedule == reference_schedule(shares, 900)
    assert all(release <= slot < deadline for slot, _, _, release, deadline in schedule)
    assert_proportional_mix([row.number for row in schedule], shares)


def test_large_mix_meets_tiny_shares_exactly_without_broadcasting_schedule(spark):
    sizes = {"web": 199_990, "law": 7, "rare": 3}
    source = (
        F.when(F.col("id") < 3, "rare").when(F.col("id") < 10, "law").otherwise("web")
    )
    docs = spark.range(200_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    mixed_df = mixing.mix_sources(docs, sizes, max_epochs=1)
    assert re.search(r"SortMergeJoin.*block#", corpus.physical_plan(mixed_df))
    rows = mixed_df.toArrow().sort_by("position")
    assert (
        rows["position"].to_pylist()
        == sorted(rows["doc_id"].to_pylist())
        == list(range(200_000))
    )
    assert_proportional_mix(
        rows["source"].to_pylist(),
        {name: size / 200_000 for name, size in sizes.items()},
    )


@pytest.mark.parametrize("block_size", [1, 4])
def test_mix_matches_reference_schedule(spark, block_size):
    shares = {"big": Fraction(1, 2), "mid": Fraction(3, 10), "small": Fraction(1, 5)}
    weights = {"big": 0.5, "mid": 0.3, "small": 0.2, "absent": 1}
    rows = collect_in_order(
        mixing.mix_sources(
            documents(spark, [None] * 270, SOURCES), weights, 151, block_size
        )
    )
    expected = [
        entry for entry in reference_schedule(shares, 151) for _ in range(block_size)
    ]
    assert [
        (row.slot, row.source, row.block, row.release, row.deadline) for row in rows
    ] == expected[:151]
    assert_proportional_mix([row.source for row in rows], shares, block_size)
    assert len({(row.doc_id, row.epoch) for row in rows}) == 151
    epochs = [row.epoch for row in rows if row.source == "small"]
    assert epochs == [n // 7 for n in range(len(epochs))]


def test_query_meets_temperature_scaled_weights_regardless_of_partitioning(
    spark, tmp_path
):
    docs = documents(spark, [""] * 270, SOURCES)
    rows = collect_in_order(
        queries.source_mix(spark, write_input_tables(tmp_path, documents=docs))
    )
    weights = {source: math.sqrt(size) for source, size in Counter(SOURCES).items()}
    shares = {row.source: row.target_share for row in rows}
    assert shares == pytest.approx(
        {source: w / sum(weights.values()) for source, w in weights.items()}, abs=1e-12
    )
    assert_proportional_mix([row.source for row in rows], shares, 4)
    repartitioned = collect_in_order(
        mixing.mix_sources(docs.repartition(7), weights, block_size=4)
    )
    assert len(rows) == 270 and [row.doc_id for row in repartitioned] == [
        row.doc_id for row in rows
    ]


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark):
    docs = make_df(
        spark, [(1, "a"), (1, "a"), (None, None)], "doc_id long, source string"
    )
    mixed_df = mixing.mix_sources(
        corpus.with_clashing_columns(docs, "slot", "number"),
        {"a": 1, None: 1},
        10,
        max_epochs=1,
    )
    corpus.assert_clashing_columns_preserved(mixed_df)
    assert sorted((row.position, row.source) for row in mixed_df.collect()) == [
        (0, None),
        (1, "a"),
        (3, "a"),
    ]
    assert mixing.mix_sources(docs.limit(0), {"a": 1}, total=5).collect() == []
