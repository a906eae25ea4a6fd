"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

The mix is a sequence of slots, each holding one block of documents from one source. Block ``j`` of a source with
share ``w`` is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to
the released block with the earliest deadline, so every prefix of the mix deviates from each target share by less
than one block.

Slots are split into contiguous chunks that tasks schedule independently, with the same result as a sequential pass.
This works because the backlog (the number of released but unscheduled blocks) depends only on the weights, and its
earlier minima determine which blocks are pending at the start of a chunk. Weights are never rounded, so the bound
holds for a mix of any length.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerframe.llm.frames import (
    nest_input_columns,
    literal_frame,
    assign_bucketed_positions,
)

RESULT_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
)

# Weights are held in a mapping with one entry per source. Above this limit, mix by a lower-cardinality column.
MAX_SOURCES = 100_000

_MIN_BUCKETS = 256
_ROWS_PER_BUCKET = 2**16

Weights = Mapping[str | None, float]


class _Block(NamedTuple):
    """Block ``block`` of the source with index ``number``. Blocks are scheduled in ascending tuple order."""

    deadline: int
    number: int
    block: int
    release: int


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total: int | None = None,
    block_size: int = 1,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return a weighted mix of ``total`` rows with the ``RESULT_COLUMNS`` added.

    ``total`` defaults to the combined row count of the weighted sources. ``position`` is the row's contiguous,
    zero-based index in the mix. Each ``block`` of ``block_size`` documents is assigned a ``slot`` in
    ``[release, deadline)``. ``target_share`` is the source's normalised weight. Each source's documents are shuffled
    using ``seed``. A source larger than its share is downsampled, and a smaller one is repeated for another
    ``epoch``; after ``max_epochs`` its positions are left empty.

    Sources without a positive weight and weights without documents are ignored. A null source uses the weight keyed
    by ``None``. Text is not read, duplicate rows count as separate documents, deadline ties are broken by source
    name, and empty input gives empty output. Input columns are preserved regardless of name, except that those in
    ``RESULT_COLUMNS`` are overwritten.
    """
    if block_size < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_size must be at least 1, and weights finite and not negative"
        )
    sizes = {
        source: size
        for source, size in source_sizes(docs).items()
        if weights.get(source, 0) > 0
    }
    quotas = to_integer_weights([weights[source] for source in sizes])
    total = sum(sizes.values()) if total is None else total
    n_slots = -(-total // block_size) if sizes else 0
    period = sum(quotas)

    def build_source_row(source_idx: int, source: str | None) -> tuple:
        size = sizes[source]
        released_rows = (
            _count_released_before(n_slots, quotas[source_idx], period) * block_size
        )
        return (
            source,
            source_idx,
            size,
            quotas[source_idx] / period,
            min(released_rows, size * (max_epochs or released_rows)),
        )

    spark = docs.sparkSession
    schema = "name string, number int, size long, target_share double, wanted long"
    sources_df = literal_frame(
        spark, (build_source_row(*entry) for entry in enumerate(sizes)), schema
    )
    bucketed_df = (
        nest_input_columns(
            docs,
            RESULT_COLUMNS,
            source=F.col("source").cast("string"),
            draw=F.xxhash64("doc_id", F.lit(seed)),
        )
        .join(F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name")))
        .withColumn(
            "lane",
            F.pmod(
                "draw",
                F.greatest(
                    F.ceil(F.col("size") / _ROWS_PER_BUCKET), F.lit(_MIN_BUCKETS)
                ),
            ),
        )
    )
    return (
        assign_bucketed_positions(bucketed_df, "number", ["draw"])
        .filter(F.col("position") < F.col("wanted"))
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(wanted - 1 - position) div size"))),
        )
        .withColumn("taken_before", F.col("epoch") * F.col("size") + F.col("position"))
        .withColumn("block", F.expr(f"taken_before div {block_size:d}"))
        # Force a sort-merge join: the schedule expands from a few rows, so Spark would underestimate and broadcast it.
        .join(
            build_pfair_schedule(spark, quotas, n_slots).hint("merge"),
            ["number", "block"],
        )
        .withColumn(
            "position", F.col("slot") * block_size + F.col("taken_before") % block_size
        )
        .filter(F.col("position") < total)
        .select("row.*", *RESULT_COLUMNS)
    )


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Return the document count for each source, ordered by source name."""
    counts_df = docs.groupBy(F.col("source").cast("string").alias("source")).count()
    sizes = counts_df.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES} sources; mix by a coarser column"
        )
    return dict(sizes)


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> Weights:
    """Weight each source by ``size ** exponent``: 1 keeps the original proportions, and 0 gives uniform weights."""
    return {source: size**exponent for source, size in sizes.items()}


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale ``weights`` to integers in exactly the same proportions, using each weight's decimal representation."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*{weight.denominator for weight in exact_weights})
    return [int(weight * scale) for weight in exact_weights]


def build_pfair_schedule(
    spark: SparkSession,
    quotas: Sequence[int],
    n_slots: int,
    slots_per_chunk: int = 2**16,
) -> DataFrame:
    """Return the source ``number``, ``block``, ``release`` and ``deadline`` for each ``slot`` below ``n_slots``.

    ``quotas`` are the sources' positive integer weights. A task processes one chunk (keyed by the ``stretch`` column)
    of ``max(slots_per_chunk, len(quotas))`` slots at a time. The result does not depend on the chunk size.
    """
    chunk_size = max(slots_per_chunk, len(quotas))
    n_chunks = -(-n_slots // chunk_size)
    n_partitions = (
        min(n_chunks, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))) or 1
    )

    def find_backlog_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            slots, backlogs = _backlog_suffix_minima(
                quotas, range(max(chunk_id - 1, 0) * chunk_size, chunk_id * chunk_size)
            )
            yield pa.record_batch(
                {
                    "stretch": np.full(len(slots), chunk_id),
                    "slot": slots,
                    "backlog": backlogs,
                }
            )

    def schedule_chunk(key: tuple[pa.Scalar, ...], minima: pa.Table) -> pa.Table:
        slots = range(n_slots)[key[0].as_py() * chunk_size :][:chunk_size]
        backlogs = dict(
            zip(minima["slot"].to_pylist(), minima["backlog"].to_pylist(), strict=True)
        )
        scheduled = _earliest_deadline_first(
            quotas, slots, _pending_blocks_at(quotas, slots.start, backlogs)
        )
        return pa.table(
            [np.array(slots), *np.array(scheduled).T], ["slot", *_Block._fields]
        )

    # A chunk needs only the latest minimum for each backlog value, so forward-fill each one until it is superseded.
    replaced_in = F.lead("stretch", default=n_chunks).over(
        Window.partitionBy("backlog").orderBy("stretch")
    )
    return (
        spark.range(n_chunks, numPartitions=n_partitions)
        .mapInArrow(find_backlog_minima, "stretch long, slot long, backlog long")
        .withColumn("replaced_in", replaced_in)
        .select(
            F.explode(F.sequence("stretch", F.col("replaced_in") - 1)).alias("stretch"),
            "slot",
            "backlog",
        )
        .repartition(n_partitions, "stretch")
        .groupBy("stretch")
        .applyInArrow(
            schedule_chunk,
            "slot long, number long, block long, release long, deadline long",
        )
    )


def _count_released_before(slot: int, quota: int, period: int) -> int:
    return -(-slot * quota // period)


def _make_block(source_idx: int, block_idx: int, quota: int, period: int) -> _Block:
    return _Block(
        -(-(block_idx + 1) * period // quota),
        source_idx,
        block_idx,
        block_idx * period // quota,
    )


def _blocks_released_in(quotas: Sequence[int], slots: range) -> Iterator[_Block]:
    period = sum(quotas)
    for source_idx, quota in enumerate(quotas):
        for block_idx in range(
            _count_released_before(slots.start, quota, period),
            _count_released_before(slots.stop, quota, period),
        ):
            yield _make_block(source_idx, block_idx, quota, period)


def _backlog_suffix_minima(
    quotas: Sequence[int], slots: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and values of the start-of-slot backlog's strict suffix minima, including ``slots.stop``."""
    period = sum(quotas)
    initial_backlog = (
        sum(_count_released_before(slots.start, quota, period) for quota in quotas)
        - slots.start
    )
    releases = np.fromiter(
        (block.release - slots.start for block in _blocks_released_in(quotas, slots)),
        np.int64,
    )
    backlogs = np.cumsum(
        np.append(initial_backlog, np.bincount(releases, minlength=len(slots)) - 1)
    )
    suffix_min = np.minimum.accumulate(backlogs[::-1])[::-1]
    minima_offsets = np.flatnonzero(np.append(backlogs[:-1] < suffix_min[1:], True))
    return slots.start + minima_offsets, backlogs[minima_offsets]


def _pending_blocks_at(
    quotas: Sequence[int], slot: int, backlog_minima: Mapping[int, int]
) -> list[_Block]:
    """Return a heap of the blocks released before ``slot`` that have not been scheduled yet.

    Each source has at most one released block that is not yet due. These blocks have lower priority than all due
    blocks, so one is scheduled only when the backlog drops below their count.
    """
    period, pending = sum(quotas), []
    current_blocks = (
        _make_block(source_idx, slot * quota // period, quota, period)
        for source_idx, quota in enumerate(quotas)
    )
    unreleased = sorted(current_blocks, key=lambda block: -block.release)
    for minimum_slot, backlog in sorted(backlog_minima.items()):
        while unreleased and unreleased[-1].release < minimum_slot:
            heapq.heappush(pending, unreleased.pop())
        while len(pending) > backlog:
            heapq.heappop(pending)
    return pending


def _earliest_deadline_first(
    quotas: Sequence[int], slots: range, pending: list[_Block]
) -> list[_Block]:
    blocks_by_release = defaultdict(list)
    scheduled = []
    for block in _blocks_released_in(quotas, slots):
        blocks_by_release[block.release].append(block)
    for slot in slots:
        for block in blocks_by_release.pop(slot, ()):
            heapq.heappush(pending, block)
        scheduled.append(heapq.heappop(pending))
    return scheduled
