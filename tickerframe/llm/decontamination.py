"""Detect benchmark passages in training documents and remove the contaminated documents.

Each task splits its documents into shards of bounded size and builds a word-level suffix array for each shard.
Every suffix of every benchmark item is looked up in every shard by binary search, giving its longest verbatim match
and all occurrences of that match. Matches are exact because words are not hashed, and no document text is shuffled.

This applies when the benchmark's measured size is small enough to broadcast. Otherwise it is partitioned into blocks,
the shards are indexed once and persisted, and a cogroup pairs each block with each shard. Cost scales with shards times
benchmark words, so use large shards for large benchmarks. To reuse a corpus across benchmarks, pass its :class:`CorpusIndex`.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
Documents have ``doc_id`` and ``text`` columns, and benchmarks have ``item_id`` and ``text``. In both, null text is treated
as empty, long texts are never truncated, duplicate rows count once, null is a valid id, and other columns are ignored
regardless of name. Item ids are returned as strings.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerframe.errors import require_at_least
from tickerframe.llm.batches import sizes_to_offsets, segment_ids, segment_positions
from tickerframe.llm.corpus_index import (
    DOCUMENT_KEY,
    SHARD_BYTES,
    CorpusIndex,
    Shard,
    document_key,
    keyed_texts,
    load_shards,
    sort_shards,
)
from tickerframe.llm.frames import (
    BROADCAST_BYTES,
    broadcast_if_small,
    nest_input_columns,
    lower_case_words,
    text_or_empty,
)
from tickerframe.llm.licenses import WORD_PATTERN
from tickerframe.llm.suffix_array import SuffixArray, TokenizedTexts, split_words
from tickerframe.session import materialize, new_work_dir

Corpus = DataFrame | CorpusIndex

_HITS_SCHEMA = "doc_id long, text_hash long, n_words long, starts array<long>, ends array<long>, item_ids array<string>"
_MATCHES_SCHEMA = "item_id string, item_hash long, item_word long, length long, doc_id long, doc_word long"


@dataclass(frozen=True)
class SearchSizes:
    """Target sizes in bytes for corpus shards and benchmark blocks. These do not affect the results."""

    shard_bytes: int = SHARD_BYTES
    block_bytes: int = BROADCAST_BYTES


DEFAULT_SIZES = SearchSizes()


def find_contamination(
    corpus: Corpus,
    benchmark: DataFrame,
    window_words: int = 10,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Return the benchmark overlap of each document, with one row per distinct ``doc_id`` and ``text_hash``.

    A window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter and non-empty.
    ``spans`` are the maximal ranges [``start``, ``end``) of a document's ``n_words`` words covered by matching windows,
    and ``n_hit`` is their total length. ``item_ids`` are the sorted ids of all items that contain a matching window,
    including shared ones. An empty benchmark flags no document as ``contaminated``, and an empty corpus yields no rows.
    """
    require_at_least(1, window_words=window_words)
    hits = _search(
        corpus,
        benchmark,
        sizes,
        partial(_find_hits, window_words=window_words),
        _HITS_SCHEMA,
    )
    hits_by_doc = hits.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.collect_set(F.struct("starts", "ends")).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        hits_by_doc.withColumns(
            {
                name: F.sort_array(F.flatten(f"found.{name}"))
                for name in ("starts", "ends")
            }
        )
        .select(*DOCUMENT_KEY, "n_words", _merge_spans().alias("spans"), "item_ids")
        .withColumns({"n_hit": n_hit, "contaminated": F.size("item_ids") > 0})
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, keeping all columns. Duplicates are kept or dropped together."""
    return drop_flagged_documents(
        docs, find_contamination(docs, benchmark, window_words, sizes)
    )


def drop_flagged_documents(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop documents flagged by any row of ``contamination``, which may be a union of several benchmarks' results."""
    flagged_keys = broadcast_if_small(
        materialize(
            contamination.where("contaminated").select(
                F.struct(*DOCUMENT_KEY).alias("key")
            )
        )
    )
    return (
        nest_input_columns(docs, (), key=F.struct(*document_key()))
        .join(flagged_keys, "key", "left_anti")
        .select("row.*")
    )


def longest_matches(
    corpus: Corpus, benchmark: DataFrame, sizes: SearchSizes = DEFAULT_SIZES
) -> DataFrame:
    """Return the longest verbatim match in the corpus for each suffix of each benchmark item.

    The suffix starts at ``item_word``, and its first ``length`` words occur in ``doc_id`` at ``doc_word``. Word positions
    are zero-based. Ties are broken by lowest document id (nulls first), then earliest position. ``item_hash``
    distinguishes items that share an id. Suffixes whose first word is not in the corpus are omitted.
    """
    best_match = F.min(
        F.struct(-F.col("length"), "doc_id", "doc_word", "length")
    ).alias("best")
    suffix_key = ["item_id", "item_hash", "item_word"]
    matches = (
        _search(corpus, benchmark, sizes, _find_longest_matches, _MATCHES_SCHEMA)
        .groupBy(suffix_key)
        .agg(best_match)
    )
    return matches.select(*suffix_key, "best.length", "best.doc_id", "best.doc_word")


def measure_item_leakage(
    corpus: Corpus,
    benchmark: DataFrame,
    window_words: int = 10,
    sizes: SearchSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Measure how much of each benchmark item appears in the training corpus, per ``item_id`` and ``item_hash``.

    ``n_leaked`` counts how many of the item's ``n_words`` are covered by a matching window (see :func:`find_contamination`).
    ``length``, ``item_word``, ``doc_id`` and ``doc_word`` describe the longest of its :func:`longest_matches`, with ties
    going to the lowest ``item_word``. Unmatched items get ``length`` 0 and null locations, even if the corpus is empty.
    """
    require_at_least(1, window_words=window_words)
    item_key = F.struct("item_id", "item_hash").alias("item")
    items = _distinct_items(benchmark).select(
        item_key,
        F.size(lower_case_words(F.col("text"), WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    matches = longest_matches(corpus, benchmark, sizes).select(
        item_key, "item_word", "length", "doc_id", "doc_word"
    )
    match_end = F.when(
        F.col("length") >= F.least("n_words", F.lit(window_words)),
        F.col("item_word") + F.col("length"),
    )
    preceding_window = (
        Window.partitionBy("item")
        .orderBy("item_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    best_match = F.min(
        F.struct(-F.col("length"), "item_word", "length", "doc_id", "doc_word")
    ).alias("longest")
    match_cols = (
        "longest.length",
        "longest.item_word",
        "longest.doc_id",
        "longest.doc_word",
    )
    return (
        items.join(matches, "item", "left")
        .withColumn(
            "newly_leaked",
            match_end
            - F.greatest("item_word", F.max(match_end).over(preceding_window)),
        )
        .groupBy("item", "n_words")
        .agg(F.sum("newly_leaked").alias("n_leaked"), best_match)
        .select("item.*", "n_words", "n_leaked", *match_cols)
        .fillna(0, ["n_leaked", "length"])
    )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    item_id = F.col("item_id").cast("string").alias("item_id")
    text = text_or_empty()
    return benchmark.select(
        item_id, F.xxhash64(text).alias("item_hash"), text.alias("text")
    ).distinct()


def _search(
    corpus: Corpus,
    benchmark: DataFrame,
    sizes: SearchSizes,
    match_func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``match_func`` to every pair of an indexed corpus shard and a tokenized benchmark block."""
    spark = benchmark.sparkSession
    items = _distinct_items(benchmark)

    def search_shards(
        shards: Iterable[Shard], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        words = split_words(block["text"].combine_chunks())
        return (pa.record_batch(match_func(*shard, block, words)) for shard in shards)

    num_blocks = _estimate_partition_count(items, sizes.block_bytes)
    if num_blocks == 1:
        broadcast_items = spark.sparkContext.broadcast(items.toArrow())
        if isinstance(corpus, CorpusIndex):
            corpus_df, to_shards = corpus.read(), load_shards
        else:
            corpus_df, to_shards = keyed_texts(corpus), partial(
                sort_shards, shard_bytes=sizes.shard_bytes
            )
        return corpus_df.mapInArrow(
            lambda batches: search_shards(to_shards(batches), broadcast_items.value),
            schema,
        )

    def search_cogroup(shards: pa.Table, block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            search_shards(load_shards(shards.to_batches()), block), arrow_schema
        )

    if not isinstance(corpus, CorpusIndex):
        corpus = CorpusIndex(spark, new_work_dir(spark, "suffix-arrays")).build(
            corpus, sizes.shard_bytes
        )
    index_df = corpus.read()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_buckets = max(index_df.count(), 1)
    left = index_df.withColumns(
        {
            "lot": F.pmod(F.xxhash64("shard_no"), num_buckets),
            "block": _explode_range(num_blocks),
        }
    )
    right = items.withColumns(
        {
            "lot": _explode_range(num_buckets),
            "block": F.pmod(F.xxhash64("item_id", "item_hash"), num_blocks),
        }
    )
    return (
        left.groupBy("lot", "block")
        .cogroup(right.groupBy("lot", "block"))
        .applyInArrow(search_cogroup, schema)
    )


def _estimate_partition_count(df: DataFrame, partition_bytes: int) -> int:
    total_bytes = df.agg(F.sum(F.octet_length(F.concat_ws(" ", *df.columns)))).first()[
        0
    ]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _merge_spans() -> Column:
    """Merge spans from independently sorted ``starts`` and ``ends``, splitting where a start exceeds the previous end."""
    merged_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _find_hits(
    shard: pa.RecordBatch,
    index: SuffixArray,
    block: pa.Table,
    words: TokenizedTexts,
    window_words: int,
) -> dict:
    suffixes = index.suffixes_of(words)
    widths = np.minimum(words.counts, window_words)[suffixes.text]
    has_match = index.longest_matches(suffixes) >= widths
    suffixes = suffixes.only(has_match)
    widths = widths[has_match]

    # Identical windows share a suffix array range, so deduplicate to expand each range only once across all items.
    windows, window_ids = np.unique(
        [*index.occurrences(suffixes, widths), widths], axis=1, return_inverse=True
    )
    low, high, widths = windows
    hit_windows = segment_ids(high - low)
    positions = index.order[low[hit_windows] + segment_positions(high - low)]
    num_symbols = len(index.symbols)
    coverage = np.cumsum(
        np.bincount(positions, minlength=num_symbols)
        - np.bincount(positions + widths[hit_windows], minlength=num_symbols)
    )
    doc_indices, boundaries = index.locate(
        np.flatnonzero(np.diff(coverage > 0, prepend=False))
    )

    docs_by_window = pa.LargeListArray.from_arrays(
        sizes_to_offsets(high - low), index.locate(positions)[0]
    )
    item_indices, item_starts = np.unique(suffixes.text, return_index=True)
    item_ids = [[] for _ in range(shard.num_rows)]
    for item_id, item_windows in zip(
        block["item_id"].take(item_indices).to_pylist(),
        np.split(window_ids, item_starts)[1:],
        strict=True,
    ):
        for doc_idx in (
            docs_by_window.take(np.unique(item_windows)).flatten().unique().to_pylist()
        ):
            item_ids[doc_idx].append(item_id)

    span_offsets = sizes_to_offsets(
        np.bincount(doc_indices[0::2], minlength=shard.num_rows)
    ).astype(np.int32)
    return {
        **{name: shard[name] for name in DOCUMENT_KEY},
        "n_words": index.words.counts,
        "starts": pa.ListArray.from_arrays(span_offsets, boundaries[0::2]),
        "ends": pa.ListArray.from_arrays(span_offsets, boundaries[1::2]),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
    }


def _find_longest_matches(
    shard: pa.RecordBatch, index: SuffixArray, block: pa.Table, words: TokenizedTexts
) -> dict:
    suffixes = index.suffixes_of(words)
    lengths = index.longest_matches(suffixes)
    suffixes, lengths = suffixes.only(lengths > 0), lengths[lengths > 0]
    ranges, range_ids = np.unique(
        np.column_stack(index.occurrences(suffixes, lengths)),
        axis=0,
        return_inverse=True,
    )
    # The shard is sorted by doc_id, so taking the minimum position in each range breaks ties correctly.
    doc_indices, word_positions = index.locate(
        np.minimum.reduceat(np.append(index.order, 0), ranges.ravel())[0::2][range_ids]
    )
    return {
        **{
            name: block[name].take(suffixes.text).combine_chunks()
            for name in ("item_id", "item_hash")
        },
        "item_word": suffixes.word,
        "length": lengths,
        "doc_id": shard["doc_id"].take(doc_indices),
        "doc_word": word_positions,
    }
