"""Sharded suffix arrays over a corpus, either built on the fly or persisted for reuse across searches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerframe.errors import require_at_least
from tickerframe.llm.batches import slices_by_bytes
from tickerframe.llm.frames import text_or_empty
from tickerframe.llm.suffix_array import SuffixArray, TokenizedTexts, split_words
from tickerframe.sources.stored_table import StoredTable

DOCUMENT_KEY = ["doc_id", "text_hash"]
SHARD_BYTES = 4 * 2**20

_SHARD_SCHEMA = "doc_id array<long>, text_hash array<long>, vocabulary array<binary>, ids binary, counts binary, order binary"
_STORAGE_DTYPE = np.dtype("<u4")
# Rows are megabytes each, and by default Parquet buffers 100 rows before its first size check.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class Shard(NamedTuple):
    """The keys of a shard's ``documents``, sorted by id with nulls first, and the ``index`` of their texts in that order."""

    documents: pa.RecordBatch
    index: SuffixArray


class CorpusIndex(StoredTable):
    """A persisted table with one row per shard: ``shard_no``, document keys, tokenized texts and suffix array.

    Pass it to a search in place of the documents to avoid reading the text and sorting the suffixes again.
    """

    def build(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Index ``docs`` without a shuffle, grouping whole texts into shards of roughly ``shard_bytes``.

        Null text is treated as empty, duplicates are each indexed, other columns are ignored, and empty input yields no shards.
        """
        require_at_least(1, shard_bytes=shard_bytes)
        shards = keyed_texts(docs).mapInArrow(
            lambda batches: map(_serialize_shard, sort_shards(batches, shard_bytes)),
            _SHARD_SCHEMA,
        )
        self.write(shards.withColumn("shard_no", F.monotonically_increasing_id()))
        return self

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.options(**_WRITE_OPTIONS).parquet(path)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. The text hash distinguishes documents that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text``, replacing null text with an empty string."""
    return docs.select(*document_key(), text_or_empty().alias("text"))


def sort_shards(batches: Iterable[pa.RecordBatch], shard_bytes: int) -> Iterator[Shard]:
    """Split batches of :func:`keyed_texts` into shards and build a suffix array for each. Runs on executors."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], shard_bytes):
            sorted_docs = batch[row_slice].sort_by("doc_id", null_placement="at_start")
            yield Shard(
                sorted_docs.select(DOCUMENT_KEY),
                SuffixArray(split_words(sorted_docs["text"])),
            )


def load_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    """Deserialize shards from batches of a :class:`CorpusIndex`. Runs on executors."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            buffers = (
                batch[name][row_idx].as_buffer() for name in ("ids", "counts", "order")
            )
            ids, counts, order = (
                np.frombuffer(buffer, _STORAGE_DTYPE).astype(np.int64)
                for buffer in buffers
            )
            documents = pa.record_batch(
                {name: batch[name][row_idx].values for name in DOCUMENT_KEY}
            )
            vocabulary = batch["vocabulary"][row_idx].values.cast(pa.large_binary())
            yield Shard(
                documents, SuffixArray(TokenizedTexts(vocabulary, ids, counts), order)
            )


def _serialize_shard(shard: Shard) -> pa.RecordBatch:
    words = shard.index.words
    list_cols = {name: shard.documents[name] for name in DOCUMENT_KEY} | {
        "vocabulary": words.vocabulary.cast(pa.binary())
    }
    int_arrays = {"ids": words.ids, "counts": words.counts, "order": shard.index.order}
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_cols.items()
        }
        | {
            name: pa.array([values.astype(_STORAGE_DTYPE).tobytes()], pa.binary())
            for name, values in int_arrays.items()
        }
    )
