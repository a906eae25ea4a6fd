"""NumPy representations of the lines and words in an Arrow batch of texts, for executor-side processing."""

import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
_SLICE_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TextBatch:
    """A batch of texts concatenated into one UTF-8 buffer, each terminated by a newline.

    Lines end at line feeds, and words are separated by ASCII whitespace. Texts, lines and words are addressed by
    their byte offsets in ``data``.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.data, self.text_offsets = bytes_and_offsets(terminated)
        self.line_offsets = np.concatenate(
            [[0], np.flatnonzero(self.data == ord("\n")) + 1]
        )
        self.in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.word_starts = boundaries[0::2].copy()
        self.word_ends = boundaries[1::2].copy()
        words = binary_array(
            self.data[self.in_word], sizes_to_offsets(self.word_ends - self.word_starts)
        )
        self._words = words.dictionary_encode()
        self.word_ids = self._words.indices.to_numpy()

    def per_text(self, offsets: np.ndarray) -> np.ndarray:
        """Count the byte offsets that fall in each text. ``offsets`` must be sorted ascending."""
        return np.diff(np.searchsorted(offsets, self.text_offsets))

    def per_line(self, offsets: np.ndarray) -> np.ndarray:
        """Count the byte offsets that fall in each line. ``offsets`` must be sorted ascending."""
        return np.diff(np.searchsorted(offsets, self.line_offsets))

    def text_of(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset. ``offsets`` must be sorted ascending."""
        return segment_ids(self.per_text(offsets))

    def find(self, characters: bytes) -> np.ndarray:
        """Return the offsets of all bytes that match any of ``characters``."""
        lookup_table = bytes(value in characters for value in range(256))
        return np.flatnonzero(
            np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        )

    def continuation_bytes(self) -> np.ndarray:
        """Return the offsets of all UTF-8 continuation bytes."""
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def word_buckets(self, num_buckets: int) -> np.ndarray:
        """Hash each word to a bucket that is stable across batches, ignoring ASCII case and surrounding punctuation."""
        normalized = pc.ascii_trim(
            pc.ascii_lower(self._words.dictionary.view(pa.large_string())),
            string.punctuation,
        )
        hashes = map(
            zlib.crc32,
            normalized.view(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
        return (np.fromiter(hashes, np.int64, len(normalized)) % num_buckets)[
            self.word_ids
        ]

    def repeated_lines(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
        line_ids = (
            binary_array(self.data, self.line_offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return is_duplicate_in_group(self.text_of(self.line_offsets[:-1]), line_ids) & (
            self.per_line(self.word_starts) > 0
        )

    def repeated_words(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``width`` words that occurs more than once in its text."""
        text_ids = self.text_of(self.word_starts)
        num_ngrams = max(len(text_ids) - width + 1, 0)
        fields = [
            text_ids[:num_ngrams],
            *(self.word_ids[shift : shift + num_ngrams] for shift in range(width)),
        ]
        hashes = np.zeros(num_ngrams, np.uint64)
        for field in fields:
            hashes = hashes * _HASH_MULTIPLIER + field.astype(np.uint64)
        starts = np.flatnonzero(text_ids[:num_ngrams] == text_ids[width - 1 :])
        # Use hashes to find candidates, then compare the n-grams exactly to rule out collisions.
        starts = starts[pd.Index(hashes[starts]).duplicated(keep=False)]
        ngrams = pd.DataFrame({i: field[starts] for i, field in enumerate(fields)})
        starts = starts[ngrams.duplicated(keep=False).to_numpy()]
        is_repeated = np.zeros(len(text_ids), bool)
        is_repeated[starts[:, None] + np.arange(width)] = True
        return is_repeated


def map_text_batches(
    func: Callable[[TextBatch], dict], text: Column, schema: str
) -> Column:
    """Apply ``func`` to batches of ``text`` and return its named results as a struct column with the DDL ``schema``."""
    result_type = StructType.fromDDL(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(TextBatch(texts[row_slice]))
            for row_slice in slices_by_bytes(texts, _SLICE_BYTES)
        ]
        fields = [
            pa.concat_arrays([pa.array(result[name]) for result in results])
            for name in result_type.names
        ]
        return pa.StructArray.from_arrays(fields, result_type.names)

    return F.arrow_udf(process_batch, result_type)(text)


def slices_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of roughly ``target_bytes`` each, without splitting any text."""
    slice_ids = (
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // target_bytes
    )
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_duplicate_in_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the 32-bit ids that occur earlier in the same group."""
    return pd.Index(groups.astype(np.int64) << 32 | ids).duplicated()
