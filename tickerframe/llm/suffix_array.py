"""A suffix array over the words of one shard of texts, for the steps that run inside tasks (Manber and Myers, 1993)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerframe.llm.batches import (
    binary_array,
    bytes_and_offsets,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)

# Words are runs of ASCII letters and digits and of all other characters. A-Z are lower-cased, and 0 marks the rest.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_COMPARE_BATCH_SIZE = 2**20
_NO_WORD = -1


class TokenizedTexts(NamedTuple):
    """The words of some texts as ``ids`` in their ``vocabulary``, and how many each text has."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


class Suffixes(NamedTuple):
    """Suffixes to search for: where each ``starts`` in ``symbols``, its ``text`` and its first ``word`` there."""

    symbols: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    word: np.ndarray

    def only(self, chosen: np.ndarray) -> "Suffixes":
        """The suffixes for which ``chosen`` is true."""
        return self._replace(
            starts=self.starts[chosen], text=self.text[chosen], word=self.word[chosen]
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of texts that are not null."""
    data, offsets = bytes_and_offsets(texts)
    folded = np.frombuffer(
        np.insert(data, offsets[1:], 0).tobytes().translate(_WORD_BYTES), np.uint8
    )
    in_word = folded != 0
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    words = binary_array(
        folded[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


class SuffixArray:
    """All suffixes of some texts in sorted ``order``. Each text ends in a symbol of its own, so no match spans two."""

    def __init__(self, words: TokenizedTexts, order: np.ndarray | None = None):
        self.words, n_texts = words, len(words.counts)
        self.text_starts = sizes_to_offsets(words.counts + 1)
        self.symbols = np.insert(
            words.ids + n_texts, sizes_to_offsets(words.counts)[1:], np.arange(n_texts)
        )
        self.order = sort_suffixes(self.symbols) if order is None else order

    def suffixes_of(self, other: TokenizedTexts) -> Suffixes:
        """Every suffix of other texts, spelled in this array's symbols."""
        known = (
            pc.index_in(other.vocabulary, self.words.vocabulary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        spelled = np.where(known == _NO_WORD, _NO_WORD, known + len(self.words.counts))[
            other.ids
        ]
        symbols = np.insert(spelled, sizes_to_offsets(other.counts)[1:], _NO_WORD)
        text = segment_ids(other.counts)
        return Suffixes(
            symbols, np.arange(len(text)) + text, text, segment_positions(other.counts)
        )

    def longest_matches(self, suffixes: Suffixes) -> np.ndarray:
        """How many leading words of each suffix occur together in the texts."""
        return self._bisect(
            suffixes, len(suffixes.symbols) - suffixes.starts, after_equals=False
        )[1]

    def occurrences(
        self, suffixes: Suffixes, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The range of ``order`` that holds all occurrences of so many leading words of each suffix."""
        return (
            self._bisect(suffixes, lengths, False)[0],
            self._bisect(suffixes, lengths, True)[0],
        )

    def locate(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text that each place in ``symbols`` lies in, and the number of its word there."""
        text = np.searchsorted(self.text_starts, places, "right") - 1
        return text, places - self.text_starts[text]

    def _bisect(
        self, suffixes: Suffixes, lengths: np.ndarray, after_equals: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each suffix, cut to its length, belongs in ``order``, and the most it shares with a neighbour there."""
        low, shared_low, shared_high = np.zeros((3, len(lengths)), np.int64)
        high = np.full(len(lengths), len(self.order))
        while len(searching := np.flatnonzero(low < high)):
            middle = (low[searching] + high[searching]) // 2
            ours = self.order[middle]
            theirs = suffixes.starts[searching]
            limit = lengths[searching]
            # What both ends of the range share with the suffix, everything between them shares too.
            known = np.minimum(shared_low[searching], shared_high[searching])
            shared = known + _common_prefix_lengths(
                self.symbols,
                ours + known,
                suffixes.symbols,
                theirs + known,
                limit - known,
            )
            is_smaller = self.symbols[ours + shared] < suffixes.symbols[theirs + shared]
            goes_up = np.where(shared == limit, after_equals, is_smaller)
            low[searching[goes_up]], shared_low[searching[goes_up]] = (
                middle[goes_up] + 1,
                shared[goes_up],
            )
            high[searching[~goes_up]], shared_high[searching[~goes_up]] = (
                middle[~goes_up],
                shared[~goes_up],
            )
        return low, np.maximum(shared_low, shared_high)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort by ever twice as many leading symbols, each time only the suffixes that still tie. The last is unique."""
    size = len(symbols)
    reach = 1
    keys = symbols.astype(np.int64)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied[by_key]]
        leads = np.diff(keys[by_key], prepend=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(leads, tied, 0))
        still_tied = ~(leads & np.append(leads[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + reach]
        reach = 2 * reach
    return order


def _common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For how many symbols, up to a limit, two arrays agree from each pair of starts."""
    run = np.zeros(len(limits), np.int64)
    going = np.flatnonzero(limits > 0)
    width = 1
    while len(going):
        steps = run[going, None] + np.arange(width)
        ours = left.take(left_starts[going, None] + steps, mode="clip")
        differs = ours != right.take(right_starts[going, None] + steps, mode="clip")
        has_ended = differs.any(axis=1)
        run[going] += np.where(has_ended, differs.argmax(axis=1), width)
        going = going[~has_ended & (run[going] < limits[going])]
        width = min(4 * width, 1 + _COMPARE_BATCH_SIZE // (1 + len(going)))
    return np.minimum(run, limits)
