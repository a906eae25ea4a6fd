"""Batch tokenization that matches the tokenizer's output exactly while encoding each distinct word only once."""

import json
import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerframe.llm.batches import binary_array, bytes_and_offsets

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 * 2**20
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_BYTE_ALPHABET = np.arange(256, dtype="<u2")
_BYTE_ALPHABET[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = 0x100 + np.arange(68)


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer places a token boundary after every word, regardless of context."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[^\s!-/]*>", token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def get_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token in a byte-level vocabulary, indexed by token id."""
    char_to_byte = {
        chr(code_point): bytes([byte])
        for byte, code_point in enumerate(_BYTE_ALPHABET.tolist())
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in tokens
    ]
    return pa.array(token_bytes, pa.large_binary())


class BatchEncoder:
    """Splits texts into chunks and encodes them, keeping their token ids in a size-bounded cache.

    A chunk is a word if ``by_word`` is set, which requires :func:`is_plain_byte_level`, and otherwise a whole text.
    """

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        self.tokenizer, self.by_word = tokenizer, by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, without special tokens, and each text's offset into them."""
        data, text_offsets = bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            is_boundary[2:-1] = self._starts_token(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _starts_token(
        self, prev2: np.ndarray, prev1: np.ndarray, byte: np.ndarray
    ) -> np.ndarray:
        return _token_boundaries(prev2, prev1, byte)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_idx = pc.index_in(self._chunks, unique_chunks)
        cache_idx = np.full(len(unique_chunks), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        self._chunks = pa.concat_arrays(
            [self._chunks, unique_chunks.take(cache_misses)]
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(unique_chunks.take(cache_misses))]
        )
        return self._ids.take(cache_idx)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk. Single Latin words skip pre-tokenization and go straight to the model."""
        data, offsets = bytes_and_offsets(chunks)
        is_word = (
            np.asarray(
                pc.match_substring_regex(chunks.view(pa.large_string()), _LATIN_WORD)
            )
            & self.by_word
        )
        byte_level_text = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        tokenize = self.tokenizer.model.tokenize
        ids, id_offsets = array("I"), [0]
        for (start, end), use_fast_path in zip(
            pairwise(offsets.tolist()), is_word.tolist(), strict=True
        ):
            if use_fast_path:
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:end])]
                )
            else:
                text = data[start:end].tobytes().decode(errors="replace")
                ids.fromlist(self.tokenizer.encode(text, add_special_tokens=False).ids)
            id_offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(id_offsets, np.asarray(ids, TOKEN_DTYPE))


def _token_boundaries(
    prev2: np.ndarray, prev1: np.ndarray, byte: np.ndarray
) -> np.ndarray:
    """Return whether plain byte-level BPE is guaranteed to start a token at ``byte``, given the two preceding bytes."""
    # Two-byte characters from U+00C0 are never whitespace, and up to U+00FF all except U+00D7 and U+00F7 are letters.
    after_non_space = _between(prev1, "!", "~") | _between(prev2, "\xc3", "\xdf")
    after_letter = _between(prev1 | 0x20, "a", "z") | (prev2 == 0xC3) & (
        prev1 | 0x20 != 0xB7
    )
    is_word_end = after_non_space & (
        (byte == ord(" ")) | (byte == ord("\n"))
    ) | after_letter & _between(byte, "!", "/")
    is_line_start = (
        _between(prev2, "!", "~") & (prev1 == ord("\n")) & _between(byte, "!", "~")
    )
    return is_word_end | is_line_start


def _between(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))
