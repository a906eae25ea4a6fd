"""Batch SentencePiece encoding that matches the model's output exactly but encodes each distinct word only once."""

from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickerframe.llm.batches import (
    bytes_and_offsets,
    sizes_to_offsets,
    segment_positions,
)
from tickerframe.llm.tokens import TOKEN_DTYPE, BatchEncoder

# This text fails to round-trip if the model normalises text or strips whitespace.
_PROBE_TEXT = " \0Two  spaces,\ta ﬁ ligature, é and Ａ\r\n "
# Prepended to each chunk to absorb the model's dummy prefix space. It never merges with the text that follows.
_SENTINEL = "\0"


def piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return the bytes for each token id: its piece with U+2581 replaced by a space, or byte HH for ``<0xHH>``."""

    def token_to_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(
        map(token_to_bytes, range(model.get_piece_size())), pa.large_binary()
    )


class PieceEncoder(BatchEncoder):
    """Encodes texts that already start with the dummy prefix space the model would add.

    Texts are split into chunks between bytes that are never adjacent in any vocabulary piece, since no token can span
    such a boundary. If the model alters its input, texts are encoded whole instead.
    """

    def __init__(self, model: SentencePieceProcessor, vocab_bytes: pa.Array):
        data, offsets = bytes_and_offsets(vocab_bytes)
        in_same_piece = segment_positions(np.diff(offsets))[1:] > 0
        is_boundary = np.ones((256, 256), bool)
        is_boundary[data[:-1][in_same_piece], data[1:][in_same_piece]] = False
        is_lossless = (
            b"".join(vocab_bytes.take(model.encode(_PROBE_TEXT)).to_pylist())
            == f" {_PROBE_TEXT}".encode()
        )
        super().__init__(
            model, by_word=is_lossless and bool(is_boundary[ord(_SENTINEL)].all())
        )
        # Never split before a UTF-8 continuation byte, so chunks contain whole characters.
        is_boundary[:, 0x80:0xC0] = False
        self._is_apart = is_boundary.ravel()

    def _starts_token(
        self, earlier_byte: np.ndarray, prev_byte: np.ndarray, byte: np.ndarray
    ) -> np.ndarray:
        return self._is_apart[prev_byte.astype(np.uint16) << 8 | byte]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encoded = self.tokenizer.encode(
            [_SENTINEL + text if self.by_word else text[1:] for text in texts],
            num_threads=1,
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE, sizes.sum())
        prefix_len = len(self.tokenizer.encode(_SENTINEL)) if self.by_word else 0
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes - prefix_len),
            ids[segment_positions(sizes) >= prefix_len],
        )
