"""Word tokenization for batches of texts.

Tokenization runs directly on bytes. This is safe because all separators are ASCII, and multi-byte UTF-8 characters
never contain ASCII bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from musterbook.llm.ragged import RaggedArray, factorize, lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def byte_membership_mask(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def split_words(texts: RaggedArray, separators: bytes) -> tuple[RaggedArray, pa.Array]:
    """Return the word IDs of each text and the batch vocabulary that those IDs index."""
    is_word_byte = ~byte_membership_mask(texts.values, separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    word_bytes = np.frombuffer(
        texts.values.tobytes().translate(None, separators), np.uint8
    )
    word_ids, vocabulary = factorize(
        RaggedArray(word_bytes, lengths_to_offsets(stops - starts)).to_binaries()
    )
    return RaggedArray(word_ids, np.searchsorted(starts, texts.offsets)), vocabulary
