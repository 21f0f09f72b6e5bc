r"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Pre-tokens are the special tokens and, in the text between them, the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on the adjacent characters, so a whole batch of texts can be split
with a few vectorized comparisons.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.llm.ragged import RaggedArray, factorize, lengths_to_offsets
from musterbook.llm.vocabulary import SPACE, Vocabulary

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A task clears its cache once the cached pre-tokens exceed this many bytes.
_MEMORY_BYTES = 2**23


class PreTokenizer:
    """Splits texts into pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._classes = vocabulary.character_classes
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def split(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return all pre-tokens in order, along with the grouping that maps them back to their texts."""
        data = texts.values
        special_spans = self._find_specials(texts)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[texts.offsets] = True
        hard_boundaries[np.array(special_spans, np.int64).ravel()] = True

        classes = self._classify(data)
        is_start = hard_boundaries.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run if text follows. If it is a space, it prefixes the next pre-token.
        whitespace_ends = (
            np.flatnonzero(
                (classes[:-1] == SPACE)
                & (classes[1:] != SPACE)
                & ~hard_boundaries[1:-1]
            )
            + 1
        )
        last_char_offsets = whitespace_ends - 1
        is_start[whitespace_ends] = data[last_char_offsets] != ord(" ")
        while (is_continuation := data[last_char_offsets] & 0xC0 == 0x80).any():
            last_char_offsets -= is_continuation
        is_start[last_char_offsets] = True

        _mark_contractions(data, is_start, hard_boundaries)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return texts.cut(is_start[:-1])

    def _find_specials(self, texts: RaggedArray) -> list[tuple[int, int]]:
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        if not (self._special and self._special.search(data)):
            return []
        return [
            match.span()
            for text_span in zip(offsets, offsets[1:])
            for match in self._special.finditer(data, *text_span)
        ]

    def _classify(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each UTF-8 byte belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = np.repeat(
            self._classes[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes


def _mark_contractions(
    data: np.ndarray, is_start: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    """Update ``is_start`` in place to join each apostrophe that starts a pre-token with its contraction suffix."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


class PreTokenMap:
    """Applies a function to the pre-tokens of texts, caching the result for each distinct pre-token.

    Args:
        batch_fn: Maps a batch of pre-tokens to one sequence of numbers per pre-token.
    """

    def __init__(
        self, vocabulary: Vocabulary, batch_fn: Callable[[RaggedArray], RaggedArray]
    ):
        self._splitter = PreTokenizer(vocabulary)
        self._function = batch_fn
        self._forget()

    def _forget(self) -> None:
        self._seen = pa.array([], pa.large_binary())
        self._results = RaggedArray(np.empty(0, np.int32), lengths_to_offsets([]))

    def _places(self, unique_pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's cache index, or -1 on a miss. The hash table is built on the batch, the smaller side."""
        batch_indices = (
            pc.index_in(self._seen, unique_pretokens).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(unique_pretokens), -1, np.int32)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        return cache_indices

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated pre-token results for each text. A null text yields an empty sequence."""
        pretokens, groups = self._splitter.split(RaggedArray.of_texts(texts))
        codes, unique_pretokens = factorize(pretokens.to_binaries())
        if self._seen.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = self._places(unique_pretokens)
        if len(cache_misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[cache_misses] = len(self._seen) + np.arange(len(cache_misses))
            uncached = unique_pretokens.take(cache_misses)
            self._results = RaggedArray.concatenate(
                [self._results, self._function(RaggedArray.of_texts(uncached))]
            )
            self._seen = pa.concat_arrays([self._seen, uncached])
        return self._results.take(cache_indices[codes]).join(groups)
