"""Word shingling, circulant MinHash signatures and LSH banding."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from musterbook.llm.ragged import (
    RaggedArray,
    factorize,
    lengths_to_offsets,
    concat_ranges,
)
from musterbook.llm.words import WHITE_SPACE, lower_ascii, split_words

# Shingles are hashed into this many buckets, which form the domain of the two permutations.
HASH_UNIVERSE_SIZE = 2**20
PARITY_WORDS = 32


def bands_needed(similarity: float, rows: int, false_negative_rate: float) -> int:
    """Return the minimum number of LSH bands that meets ``false_negative_rate`` at this Jaccard similarity."""
    collision_prob = similarity**rows
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


class Shingles:
    """Shingles of ``size`` words for a block of texts. A text with fewer words, but at least one, is one shingle."""

    def __init__(self, texts: pa.Array, size: int):
        self._words, self._vocabulary = split_words(
            lower_ascii(RaggedArray.of_texts(texts)), WHITE_SPACE
        )
        self._size = size
        self._counts = np.maximum(
            self._words.lengths - size + 1, self._words.lengths > 0
        )

    def hashed_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes that are stable across blocks."""
        tokens = [*self._vocabulary.to_pylist(), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
        hashes = np.zeros(self._counts.sum(), np.uint64)
        for word_ids in self._columns():
            hashes = _splitmix64_finalize(hashes + word_hashes[word_ids])
        return self._sets(hashes)

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's shingle set as sorted, collision-free ids that are comparable only within this block."""
        shingle_ids = np.zeros(self._counts.sum(), np.int64)
        for word_ids in self._columns():
            shingle_ids, _ = factorize(shingle_ids << 32 | word_ids)
        return self._sets(shingle_ids)

    def _sets(self, shingles: np.ndarray) -> list[np.ndarray]:
        return [
            _sorted_unique(values)
            for values in RaggedArray(shingles, lengths_to_offsets(self._counts))
        ]

    def _columns(self) -> Iterator[np.ndarray]:
        """Yield the word ids of all shingles, one position at a time. Short shingles are padded with a reserved id."""
        starts = concat_ranges(self._words.offsets[:-1], self._counts)
        word_counts = np.repeat(self._words.lengths, self._counts)
        for offset in range(self._size):
            word_ids = self._words.values.take(starts + offset, mode="clip")
            yield np.where(offset < word_counts, word_ids, len(self._vocabulary))


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from just two permutations.

    The first permutation randomizes the set's elements. Signature entry ``k`` is the set's minimum under the second
    permutation, circularly shifted by ``k``. An element's values under all shifts are therefore contiguous in memory.
    """

    def __init__(self, bands: int, rows: int, seed: int):
        self.bands = bands
        self.rows = rows
        self._seed = seed

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The two permutations, generated per task with ``RandomState`` because it is stable across NumPy versions."""
        rng = np.random.RandomState(self._seed)
        return rng.permutation(HASH_UNIVERSE_SIZE).astype(np.int32), rng.permutation(
            HASH_UNIVERSE_SIZE
        ).astype(np.int32)

    @cached_property
    def _shifted(self) -> np.ndarray:
        num_hashes = self.bands * self.rows
        permutation = self.permutations[1]
        return sliding_window_view(
            np.concatenate([permutation[-num_hashes:], permutation]), num_hashes
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the set's minimum under each shift from 1 to ``bands * rows``."""
        permuted = self.permutations[0][
            hashes.view(np.int64) & (HASH_UNIVERSE_SIZE - 1)
        ]
        minima = np.full(self.bands * self.rows, HASH_UNIVERSE_SIZE, np.int32)
        for start in range(0, len(permuted), 256):
            np.minimum(
                minima,
                self._shifted[permuted[start : start + 256]].min(axis=0),
                out=minima,
            )
        return minima[::-1]

    def band_keys(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit key per LSH band for each set."""
        signatures = np.array(
            [self.signature(s) for s in hash_sets], np.uint64
        ).reshape(-1, self.bands, self.rows)
        keys = _splitmix64_finalize(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = _splitmix64_finalize(keys + signatures[:, :, row])
        return keys.view(np.int64)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """Return a 2,048-bit parity sketch in which each element flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    counts = np.bincount(
        (hashes >> np.uint64(32)).view(np.int64) % (64 * PARITY_WORDS),
        minlength=64 * PARITY_WORDS,
    )
    return np.packbits(counts.astype(np.uint8) & 1).view("<i8")


def set_digest(hashes: np.ndarray) -> bytes:
    """Return a 128-bit digest for detecting identical sets."""
    return xxhash.xxh3_128_digest(hashes.tobytes())
