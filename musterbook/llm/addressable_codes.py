"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into as few chunks as needed, least significant bits first. Level ``k`` stores the ``k``-th
chunk of every value that has one, plus a continuation bitmap marking the values with more chunks. A value's index
on the next level is the number of set bits before its own, which a rank directory provides in constant time. Random
access therefore takes a few lookups per level and does not decode neighbouring values.

Binary layout (little-endian, each section padded to a multiple of 8 bytes):

    header: int64 number of levels, then an int64 width and int64 count per level
    for each level: its chunks, packed starting at the low bits of each byte
        and, except on the last level: the bitmap as uint64 words; a uint32 count of set bits before every 256th bit
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from musterbook.llm.ragged import lengths_to_offsets

# Chunk width in bits for each level. Frequent tokens have small ids, so they need few chunks.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_WORDS_PER_RANK_BLOCK = 4
_BITS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK


def validate_chunk_widths(widths: Sequence[int]) -> None:
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            "chunks must be 1, 2, 4 or 8 bits wide and add up to at least 32"
        )


def serialize_aligned(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize the arrays, padding each to a multiple of 8 bytes."""
    return b"".join(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)


class AlignedArrayReader:
    """Reads arrays written by ``serialize_aligned`` as zero-copy views."""

    def __init__(self, buffer: bytes | memoryview):
        self._buffer = buffer
        self._position = 0

    def array(self, dtype: str, count: int) -> np.ndarray:
        values = np.frombuffer(self._buffer, dtype, count, self._position)
        self._position += values.nbytes + -values.nbytes % 8
        return values


def pack(values: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode a sequence of values as directly addressable codes."""
    validate_chunk_widths(widths)
    remaining = values.astype(np.uint32)
    level_specs = []
    sections = []
    for width in widths:
        level_specs += [width, len(remaining)]
        chunks = np.pad(
            remaining.astype(np.uint8) & (2**width - 1),
            (0, -len(remaining) % (8 // width)),
        )
        sections.append(
            sum(
                chunks[slot :: 8 // width] << (slot * width)
                for slot in range(8 // width)
            )
        )
        has_next_chunk = remaining >= 2**width
        if not has_next_chunk.any():
            break
        padded = np.pad(
            has_next_chunk,
            (0, _BITS_PER_RANK_BLOCK - len(remaining) % _BITS_PER_RANK_BLOCK),
        )
        bitmap = np.packbits(padded, bitorder="little").view("<u8")
        sections += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap))[
                :-1:_WORDS_PER_RANK_BLOCK
            ].astype("<u4"),
        ]
        remaining = remaining.compress(has_next_chunk) >> width
    return serialize_aligned(
        [np.array([len(level_specs) // 2, *level_specs], "<i8"), *sections]
    )


@dataclass
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray | None = None
    directory: np.ndarray | None = None

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            (self.chunks[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**self.width - 1)
        ).astype(np.uint32)

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        chunks_per_byte = 8 // self.width
        packed = self.chunks[start // chunks_per_byte : -(-stop // chunks_per_byte)]
        slots = [
            (packed >> (slot * self.width)) & (2**self.width - 1)
            for slot in range(chunks_per_byte)
        ]
        return (
            np.stack(slots, axis=1)
            .ravel()[start % chunks_per_byte :][: stop - start]
            .astype(np.uint32)
        )

    def goes_on_at(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap.view(np.uint8)[indices >> 3] >> (indices & 7)) & 1 == 1

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : -(-stop // 8)], bitorder="little"
        )
        return bits[start % 8 :][: stop - start].view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index."""
        block_indices, bit_offsets = np.divmod(indices, _BITS_PER_RANK_BLOCK)
        ranks = self.directory[block_indices].astype(np.int64)
        for word in range(_WORDS_PER_RANK_BLOCK):
            partial_mask = (
                np.uint64(1)
                << np.clip(bit_offsets - 64 * word, 0, 63).astype(np.uint64)
            ) - np.uint64(1)
            mask = np.where(bit_offsets >= 64 * (word + 1), ~np.uint64(0), partial_mask)
            ranks += np.bitwise_count(
                self.bitmap[block_indices * _WORDS_PER_RANK_BLOCK + word] & mask
            )
        return ranks


class AddressableCodes:
    """Provides random access to a packed sequence without copying its buffer."""

    def __init__(self, reader: AlignedArrayReader):
        level_specs = (
            reader.array("<i8", 2 * int(reader.array("<i8", 1)[0]))
            .reshape(-1, 2)
            .tolist()
        )
        self._size = level_specs[0][1]
        self._levels: list[_Level] = []
        for width, count in level_specs:
            level = _Level(width, reader.array("u1", -(-count * width // 8)))
            self._levels.append(level)
            if len(self._levels) < len(level_specs):
                num_blocks = count // _BITS_PER_RANK_BLOCK + 1
                level.bitmap = reader.array("<u8", num_blocks * _WORDS_PER_RANK_BLOCK)
                level.directory = reader.array("<u4", num_blocks)

    def __len__(self) -> int:
        return self._size

    def at(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the values at the given indices, in constant time per value."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= len(self))):
            raise IndexError("place outside the sequence")
        return self._at(0, indices)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``. Their chunks are contiguous, so each level needs two rank queries."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("range outside the sequence")
        return self._between(0, int(start), int(stop))

    def _at(self, depth: int, indices: np.ndarray) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if level.bitmap is not None:
            continued = np.flatnonzero(level.goes_on_at(indices))
            values[continued] |= (
                self._at(depth + 1, level.rank(indices[continued])) << level.width
            )
        return values

    def _between(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_between(start, stop)
        if level.bitmap is not None:
            continued = np.flatnonzero(level.goes_on_between(start, stop))
            values[continued] |= (
                self._between(depth + 1, *level.rank(np.array([start, stop])).tolist())
                << level.width
            )
        return values
