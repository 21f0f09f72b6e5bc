"""Ragged arrays: variable-length sequences stored as flat values and offsets, used to batch texts within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning integer codes and the distinct values they index."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


class RaggedArray:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets run from 0 to ``len(values)``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build byte sequences from an Arrow string or binary array. Nulls become empty sequences."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if len(texts) == 0:
            return cls(np.empty(0, np.uint8), lengths_to_offsets([]))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_owners(
        cls, values: np.ndarray, sequence_ids: np.ndarray, n_sequences: int
    ) -> RaggedArray:
        """Build ``n_sequences`` sequences from values that are already sorted by sequence id."""
        return cls(
            values, lengths_to_offsets(np.bincount(sequence_ids, minlength=n_sequences))
        )

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def join(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate adjacent sequences: result ``i`` combines those in ``group_offsets[i]:group_offsets[i + 1]``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each sequence for which ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def cut(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split the sequences before each value for which ``split_mask`` is true.

        Returns the subsequences, all non-empty, and the group offsets that ``join`` needs to reverse the split.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
