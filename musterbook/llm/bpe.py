"""Byte-level BPE encoding with forced-boundary splitting, and the corresponding decoding.

A merge across two adjacent bytes produces a token containing both. If no vocabulary token contains that byte pair,
no merge can cross it, regardless of context. Pre-tokens are split at all such boundaries, and the fragments are
encoded independently and concatenated. Fragments are shorter and repeat more often than pre-tokens, especially in
scripts written without spaces.
"""

from __future__ import annotations

import heapq
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from musterbook.llm.frames import column, derive, text_column
from musterbook.llm.pretokens import PreTokenMap
from musterbook.llm.ragged import RaggedArray, factorize, lengths_to_offsets
from musterbook.llm.vocabulary import Vocabulary, load_vocabulary


def encode(
    df: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, matching the ``tokenizers`` library's output with ``add_special_tokens=False``.

    Special tokens in the text map to their ids. Null and empty texts produce an empty array, and invalid UTF-8 is
    read as U+FFFD. Texts are not truncated. Each row is encoded independently, including duplicates, without a
    shuffle. An existing ``token_ids`` column is replaced; all other columns pass through.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file; see ``vocabulary.read_tokenizer_json`` for the default.
    """
    encoder = _build_text_encoder(load_vocabulary(tokenizer_path))
    text_col = make_valid_utf8(text_column(text))
    return derive(
        df,
        [text_col],
        "token_ids array<int>",
        lambda batch: [encoder(batch).to_lists()],
    )


def decode(
    df: DataFrame, tokenizer_path: str | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, replacing any existing column of that name.

    Special tokens are included in the output. Null and unknown ids are skipped, a null array produces an empty
    string, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        input_ids = RaggedArray(
            flat_ids,
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        )
        is_valid = (flat_ids >= 0) & (flat_ids < len(vocabulary.tokens))
        return [
            _decode_token_ids(
                vocabulary,
                RaggedArray(
                    flat_ids[is_valid], lengths_to_offsets(input_ids.count(is_valid))
                ),
            )
        ]

    return derive(
        df, [column(ids).cast("array<bigint>")], "decoded string", decode_batch
    )


def round_trip(
    df: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(df))`` in a single pass through the Python worker."""
    vocabulary = load_vocabulary(tokenizer_path)
    encoder = _build_text_encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids.to_lists(), _decode_token_ids(vocabulary, ids)]

    return derive(
        df,
        [make_valid_utf8(text_column(text))],
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )


def _build_text_encoder(vocabulary: Vocabulary) -> PreTokenMap:
    return PreTokenMap(vocabulary, FragmentEncoder(vocabulary))


def _decode_token_ids(vocabulary: Vocabulary, ids: RaggedArray) -> pa.Array:
    text_bytes = RaggedArray.of_texts(
        vocabulary.tokens.to_binaries().take(ids.values)
    ).join(ids.offsets)
    return pa.array(
        [row.tobytes().decode(errors="replace") for row in text_bytes], pa.string()
    )


class FragmentEncoder:
    """Encodes batches of pre-tokens by splitting them into independently encoded fragments."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._byte_ids = vocabulary.byte_ids.tolist()
        self._merged_ids = vocabulary.merged_ids.tolist()
        # Include byte pairs from special tokens so that those tokens are never split.
        token_bytes = vocabulary.tokens.values
        token_ids = vocabulary.tokens.owners
        pair_starts = np.flatnonzero(token_ids[1:] == token_ids[:-1])
        self._occurs_in_token = np.zeros((256, 256), bool)
        self._occurs_in_token[
            token_bytes[pair_starts], token_bytes[pair_starts + 1]
        ] = True

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return dict(
            zip(self._vocabulary.pairs.tolist(), self._vocabulary.pair_ranks.tolist())
        )

    def split(self, pretokens: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split pre-tokens at forced boundaries. Return the fragments and the offsets that group them by pre-token."""
        return pretokens.cut(
            ~self._occurs_in_token[np.roll(pretokens.values, 1), pretokens.values]
        )

    def __call__(self, pretokens: RaggedArray) -> RaggedArray:
        fragments, group_offsets = self.split(pretokens)
        inverse_indices, unique_fragments = factorize(fragments.to_binaries())
        encoded = [self._merge(fragment) for fragment in unique_fragments.to_pylist()]
        ids = RaggedArray(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))),
        )
        return ids.take(inverse_indices).join(group_offsets)

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply BPE merges in rank order, leftmost first. A heap over a linked list of symbols keeps it O(n log n)."""
        if fragment in self._vocabulary.specials:
            return [self._vocabulary.specials[fragment]]
        get_rank = self._ranks.get
        vocab_size = len(self._vocabulary.tokens)
        length = len(fragment)
        symbols: list[int | None] = [self._byte_ids[byte] for byte in fragment]
        ranks = [
            get_rank(left * vocab_size + right)
            for left, right in zip(symbols, symbols[1:])
        ] + [None]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self._merged_ids[rank], None
            ranks[pos] = ranks[right_pos] = None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < length:
                    ranks[left] = get_rank(
                        symbols[left] * vocab_size + symbols[next_pos[left]]
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol is not None]
