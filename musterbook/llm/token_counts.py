"""Token counting with vectorized BPE merges, applied in rank order to whole batches of pre-tokens."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from musterbook.llm.frames import derive, text_column
from musterbook.llm.pretokens import PreTokenMap
from musterbook.llm.ragged import RaggedArray, lengths_to_offsets
from musterbook.llm.vocabulary import NO_MERGE, Vocabulary, load_vocabulary


def count_tokens(
    documents: DataFrame, tokenizer_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``: the UTF-8 size and byte-level BPE token count of each full text.

    No special tokens are added; one that appears in the text counts as a single token. Null and empty texts count
    as 0, and invalid UTF-8 is treated as U+FFFD. Rows are counted independently, including duplicates, without a
    shuffle. Existing columns with the output names are replaced; all others pass through.

    Args:
        tokenizer_path: path to a ``tokenizers`` JSON file; see ``vocabulary.read_tokenizer_json`` for the default.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    count_per_pretoken = PreTokenMap(
        vocabulary, partial(_count_pretoken_tokens, vocabulary)
    )

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        counts = count_per_pretoken(texts)
        return pc.binary_length(texts).fill_null(0), np.diff(
            lengths_to_offsets(counts.values)[counts.offsets]
        )

    return derive(
        documents,
        [make_valid_utf8(text_column(text))],
        "n_bytes bigint, n_tokens bigint",
        count_batch,
    )


def _count_pretoken_tokens(vocabulary: Vocabulary, pieces: RaggedArray) -> RaggedArray:
    is_special = pc.is_in(
        pieces.to_binaries(), pa.array(vocabulary.specials, pa.large_binary())
    )
    counts = np.where(is_special, 1, count_symbols_after_merges(vocabulary, pieces))
    return RaggedArray(counts.astype(np.int32), np.arange(len(pieces) + 1))


def count_symbols_after_merges(
    vocabulary: Vocabulary, pieces: RaggedArray
) -> np.ndarray:
    """Count the symbols left in each non-empty byte sequence after all BPE merges are applied.

    Each iteration merges all occurrences of the lowest-ranked pair in each sequence. Ranks are recomputed only for
    pairs adjacent to a merge, and finished sequences are dropped from the working arrays. The number of iterations
    is bounded by the number of distinct merges in the longest sequence.
    """
    counts = np.zeros(len(pieces), np.int64)
    active = np.arange(len(pieces))
    lengths = pieces.lengths
    symbols = vocabulary.byte_ids[pieces.values]
    # Rank of the pair starting at each symbol. No pair starts at the last symbol of a sequence.
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(active):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        can_merge = min_ranks != NO_MERGE
        counts[active[~can_merge]] = lengths[~can_merge]

        keep_mask = np.repeat(can_merge, lengths)
        pair_starts = _drop_overlapping_positions(
            np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
        )
        symbols[pair_starts] = vocabulary.merged_ids[ranks[pair_starts]]
        ranks[pair_starts] = -1
        keep_mask[pair_starts + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        active = active[can_merge]
        lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[can_merge]

        merged_idx = np.flatnonzero(ranks < 0)
        stale_idx = np.concatenate([merged_idx - 1, merged_idx])
        ranks[stale_idx] = vocabulary.ranks(
            symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
        )
    return counts


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third, etc. of each run of consecutive positions, so merges in e.g. ``aaaa`` do not overlap."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]
