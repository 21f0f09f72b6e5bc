"""Per-document word, symbol, line and repetition statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from musterbook.llm.frames import derive, text_column
from musterbook.llm.ragged import RaggedArray, factorize, lengths_to_offsets
from musterbook.llm.words import WHITE_SPACE, byte_membership_mask, split_words

SYMBOLS = b"#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def add_text_statistics(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """Add exact statistics for each full text, replacing columns of the same name. All are 0 for a null text.

    - ``n_words``: words, delimited by ASCII whitespace.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``.
    - ``n_lines``: lines containing at least one word.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    return derive(
        documents,
        [text_column(text)],
        ", ".join(f"{name} bigint" for name in STATISTICS),
        _compute_statistics,
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    text_bytes = RaggedArray.of_texts(texts)
    words, distinct_words = split_words(text_bytes, WHITE_SPACE)
    word_lengths = pc.utf8_length(distinct_words.view(pa.large_string())).to_numpy()
    return [
        words.lengths,
        np.diff(lengths_to_offsets(word_lengths[words.values])[words.offsets]),
        text_bytes.count(byte_membership_mask(text_bytes.values, SYMBOLS)),
        *_count_lines(text_bytes),
        words.count(_repeated_trigram_mask(words, len(distinct_words))),
    ]


def _count_lines(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.to_binaries(), b"\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    text_ids = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_ids, _ = factorize(lines.filter(has_word))
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        np.unique(text_ids << 32 | line_ids) >> 32, minlength=len(texts)
    )


def _repeated_trigram_mask(words: RaggedArray, vocab_size: int) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text.

    Trigrams are factorized in two steps to avoid key collisions: by text and leading bigram, then by third word.
    """
    text_ids = words.owners
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_keys = (
        text_ids[starts] * vocab_size + words.values[starts]
    ) * vocab_size + words.values[starts + 1]
    bigram_ids, _ = factorize(bigram_keys)
    is_repeated = np.bincount(bigram_ids)[bigram_ids] > 1
    starts = starts[is_repeated]
    trigram_ids, _ = factorize(
        bigram_ids[is_repeated] * vocab_size + words.values[starts + 2]
    )
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(text_ids), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask
