"""Detect benchmark contamination in documents using word n-gram matching."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from musterbook.llm.frames import derive, filter_with_evaluator, text_column
from musterbook.llm.joins import enrich_from_lookup
from musterbook.llm.ragged import RaggedArray, bounded_slices, factorize, concat_ranges
from musterbook.llm.words import NOT_ALPHANUMERIC, lower_ascii, split_words
from musterbook.llm.wu_manber import WuManber
from musterbook.operators.shaping import union_all
from musterbook.sources.scratch import materialize

_MATCH_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 2**22,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to every document.

    Text is split into words on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Each n-gram
    of ``window`` words in a benchmark item is a search pattern; a shorter item forms a single pattern. ``hit_words``
    lists the zero-based positions of words covered by any match, and ``item_ids`` lists the distinct IDs of the
    matched items as sorted strings.

    Null and empty texts have no words and never match, in either input. Items with a null ID contribute to
    ``hit_words`` but not ``item_ids``, and rows that share an ID count as one item. Each document row, including
    duplicates, is searched independently and in full. Input columns are preserved unless they share a name with an
    output column, in which case they are overwritten.

    Args:
        shard_bytes: Approximate bytes of benchmark text per set of search tables, which every task holds in memory.
            If the benchmark fits in one shard, the documents are scanned once without a shuffle. A larger benchmark
            requires one pass per shard.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark.select(
        text_column(item_id).alias("item_id"), text_column(item_text).alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(octet_length("text") + zeroifnull(octet_length("item_id")) + 1)
        ).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // shard_bytes)

    def search_shard(df: DataFrame, shard_id: int) -> DataFrame:
        shard_df = items_df.dropna(subset="text").filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        )
        return derive(
            df,
            [text_column(text)],
            _MATCH_SCHEMA,
            _BenchmarkMatcher(shard_df.toArrow(), window),
        )

    result_df = search_shard(documents, 0)
    if num_shards > 1:
        result_df = _merge_hits(
            result_df,
            (search_shard(documents, shard_id) for shard_id in range(1, num_shards)),
            text,
        )
    return result_df.withColumns(
        {"item_ids": sort_array("item_ids"), "contaminated": size("hit_words") > 0}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", **options
) -> DataFrame:
    """Return the documents not flagged by ``find_contamination``, with all their columns unchanged."""
    evaluator = partial(find_contamination, benchmark=benchmark, text=text, **options)
    return filter_with_evaluator(documents, [text], evaluator, ~col("contaminated"))


def _merge_hits(
    base_df: DataFrame, shard_results: Iterable[DataFrame], text: str
) -> DataFrame:
    """Merge hits from the remaining shards into ``base_df``.

    Each shard materializes only its hits, keyed by the digest of the document text.
    """
    digest = sha2(text_column(text), 256)
    array_cols = ("hit_words", "item_ids")
    hit_dfs = (
        df.filter(size("hit_words") > 0).select(digest.alias("digest"), *array_cols)
        for df in shard_results
    )
    materialized_df = union_all(materialize(df.distinct()) for df in hit_dfs)
    lookup_df = materialized_df.groupBy("digest").agg(
        *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
    )

    def merge_arrays(name: str) -> Column:
        return sort_array(array_union(name, coalesce(f"more_{name}", array())))

    carry_cols = {name: col(name) for name in array_cols}
    return enrich_from_lookup(
        base_df,
        lookup_df,
        {"digest": digest},
        {name: merge_arrays(name) for name in array_cols},
        carry=carry_cols,
    )


class _BenchmarkMatcher:
    """Match texts against benchmark items using Wu-Manber search.

    Builds one search table per pattern length so that a short item does not reduce the shift distance for all patterns.
    """

    def __init__(self, items: pa.Table, window: int):
        words, self._vocabulary = _words(items["text"].combine_chunks())
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()

        self._tables: list[tuple[WuManber, RaggedArray]] = []
        pattern_lengths = np.minimum(words.lengths, window)
        for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
            item_indices = np.flatnonzero(pattern_lengths == length)
            ngram_counts = words.lengths[item_indices] - length + 1
            ngrams = sliding_window_view(words.values.astype(np.int32), length)[
                concat_ranges(words.offsets[item_indices], ngram_counts)
            ]
            pattern_ids, unique_ngrams = factorize(
                pa.array(ngrams.view(f"S{4 * length}").ravel(), pa.binary(4 * length))
            )
            patterns = np.empty((len(unique_ngrams), length), np.int32)
            patterns[pattern_ids] = ngrams
            ngram_items = np.repeat(item_codes[item_indices], ngram_counts)
            items_by_pattern = _distinct_values_per_group(
                pattern_ids[ngram_items >= 0],
                ngram_items[ngram_items >= 0],
                len(patterns),
            )
            self._tables.append((WuManber(patterns), items_by_pattern))

    def __call__(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        words, batch_vocabulary = _words(texts)
        token_id_map = (
            pc.index_in(batch_vocabulary, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        token_ids = token_id_map[words.values]
        is_hit = np.zeros(len(token_ids), bool)
        items_by_doc = _distinct_values_per_group(
            token_ids[:0], token_ids[:0], len(texts)
        )
        for table, items_by_pattern in self._tables:
            starts, pattern_ids = table.find(token_ids)
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            within_doc = starts + table.length <= words.offsets[doc_indices + 1]
            for offset in range(table.length):
                is_hit[starts[within_doc] + offset] = True
            patterns_by_doc = _distinct_values_per_group(
                doc_indices[within_doc], pattern_ids[within_doc], len(texts)
            )
            doc_indices = patterns_by_doc.owners
            # A pattern can occur in many items, so collect them in chunks to limit memory use.
            for chunk in bounded_slices(
                items_by_pattern.lengths[patterns_by_doc.values], 2**20
            ):
                chunk_items = items_by_pattern.take(patterns_by_doc.values[chunk])
                merged_doc_indices = np.append(
                    items_by_doc.owners,
                    np.repeat(doc_indices[chunk], chunk_items.lengths),
                )
                items_by_doc = _distinct_values_per_group(
                    merged_doc_indices,
                    np.append(items_by_doc.values, chunk_items.values),
                    len(texts),
                )

        hit_positions = np.flatnonzero(is_hit)
        doc_indices = np.searchsorted(words.offsets, hit_positions, "right") - 1
        hit_words = RaggedArray.of_owners(
            hit_positions - words.offsets[doc_indices], doc_indices, len(texts)
        )
        item_ids = pa.LargeListArray.from_arrays(
            items_by_doc.offsets, self._item_ids.take(items_by_doc.values)
        )
        return [words.lengths, hit_words.to_lists(), item_ids]


def _words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    return split_words(lower_ascii(RaggedArray.of_texts(texts)), NOT_ALPHANUMERIC)


def _distinct_values_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> RaggedArray:
    """Return the distinct values in each of ``num_groups`` groups."""
    packed_pairs = np.unique(group_ids.astype(np.int64) << 32 | values)
    return RaggedArray.of_owners(
        packed_pairs.astype(np.int32), packed_pairs >> 32, num_groups
    )
