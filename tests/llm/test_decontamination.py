"""Tests for benchmark contamination detection, checked against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from musterbook.llm import queries
from musterbook.llm.decontamination import drop_contaminated, find_contamination
from musterbook.llm.wu_manber import WuManber
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus,
    create_documents_df,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_matches(
    texts, items, window=10
) -> list[tuple[int, list[int], list[str]]]:
    patterns: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            patterns.setdefault(words[start : start + window], set()).add(item_id)
    lengths, results = set(map(len, patterns)), []
    for words in map(split_words, texts):
        matches = [
            (s, n)
            for n in lengths
            for s in range(len(words) - n + 1)
            if words[s : s + n] in patterns
        ]
        item_ids = {
            str(item)
            for s, n in matches
            for item in patterns[words[s : s + n]]
            if item is not None
        }
        results.append(
            (
                len(words),
                sorted({s + offset for s, n in matches for offset in range(n)}),
                sorted(item_ids),
            )
        )
    return results


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def search(spark, texts, items, **options):
    result_df = find_contamination(
        create_corpus(spark, texts), create_benchmark_df(spark, items), **options
    )
    rows = sorted(result_df.drop("text").collect())
    assert all(row.contaminated == bool(row.hit_words) for row in rows)
    return [(row.n_words, row.hit_words, row.item_ids) for row in rows]


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 3_000)
    patterns = np.unique(
        [text[start : start + length] for start in rng.integers(0, 2_900, 40)], axis=0
    )
    pattern_indices = {tuple(pattern): index for index, pattern in enumerate(patterns)}
    expected = [
        (s, pattern_indices[ngram])
        for s in range(len(text))
        if (ngram := tuple(text[s : s + length])) in pattern_indices
    ]
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


def test_shift_table_prunes_most_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(0, 500, (1_000, 10))).candidates(
                rng.integers(0, 500, 100_000)
            )
        )
        < 500
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "One two three four five six seven eight nine ten eleven ÉLAN"
    items = [
        (10, item),
        (9, item),
        (9, item),
        (2, "short item"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
        (2, "zebra"),
    ]
    texts = [
        None,
        "",
        "ONE, two; three-four five_six seven\neight nine TEN!",
        "three four five six seven eight nine ten eleven élan",
        "ends with short",
        "item starts it, no id, zebra",
        generate_text(1, 400_000) + " " + item,
    ]
    actual = search(spark, texts, items)
    assert actual == brute_force_matches(texts, items)
    assert actual[2:6] == [
        (10, list(range(10)), ["10", "9"]),
        (10, [], []),
        (3, [], []),
        (6, [3, 4, 5], ["2"]),
    ]


@pytest.mark.parametrize("shard_bytes", [2**22, 200])
def test_finds_dense_overlapping_matches_at_any_shard_size(spark, shard_bytes):
    rng = random.Random(5)
    texts = [
        None,
        *(" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)),
    ] * 2
    items = [
        (n % 25, " ".join(rng.choices("abc", k=rng.randrange(3, 12))))
        for n in range(30)
    ]
    assert search(
        spark, texts, items, window=6, shard_bytes=shard_bytes
    ) == brute_force_matches(texts, items, 6)


def test_handles_empty_tables(spark):
    assert search(spark, ["some words"], []) == [(2, [], [])]
    assert search(spark, [], [(1, "some words")]) == []


def test_evaluates_rows_independently_and_preserves_columns(spark):
    documents_df = create_documents_df(
        spark,
        [(1, "a leak"), (1, "clean"), (None, "clean"), (None, "clean"), (2, None)],
    )
    documents_df, benchmark_df = add_conflicting_columns(
        documents_df, "contaminated", "n_words"
    ), create_benchmark_df(spark, [(1, "leak")])
    assert_conflicting_columns_preserved(find_contamination(documents_df, benchmark_df))
    assert_rows_equal(
        drop_contaminated(documents_df, benchmark_df),
        [row for row in documents_df.collect() if row.text != "a leak"],
    )


def test_contamination_report_matches_brute_force_on_sample_data(spark, sample_source):
    texts = dict(
        queries.read_table(spark, sample_source, "documents")
        .select("doc_id", "text")
        .collect()
    )
    matches = brute_force_matches(
        texts.values(), queries.read_table(spark, sample_source, "benchmark").collect()
    )
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, (num_words, hits, item_ids) in zip(texts, matches)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_source), expected)
