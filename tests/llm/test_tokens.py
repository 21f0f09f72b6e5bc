"""Tests for token encoding, decoding, counting and storage, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from tokenizers import Tokenizer

from musterbook.llm import bpe, pretokens, queries
from musterbook.llm.addressable_codes import AddressableCodes, AlignedArrayReader, pack
from musterbook.llm.pretokens import PreTokenizer, PreTokenMap
from musterbook.llm.ragged import RaggedArray
from musterbook.llm.token_counts import count_tokens, count_symbols_after_merges
from musterbook.llm.token_store import read_tokens, read_tokens_at, write_tokens
from musterbook.llm.vocabulary import load_vocabulary, read_tokenizer_json
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer_json())
VOCABULARY = load_vocabulary()
ENCODER = PreTokenMap(VOCABULARY, bpe.FragmentEncoder(VOCABULARY))

FRAGMENTS = [
    *"'stdmrevl a0.\n\t",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
    *"é\u00a0\u3000\x85\x1c中😀²\0",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=6,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll\n\n 'd ''s x'",
    "s",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>'s<|endof",
    "text|>",
    "日本語のテキストと中文 😀👍🏽 \u2003x \0",
    "a" * 20_001,
    " " * 5_000 + "x",
    "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=5_000)),
    generate_text(1, 400_000),
    "twice",
    "twice",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def odd_ids() -> list[list[int]]:
    return [reference_token_ids(text) for text in EDGE_CASE_TEXTS]


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_fragment_encoding_matches_reference(texts):
    assert [ids.tolist() for ids in ENCODER(pa.array(texts, pa.string()))] == [
        reference_token_ids(text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("aelnst", min_size=1, max_size=40)
        | st.text("=-.", min_size=1, max_size=70),
        max_size=8,
    )
)
def test_symbol_counts_after_merges_match_reference(pieces):
    counts = count_symbols_after_merges(
        VOCABULARY, RaggedArray.of_texts(pa.array(pieces, pa.string()))
    )
    assert counts.tolist() == [len(reference_token_ids(piece)) for piece in pieces]


def test_pre_tokenization_matches_reference_across_code_points():
    text = "a".join(
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    )
    pieces, _ = PreTokenizer(VOCABULARY).split(RaggedArray.of_texts(pa.array([text])))
    assert pieces.lengths.tolist() == [
        len(piece)
        for piece, _ in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]


def test_fragment_boundaries_align_with_token_boundaries():
    text = "日本語のテキストには空白がないので一つの長い語になります"
    fragments, _ = bpe.FragmentEncoder(VOCABULARY).split(
        RaggedArray.of_texts(pa.array([text]))
    )
    token_boundaries = set(
        accumulate(VOCABULARY.tokens.lengths[reference_token_ids(text)], initial=0)
    )
    assert len(fragments) > 10 and set(fragments.offsets) <= token_boundaries


def test_encoding_is_independent_of_cache_state(monkeypatch):
    monkeypatch.setattr(pretokens, "_MEMORY_BYTES", 2_000)
    encoder = PreTokenMap(VOCABULARY, bpe.FragmentEncoder(VOCABULARY))
    for text in (generate_text(seed, 60) for seed in range(12)):
        assert encoder(pa.array([text])).values.tolist() == reference_token_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_texts_round_trip(spark, odd_ids):
    rows = (
        bpe.decode(bpe.encode(create_corpus(spark, EDGE_CASE_TEXTS)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == odd_ids
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(2)
    id_sequences = [
        [rng.randrange(limit) for _ in range(12)]
        for limit in (256, 50_257, 70_000)
        for _ in range(60)
    ]
    token_ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 64]]],
        "token_ids array<int>",
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert [row.decoded for row in bpe.decode(token_ids_df.coalesce(1)).collect()] == [
        *expected,
        "",
        "a",
    ]


def test_token_counts_match_reference_on_edge_cases(spark, odd_ids):
    expected = [
        (doc_id, len((text or "").encode()), len(odd_ids[doc_id]))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(
        count_tokens(create_corpus(spark, EDGE_CASE_TEXTS)).drop("text"), expected
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The text is deliberately corrupted for the test.
    invalid_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert bpe.round_trip(invalid_df).select("decoded").first()[0] == "a\ufffdb"
    assert count_tokens(invalid_df).select("n_tokens").first()[0] == len(
        reference_token_ids("a\ufffdb")
    )


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [(None, "two words")]),
        "N_TOKENS",
        "token_ids",
        "decoded",
    )
    result_df = bpe.round_trip(count_tokens(docs_df))
    assert_conflicting_columns_preserved(result_df)
    assert result_df.select("n_tokens", "token_ids", "decoded").first() == (
        2,
        reference_token_ids("two words"),
        "two words",
    )
    assert bpe.round_trip(count_tokens(create_corpus(spark, []))).collect() == []


@pytest.mark.parametrize(
    "widths", [(8, 4, 4, 8, 8), (8, 8, 8, 8), (1, 2, 4, 1, 8, 8, 8)]
)
@pytest.mark.parametrize("size", [0, 1, 63, 256, 257, 5_000])
def test_addressable_codes_support_random_access_and_range_reads(widths, size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 2**32, size) >> rng.integers(0, 33, size)
    codes = AddressableCodes(AlignedArrayReader(pack(values, widths)))
    indices = rng.permutation(size)
    assert len(codes) == size and codes.at(indices).tolist() == values[indices].tolist()
    for start, stop in [(0, size), *np.sort(rng.integers(0, size + 1, (30, 2)))]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()
    with pytest.raises(IndexError):
        codes.at([size])


def test_packed_prose_uses_under_two_bytes_per_token():
    ids = np.array(reference_token_ids(generate_text(3, 20_000)))
    assert len(pack(ids)) < 2 * len(ids)


def test_token_store_round_trips_in_doc_id_order(
    spark, tmp_path, many_partitions, odd_ids
):
    store_path = f"file:{tmp_path}/token files"
    write_tokens(
        add_conflicting_columns(
            create_corpus(spark, EDGE_CASE_TEXTS), "tie"
        ).repartition(3),
        store_path,
        segment_tokens=1_000,
    )
    expected = [[*ids, 0] for ids in odd_ids]
    rows = read_tokens(spark, store_path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == list(range(len(EDGE_CASE_TEXTS)))
    assert [np.frombuffer(row.tokens, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    stream = [token for ids in expected for token in ids]
    valid_positions = [
        0,
        len(stream) - 1,
        *random.Random(4).sample(range(1, len(stream) - 1), 300),
    ]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*valid_positions, 0, -1, len(stream), None]], "position bigint"
    )
    assert_rows_equal(
        read_tokens_at(positions_df, store_path),
        [(position, stream[position]) for position in valid_positions],
    )


def test_stores_documents_with_null_and_duplicate_ids(spark, tmp_path):
    write_tokens(
        create_documents_df(spark, [(5, "a"), (None, "b"), (5, "a"), (-3, None)]),
        str(tmp_path),
        end_id=2**32 - 1,
    )
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "codes" / "0000000-unfinished.dac").write_bytes(b"TOKDAC01")
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [tuple(row)[:3] for row in rows] == [
        (None, 0, 2),
        (-3, 2, 1),
        (5, 3, 2),
        (5, 5, 2),
    ]
    assert rows[1].tokens == b"\xff" * 4


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    write_tokens(create_corpus(spark, []), str(tmp_path))
    with pytest.raises(FileExistsError, match="exists"):
        write_tokens(create_corpus(spark, ["a"]), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_token_queries_match_reference_on_sample_data(spark, sample_source):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = dict(
        sorted(
            queries.read_table(spark, sample_source, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    tokens_by_doc = {
        doc_id: reference_token_ids(text) for doc_id, text in texts.items()
    }
    start_offsets = dict(
        zip(
            tokens_by_doc,
            accumulate((len(ids) + 1 for ids in tokens_by_doc.values()), initial=0),
        )
    )
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 512)
        for doc_id, ids in tokens_by_doc.items()
    ]
    expected_digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in tokens_by_doc.items()
    ]
    expected_store_rows = [
        (
            doc_id,
            start_offsets[doc_id],
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4")),
        )
        for doc_id, ids in tokens_by_doc.items()
    ]
    assert_rows_equal(queries.token_counts(spark, sample_source), expected_counts)
    assert_rows_equal(queries.bpe_round_trip(spark, sample_source), expected_digests)
    assert_rows_equal(
        queries.addressable_token_files(spark, sample_source), expected_store_rows
    )
