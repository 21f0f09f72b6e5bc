"""Tests for each stage of the corpus pipeline. The card number is synthetic."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from musterbook.llm import bpe
from musterbook.llm.pretokens import PreTokenMap
from musterbook.llm.vocabulary import load_vocabulary
from musterbook.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CARD_NUMBER = "4111111111111111"


@pytest.fixture
def source(spark, tmp_path) -> str:
    create_df(
        spark, [(1, generate_text(999, 30))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, source):
    texts = {n: generate_text(n, 150 + 5 * n) for n in range(50)}
    texts |= {50: None, 51: "", 52: generate_text(52, 200).replace(" ", "### ")}
    texts |= {
        53: texts[3],
        54: texts[4] + " and more",
        55: f"{generate_text(55, 200)} {generate_text(999, 12)}",
    }
    texts |= {
        56: f"{generate_text(56, 200)} {CARD_NUMBER}",
        None: generate_text(57, 200),
    }
    rows = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in [*texts.items(), (5, texts[5])]
    ]
    rows.append((58, generate_text(58, 100_000), None, None, None))
    docs_df = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "kept",
        "n_words",
        "contaminated",
        "pseudonyms",
        "token_ids",
    )
    long_doc_df = docs_df.filter("doc_id = 58")

    doc_ids = {row[0] for row in rows}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, source))
        assert result_df.dtypes == docs_df.dtypes
        output_ids = {row.doc_id for row in result_df.select("doc_id").collect()}
        dropped_by_stage.append(doc_ids - output_ids)
        docs_df, doc_ids = result_df, output_ids
        if stage is corpus_pipeline.quality_rules:
            # The long document is dropped as an outlier. Add it back, since later stages must handle it too.
            docs_df, doc_ids = docs_df.union(long_doc_df), doc_ids | {58}
    assert dropped_by_stage == [{50, 51, 52, 58}, {53, 54}, {55}, set()]
    assert_conflicting_columns_preserved(docs_df)
    changed_texts = {
        row.doc_id: row.text
        for row in docs_df.collect()
        if row.text != texts.get(row.doc_id, row.text)
    }
    assert (
        list(changed_texts) == [56]
        and CARD_NUMBER not in changed_texts[56]
        and len(changed_texts[56]) == len(texts[56])
    )

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, source).collect()
    assert len(encoded_rows) == len(doc_ids) and all(
        row.decodes_to_text and row.token_ids for row in encoded_rows
    )


def test_later_stages_keep_null_and_empty_texts(spark, source):
    docs_df = create_df(
        spark,
        [(1, None, None, None, None), (2, "", None, None, None), (None,) * 5],
        DOCUMENTS_SCHEMA,
    )
    assert [
        len(stage(spark, docs_df, source).collect())
        for _, stage in corpus_pipeline.STAGES[1:]
    ] == [3] * 4


def test_empty_corpus_returns_no_rows(spark, source):
    assert corpus_pipeline.run(spark, source).collect() == []


def test_task_code_unpickles_without_musterbook_installed():
    vocabulary = load_vocabulary()
    pickled_task = cloudpickle.dumps(
        PreTokenMap(vocabulary, bpe.FragmentEncoder(vocabulary))
    )
    script = "import pickle, sys; sys.modules['musterbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, check=True, timeout=120
    )
