"""Test the corpus pipeline end to end, and its individual stages on edge-case input."""

from collections import Counter

import pytest

import corpus_pipeline
from planlabel.llm.frames import materialize_and_clean_shuffle
from planlabel.llm.pieces import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
    create_documents,
    random_text,
    with_conflicting_columns,
)

RESULT_NAMES = ("kept", "n_words", "n_lines", "size", "position", "taken")


def test_pipeline_removes_only_low_quality_and_duplicate_content(session, tmp_path):
    clean_texts = {
        doc_id: random_text(doc_id, 40) + "\n" + random_text(100 + doc_id, 40)
        for doc_id in range(30)
    }
    rows = [
        (n, text + "\nAll rights reserved" * (n < 20), "en", "ab"[n % 2])
        for n, text in clean_texts.items()
    ]
    rows += [
        (30, "too short", "en", "a"),
        (31, clean_texts[0], "en", "b"),
        (32, clean_texts[1].replace("\n", " ") + " reflowed", "en", "a"),
        (33, random_text(33, 60) + "\n" + random_text(2, 40) + " borrowed", "en", "b"),
    ]
    create_documents(session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected_texts = clean_texts | {33: random_text(33, 60)}

    result = (
        Tokenizer(session)
        .decode(corpus_pipeline.run(session, str(tmp_path)))
        .orderBy("sequence_no")
        .collect()
    )
    assert all(
        row.text == expected_texts[row.doc_id]
        and row.n_chars == len(row.text)
        and row.round_trip
        for row in result
    )
    assert [row.sequence_no for row in result] == list(range(len(result)))
    expected_df = create_documents(
        session, [(n, text, "en", "ab"[n % 2]) for n, text in expected_texts.items()]
    )
    mixed_rows = corpus_pipeline.mix_sources(session, expected_df, "").collect()
    assert [row.doc_id for row in result] == [row.doc_id for row in mixed_rows]
    assert Counter(row.source for row in result) == {"a": 30, "b": 16}


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 5, 5, 2**63 - 1]),
        ("line_dedup", [row[0] for row in EDGE_CASE_ROWS]),
        ("near_dedup", [row[0] for row in set(EDGE_CASE_ROWS)]),
        ("mixing", [None, 5, 5, -(2**63)] * 2 + [2**63 - 1]),
        ("encoding", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows(session, name, ids):
    def run_stage(docs):
        return dict(corpus_pipeline.STAGES)[name](session, docs, "")

    docs = materialize_and_clean_shuffle(
        with_conflicting_columns(
            create_documents(session, EDGE_CASE_ROWS), *RESULT_NAMES
        )
    )
    result_df = materialize_and_clean_shuffle(run_stage(docs))
    assert name == "encoding" or result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert_columns_preserved(rows, *RESULT_NAMES)
    assert_handles_empty_input(run_stage, docs, result_df.columns)
