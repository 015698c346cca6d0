"""Test PieceTransducer against the SentencePiece library, and test the token length statistics."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from planlabel.llm import queries
from planlabel.llm.pieces import DEFAULT_MODEL, Tokenizer
from planlabel.llm.token_counts import (
    length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from planlabel.llm.transducer import PieceTransducer
from planlabel.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    " " * 50,
    " a  b ",
    "a▁b",
    "\n",
    "\r\n;\r",
    "<s>x</s>",
    "<0x41>",
    "\0",
    "ﬁ①😀",
]


@pytest.fixture(scope="module")
def model_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def transducer(model_file) -> PieceTransducer:
    return PieceTransducer(model_file)


def make_texts_from_pieces(processor, count: int) -> list[str]:
    """Concatenate random vocabulary pieces to catch segmentations that BPE merges would not produce."""
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, processor.vocab_size())
    ]
    return [
        "".join(rng.choices(pieces[: rng.choice([50, 500, None])], k=rng.randint(1, 9)))
        for _ in range(count)
    ]


def assert_matches_reference_tokenizer(processor, transducer, texts: list[str]) -> None:
    encoded = transducer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == processor.encode(texts)
    assert transducer.decode(encoded).to_pylist() == [
        processor.decode(ids) if ids else "" for ids in encoded.to_pylist()
    ]


def test_bpe_encoding_matches_sentencepiece(library, transducer):
    assert_matches_reference_tokenizer(
        library,
        transducer,
        [
            *EDGE_CASE_TEXTS,
            "a" * 999,
            "-" * 333,
            *make_texts_from_pieces(library, 5000),
        ],
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("the ▁\n.é"), min_size=1))
def test_arbitrary_text_encoding_matches_sentencepiece(library, transducer, texts):
    assert_matches_reference_tokenizer(library, transducer, texts)


def test_unigram_encoding_and_whitespace_normalization_match_sentencepiece(
    library, model_file
):
    # Synthetic unigram model: the same vocabulary with random log-probabilities.
    model = ModelProto.FromString(model_file)
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.remove_extra_whitespaces = True
    for piece in model.pieces:
        piece.score = -rng.uniform(3, 12)
    model_bytes = model.SerializeToString()
    unigram = SentencePieceProcessor(model_proto=model_bytes)
    texts = EDGE_CASE_TEXTS + make_texts_from_pieces(library, 500)
    # Ignore token order: permutations of the same pieces have equal cost, up to rounding.
    actual = PieceTransducer(model_bytes).encode(pa.array(texts)).to_pylist()
    assert list(map(sorted, actual)) == list(map(sorted, unigram.encode(texts)))
    assert unigram.decode(actual) == unigram.decode(unigram.encode(texts))


def test_rejects_model_without_byte_fallback(model_file):
    model = ModelProto.FromString(model_file)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="no byte fallback"):
        PieceTransducer(model.SerializeToString())


def test_tokenizer_round_trips_edge_case_rows(session, odd, library):
    tokenizer = Tokenizer(session)
    encoded_df = tokenizer.encode(odd.withColumn("token_ids", F.lit("old")))
    rows = tokenizer.decode(encoded_df.withColumnRenamed("text", "original")).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.text == (row.original or "")
        assert row.token_ids == library.encode(row.text) and row.n_tokens == len(
            row.token_ids
        )
    assert_columns_preserved(rows)
    assert_handles_empty_input(
        lambda docs: tokenizer.decode(tokenizer.encode(docs)),
        encoded_df,
        encoded_df.columns,
    )


def test_decodes_edge_case_token_ids(session):
    token_id_lists = [None, [], [1, 261, 2], [None], [-1, 10**6], [200]]
    encoded_df = create_local_dataframe(
        session, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    assert [
        row.text for row in sorted(Tokenizer(session).decode(encoded_df).collect())
    ] == [*("", "", "t", " ⁇ ", " ⁇  ⁇ ", "�")]


def test_queries_match_sentencepiece(session, sample_dir, library):
    ids_by_doc = {
        doc.doc_id: library.encode(doc.text)
        for doc in queries.read_documents(session, sample_dir).collect()
    }
    rows = queries.sentencepiece_encodings(session, sample_dir).collect()
    assert sorted(rows) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in sorted(ids_by_doc.items())
    ]
    assert_histogram_matches(
        queries.token_length_histogram(session, sample_dir),
        list(map(len, ids_by_doc.values())),
    )


def assert_histogram_matches(histogram, lengths: list[int]) -> None:
    expected = []
    for length, count in sorted(Counter(lengths).items()):
        tail_lengths = [other for other in lengths if other >= length]
        quantile = sum(other <= length for other in lengths) / len(lengths)
        retained_tokens = sum(min(other, length) for other in lengths)
        expected.append(
            (
                length,
                count,
                len(tail_lengths),
                sum(tail_lengths),
                retained_tokens,
                quantile,
                len(lengths),
                sum(lengths),
            )
        )
    assert sorted(histogram.collect()) == expected


def test_computes_truncation_stats_and_quantiles_from_histogram(session):
    lengths = sorted(
        random.Random(2).choices([0, 1, 7, 7, 7, 63, 64, 65, 900, 3 * 10**9], k=100)
    )
    histogram = length_histogram(
        create_local_dataframe(session, zip(lengths), "n_tokens bigint"),
        F.nullif("n_tokens", F.lit(0)),
    )
    assert_histogram_matches(histogram, lengths)
    limits = [0, 1, 6, 7, 8, 64, 4096, 10**10]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(compute_truncation_stats(histogram, limits).collect()) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]
    quantiles = {
        percent / 100: lengths[max(math.ceil(percent) - 1, 0)]
        for percent in (*range(101), 99.5)
    }
    assert (
        dict(compute_length_quantiles(histogram, list(quantiles)).collect())
        == quantiles
    )


def test_histogram_handles_edge_case_rows(session, odd, library):
    length_col = Tokenizer(session).token_count()
    histogram = length_histogram(odd.withColumn("documents", F.lit("old")), length_col)
    assert_histogram_matches(
        histogram, [len(library.encode(row[1] or "")) for row in EDGE_CASE_ROWS]
    )
    assert_handles_empty_input(
        lambda docs: length_histogram(docs, length_col), odd, histogram.columns
    )
