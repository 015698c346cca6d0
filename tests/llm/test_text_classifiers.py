"""Test the toxicity and language ID models: held-out accuracy, gradients and training data sampling."""

import random
import statistics
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planlabel.llm import queries
from planlabel.llm.language_id import (
    ByteNetwork,
    NetworkSettings,
    split_into_windows,
    fit_language_network,
    identify_languages,
)
from planlabel.llm.learning import TrainingSample, SampleLimits, draw_sample, softmax
from planlabel.llm.toxicity import SubwordFeatures, fit_toxicity_model, score_toxicity
from planlabel.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
    create_documents,
    random_text,
)

# Synthetic test data: placeholder insults and three languages with distinct alphabets.
INSULTS = ["grobnitz", "vexmurgle"]
ALPHABETS = {"aa": "aeiklmn ", "bb": "oubdgrz ", "cc": "äöüßшж語 "}
FAST_SETTINGS = NetworkSettings(steps=100)


def make_text_with_words(seed: int, *extra_words: str) -> str:
    return " ".join(
        [*random.Random(seed).choices(random_text(0, 300).split(), k=40), *extra_words]
    )


def make_language_sample(language: str, seed: int, length: int = 300) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[language], k=length))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(session):
    rows = [
        (doc_id, random_text(doc_id, 5), "rare" if doc_id < 60 else "common")
        for doc_id in range(2000)
    ]
    docs = create_documents(
        session,
        rows
        + rows[:60]
        + [(-1, random_text(1, 5000), "rare"), (-2, " ", "rare"), (-3, "x", None)],
    )
    sample = draw_sample(docs, "lang", None, SampleLimits(100, 10_000), seed=1)
    assert len(set(sample.texts.to_pylist())) == 100 and sample.labels == [
        "common",
        "rare",
    ]
    assert min(Counter(sample.targets).values()) > 30
    assert {
        (text.as_py(), sample.labels[n]) for text, n in zip(*sample[:2], strict=True)
    } < {row[1:] for row in rows}

    repartitioned_sample = draw_sample(
        docs.drop("lang").repartition(5),
        "lang",
        docs,
        SampleLimits(100, 10_000),
        seed=1,
    )
    assert repartitioned_sample.texts == sample.texts and list(
        repartitioned_sample.targets
    ) == list(sample.targets)
    byte_limited_sample = draw_sample(
        docs, "lang", None, SampleLimits(100, 500), seed=1
    )
    assert 440 < len("".join(byte_limited_sample.texts.to_pylist()).encode()) <= 500


@pytest.fixture(scope="module")
def toxicity_model(session):
    rows = [
        (
            (make_text_with_words(n, INSULTS[n % 2]), 1)
            if n % 5 == 0
            else (make_text_with_words(n), 0)
        )
        for n in range(300)
    ]
    return fit_toxicity_model(
        create_local_dataframe(
            session, [*rows, (None, 1), ("x", None)], "text string, toxic int"
        )
    )


def test_classifies_unseen_misspellings_as_toxic(session, toxicity_model):
    texts = [
        make_text_with_words(1000 + n, word, word)
        for n, word in enumerate(["GROBNITZ!", "grobnittz", "vexmurg1e", "fine"])
    ]
    rows = (
        score_toxicity(create_documents(session, texts), toxicity_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 1, 0]


def test_toxicity_score_matches_softmax_of_projected_mean_embedding(
    session, toxicity_model
):
    model = toxicity_model
    text = make_text_with_words(7, "grobni") + " " + make_text_with_words(8)
    embeddings = dict(zip(model.grams, model.embeddings, strict=True))
    ngrams = [
        ngram
        for word in text.split()
        for ngram in SubwordFeatures.of(pa.array([word]), model.settings).grams
    ]
    mean_embedding = sum(embeddings.get(ngram, 0) for ngram in ngrams) / len(
        text.split()
    )
    expected = softmax((mean_embedding @ model.output + model.bias)[None])[0, 1]
    assert score_toxicity(
        create_documents(session, [text]), model
    ).first().score == pytest.approx(expected, rel=1e-3)


def test_toxicity_scoring_handles_edge_case_rows(odd, toxicity_model):
    scored_df = score_toxicity(odd.withColumn("score", F.lit("old")), toxicity_model)
    rows = scored_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.7 and row.predicted == 0 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_columns_preserved(rows)
    assert_handles_empty_input(
        lambda docs: score_toxicity(docs, toxicity_model), scored_df, scored_df.columns
    )
    untrained_model = fit_toxicity_model(odd.selectExpr("text", "int(NULL) AS toxic"))
    at_threshold_df = score_toxicity(
        odd.filter("doc_id = 2"), untrained_model, threshold=0.5
    )
    assert at_threshold_df.select("score", "predicted").collect() == [(0.5, 1)]


def test_toxicity_held_out_recall_per_class(session, sample_dir):
    labels = dict(
        session.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = queries.toxicity_scores(session, sample_dir).collect()
    assert len(rows) == queries.read_documents(session, sample_dir).count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label, min_recall in {0: 0.97, 1: 0.8}.items():
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            statistics.mean(
                row.predicted == label == (row.score >= 0.7) for row in class_rows
            )
            >= min_recall
        )


def test_network_gradients_match_finite_differences():
    settings = replace(FAST_SETTINGS, filters=3, window=16, steps=0)
    sample = TrainingSample(
        pa.array([make_language_sample(language, 0, 12) for language in ALPHABETS]),
        np.arange(3),
        list(ALPHABETS),
    )
    initial_network = ByteNetwork.fit(sample, settings)
    parameters = [
        array.astype(np.float64)
        for array in (
            *initial_network.kernels,
            initial_network.output,
            initial_network.bias,
        )
    ]
    network = ByteNetwork(settings, sample.labels, parameters[:-2], *parameters[-2:])
    windows, targets, _ = split_into_windows(sample.texts, settings)

    def compute_loss() -> float:
        return -np.log(
            softmax(network.logits(windows))[np.arange(len(targets)), targets]
        ).mean()

    for parameter, gradient in zip(
        parameters, network.gradients(windows, targets), strict=True
    ):
        loss_before = compute_loss()
        step = 1e-7 * np.random.default_rng(0).standard_normal(parameter.shape)
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def network(session):
    rows = [
        (doc_id, make_language_sample(language, doc_id), language)
        for doc_id in range(20)
        for language in ALPHABETS
    ]
    return fit_language_network(
        create_documents(session, [*rows, (1, None, "zz"), (2, "text", None)]),
        settings=FAST_SETTINGS,
    )


def test_language_id_uses_full_text(session, network):
    mixed_language_text = make_language_sample("aa", 50, 20_000) + make_language_sample(
        "cc", 51, 300_000
    )
    texts = [
        make_language_sample("aa", 52, 20).upper(),
        make_language_sample("bb", 53),
        mixed_language_text,
        "12 + 3 😀",
        None,
    ]
    rows = (
        identify_languages(create_documents(session, texts), network)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["aa", "bb", "cc", "und", "und"]
    assert [round(row.score) for row in rows] == [1, 1, 1, 0, 0]


def test_language_id_handles_edge_case_rows(odd, network):
    predictions_df = identify_languages(odd.withColumn("score", F.lit("old")), network)
    rows = predictions_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (row.lang_pred == "und") == (not (row.text or "").strip())
        and 0 <= row.score <= 1
        for row in rows
    )
    assert_columns_preserved(rows)
    assert_handles_empty_input(
        lambda docs: identify_languages(docs, network),
        predictions_df,
        predictions_df.columns,
    )
    assert fit_language_network(
        odd, settings=replace(FAST_SETTINGS, steps=2)
    ).languages == ["de", "en", "fr"]
    untrained_predictions_df = identify_languages(
        odd, fit_language_network(odd.limit(0))
    )
    assert set(untrained_predictions_df.select("lang_pred", "score").collect()) == {
        ("und", 0)
    }


def test_language_id_held_out_accuracy(session, sample_dir):
    languages = dict(
        queries.read_documents(session, sample_dir).select("doc_id", "lang").collect()
    )
    rows = queries.predicted_languages(session, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in sorted(languages)
    ]
    assert (
        statistics.mean(
            row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
        )
        >= 0.96
    )
