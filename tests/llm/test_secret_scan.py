"""Test secret scanning against a pure Python reference implementation. All credentials here are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from planlabel.llm.queries import secret_spans
from planlabel.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
    create_documents,
)

RANDOM_KEY = "q7ZxB2mK9vTfL4wRj8HdY3nC"
SHAPES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (regex, group, min_length) in SHAPES.items()
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference(session, tmp_path):
    rng = random.Random(0)
    parts = ["token", "API_KEY", "ſecret", "passwd", "=", ": ", '"', " ", "\n", "😀"]
    parts += ["AKIA", "0123abcdef77", "X9Y8Z7W6", "ab"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1000)]
    texts += ["secret: token = abcdefgh", "é token=ab token=abcdef " * 5000]
    create_documents(session, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, text in zip(
        sorted(secret_spans(session, str(tmp_path)).collect()), texts, strict=True
    ):
        spans = reference_secret_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SHAPES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.partition(":")[0] in SHAPES
        ] == serialized_spans


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(session, characters):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng, width = random.Random(1), characters.window
    alphabets = [characters.alphabet[-size:] for size in (1, 3, 70)]
    texts = [
        "".join(rng.choices(alphabet, k=width + extra))
        for alphabet in alphabets
        for extra in (0, 1, 2000)
    ]
    expected = [
        max(
            entropy(text[start : start + width])
            for start in range(len(text) - width + 1)
        )
        for text in texts
    ]
    actual = (
        create_documents(session, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), characters))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_unless_allowlisted(session):
    benign_texts = [
        "f47ac10b-58cc-4372-a567-0e02b2c3d479",
        "org/docs/quick-brown-fox/jumps_lazy",
        "quickBrownFoxJumpsOverLazyDog",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    texts = [
        f"😀 {RANDOM_KEY}.",
        "A" * 300 + "z" + RANDOM_KEY,
        "9F3A71C0E5B82D64A1F7",
        "token=placeholder",
    ]
    docs = create_documents(session, texts + benign_texts).orderBy("doc_id")
    assert [row.secrets for row in scan_secrets(docs).collect()] == [
        [("entropy_base64", 2, 26)],
        [("entropy_base64", 0, 325)],
        [("entropy_hex", 0, 20), ("entropy_base64", 0, 20)],
        [("assign", 0, 17)],
        *[[]] * len(benign_texts),
    ]
    assert all(row.secrets for row in scan_secrets(docs, allow_list=[]).collect()[-4:])


def test_scan_handles_edge_case_rows(odd):
    text_with_secret = F.concat("text", F.lit(" passwd=hunter22"))
    scanned_df = scan_secrets(
        odd.withColumns({"secrets": F.lit("old"), "text": text_with_secret})
    )
    rows = scanned_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        row.secrets
        == ([("assign", len(row.text) - 15, len(row.text))] if row.text else [])
        for row in rows
    )
    assert_columns_preserved(rows)
    assert_handles_empty_input(scan_secrets, scanned_df, scanned_df.columns)
