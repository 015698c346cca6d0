"""Test that the line similarity join finds the same matches as a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from planlabel.llm import line_dedup
from planlabel.llm.line_dedup import LineDedupSettings, remove_similar_lines
from planlabel.llm.prefix_filter import PrefixIndex, build_postings, sketch_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
    create_documents,
    ascii_lower,
    random_text,
    with_conflicting_columns,
    words,
)

SMALL_TABLES = LineDedupSettings(counters=16)


def is_jaccard_similar(left_line: str, right_line: str, threshold: Fraction) -> bool:
    left = set(words(ascii_lower(left_line)))
    right = set(words(ascii_lower(right_line)))
    return bool(left) and len(left & right) >= threshold * len(left | right)


def make_line_variants(count: int) -> list[str]:
    """Generate variants of a few lines from a small vocabulary, so that many pairs fall near any similarity threshold."""
    rng = random.Random(0)
    vocabulary = random_text(0, 60).split()
    originals = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 15, 20, 40)
    ]
    lines = []
    for original in rng.choices(originals, k=count):
        tokens = [word for word in original if rng.random() < 0.9] + rng.sample(
            vocabulary, rng.randrange(3)
        )
        mixed_case_tokens = (
            rng.choice([word, word.upper()]) if rng.random() < 0.1 else word
            for word in tokens
        )
        lines.append(rng.choice(" \t").join(mixed_case_tokens))
    return lines


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(2, 3), Fraction(4, 5), Fraction(1)]
)
def test_filters_keep_all_matches_and_prune_most_other_pairs(threshold):
    lines = make_line_variants(300)
    batch = pa.record_batch({"doc_id": [0], "text": ["\n".join(lines)]})
    index = PrefixIndex(
        build_postings(sketch_lines(batch, np.arange(7), threshold), threshold),
        threshold,
    )
    later, earlier, has_more = index.search(index.postings, quota=len(lines))
    candidates = set(zip(earlier["line_no"], later["line_no"], strict=True))
    pairs = itertools.combinations(range(len(lines)), 2)
    matches = {
        (a, b) for a, b in pairs if is_jaccard_similar(lines[a], lines[b], threshold)
    }
    assert (
        matches <= candidates
        and len(candidates) < 2 * len(matches)
        and not has_more.any()
    )


@pytest.mark.parametrize(
    "settings", [SMALL_TABLES, LineDedupSettings(0.7, counters=1 << 10, slice_size=8)]
)
def test_removes_lines_similar_to_any_earlier_line(session, settings):
    lines = make_line_variants(500)
    keep_mask = [
        not any(
            is_jaccard_similar(line, other, settings.fraction) for other in lines[:n]
        )
        for n, line in enumerate(lines)
    ]
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    expected = [
        "\n".join(itertools.compress(lines[n : n + 5], keep_mask[n : n + 5]))
        for n in range(0, len(lines), 5)
    ]
    result_df = remove_similar_lines(
        create_documents(session, texts).repartition(4), settings
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_large_cluster_of_similar_lines_avoids_quadratic_comparisons(
    session, monkeypatch
):
    pair_counts = []
    original_matched = line_dedup._matched

    def count_and_verify(pairs, *args, **kwargs):
        pair_counts.append(pairs.count())
        return original_matched(pairs, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "_matched", count_and_verify)
    docs = create_documents(
        session, [f"{random_text(0, 30)} own{doc_id}" for doc_id in range(3000)]
    )
    result_df = remove_similar_lines(
        docs, LineDedupSettings(counters=1 << 16, slice_size=500)
    )
    assert [row.doc_id for row in result_df.filter("text != ''").collect()] == [0]
    assert sum(pair_counts) < 40 * 3000


def test_line_dedup_handles_edge_cases(session):
    long_line = LONG_TEXT.replace("\n", " ")
    extra_rows = [
        (10, "a b c d\n\nE a b c d\n \nÉ\né\nA B C D e f"),
        (11, long_line),
        (12, long_line + " more"),
    ]
    extra_rows.append((13, random_text(1, 60)))
    docs = with_conflicting_columns(
        create_documents(session, EDGE_CASE_ROWS + extra_rows)
    ).withColumn("n_lines", F.lit("old"))
    result_df = remove_similar_lines(docs, SMALL_TABLES)
    rows = result_df.collect()
    expected_unchanged = [
        (*row[:2], sum(map(bool, map(words, (row[1] or "").split("\n")))), 0)
        for row in EDGE_CASE_ROWS
    ]
    expected_extra = [
        (10, "a b c d\n\n \nÉ\né", 5, 2),
        (11, long_line, 1, 0),
        (12, "", 1, 1),
        (13, random_text(1, 60), 1, 0),
    ]
    assert Counter(
        (*row[:2], row.n_lines, row.n_removed_lines) for row in rows
    ) == Counter(expected_unchanged + expected_extra)
    assert_columns_preserved(rows)
    assert_handles_empty_input(
        lambda empty_df: remove_similar_lines(empty_df, SMALL_TABLES),
        docs,
        result_df.columns,
    )
