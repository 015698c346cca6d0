"""Test exact and near-duplicate detection against brute-force Python implementations."""

import hashlib
import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planlabel.llm.components import connected_components
from planlabel.llm.exact_dedup import drop_exact_copies, find_exact_copies
from planlabel.llm.minhash import MinHashSettings
from planlabel.llm.near_dedup import find_near_duplicates
from planlabel.llm.quotient_filter import QuotientFilter
from planlabel.sources.tables import create_local_dataframe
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

KEYS = (
    st.integers(0, 2**32 - 1) | st.integers(0, 20) | st.integers(2**32 - 20, 2**32 - 1)
)
COUNTS = st.sampled_from([1, 1, 1, 2, 2**32 - 1, 2**32, 2**40])


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(KEYS, COUNTS, min_size=1), min_size=1))
def test_quotient_filters_merge_without_loss(multisets):
    filters = [
        QuotientFilter.of(np.array(list(multiset)), np.array(list(multiset.values())))
        for multiset in multisets
    ]
    keys, counts = QuotientFilter.merged(
        QuotientFilter.from_bytes(qf.to_bytes()) for qf in filters
    ).items()
    assert list(zip(keys, counts, strict=True)) == sorted(
        sum(map(Counter, multisets), Counter()).items()
    )


def test_hot_key_uses_two_slots():
    assert len(QuotientFilter.of(np.zeros(100_000, np.int64)).slots) == 2


@pytest.mark.parametrize("key_bits", [1, 32])
def test_finds_exact_duplicates_despite_fingerprint_collisions(session, key_bits):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aAéÉ \n", k=rng.randrange(5))) for _ in range(400)
    ] + ["Hot"] * 200
    rows = [
        *enumerate(texts, 10),
        (4, LONG_TEXT.title()),
        (6, LONG_TEXT + "."),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    expected = []
    for doc_id, text in rows:
        normalized = ascii_lower(text)
        group_ids = [
            other_id
            for other_id, other_text in rows
            if len(other_text or "") == len(normalized)
            and ascii_lower(other_text) == normalized
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id,
                hashlib.sha256(normalized.encode()).hexdigest(),
            )
        )
    docs = with_conflicting_columns(create_documents(session, rows), "kept")
    assert Counter(find_exact_copies(docs, key_bits).collect()) == Counter(expected)


def test_exact_dedup_handles_edge_cases(odd):
    rows = drop_exact_copies(odd).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [2, 3, None, None, 5, -(2**63), 2**63 - 1]
    )
    assert_columns_preserved(rows)
    assert_handles_empty_input(drop_exact_copies, odd, odd.columns)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_shuffled_chain_star_and_random_edges(session):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(200), 200)),
        *((999, leaf) for leaf in range(500, 999)),
    ]
    edges += [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)
    ] + [(1000, 1000)]
    expected = {
        node: root
        for node, root in reference_connected_components(range(1001), edges).items()
        if node != root
    }
    actual = connected_components(
        create_local_dataframe(
            session, [*edges, *edges[:9], (None, 3)], "a bigint, b bigint"
        )
    ).collect()
    assert sorted(actual) == sorted(expected.items())


def shingles(text: str | None, size: int) -> set:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def test_minhash_signatures_estimate_jaccard_similarity():
    minhash = MinHashSettings(shingle_words=1, threshold=0.8)
    pairs = [
        (tokens[:90], tokens[10:])
        for tokens in (random_text(seed, 100).split() for seed in range(500))
    ]
    signatures = minhash.signatures(
        *minhash.shingle_sets(
            pa.array(" ".join(tokens) for pair in pairs for tokens in pair)
        )
    )
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.8, abs=0.005)
    assert matches.mean(axis=1).std() == pytest.approx(
        (0.8 * 0.2 / minhash.size) ** 0.5, rel=0.15
    )
    assert matches.sum(axis=1).min() >= minhash.least_agreement
    assert matches.reshape(len(pairs), minhash.bands, -1).all(
        axis=2
    ).mean() == pytest.approx(0.8**6, abs=0.015)


@pytest.mark.parametrize(
    ("minhash", "tile_documents"),
    [(MinHashSettings(), 256), (MinHashSettings(3, 0.85), 5)],
)
def test_near_dedup_matches_brute_force_regardless_of_tile_size(
    session, minhash, tile_documents
):
    rng, texts = random.Random(2), []
    for seed, num_variants in enumerate([150, 20, 3, 2, 1]):
        variants = [random_text(seed, 90).split()]
        for _ in range(num_variants - 1):
            parent = rng.choice([variants[0], rng.choice(variants)])
            variants.append(
                [word if rng.random() > 0.025 else str(rng.random()) for word in parent]
            )
        texts += map(" ".join, variants)
    texts += [
        "one two",
        "ONE\n two ",
        "two one",
        "one",
        "one two one two one two",
        "one two one two one two one",
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text, minhash.shingle_words) for text in texts]
    threshold = Fraction(str(minhash.threshold))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]
    assert (
        sorted(
            find_near_duplicates(
                create_documents(session, texts), minhash, tile_documents
            ).collect()
        )
        == expected
    )


def test_near_dedup_handles_edge_cases(session):
    extra_rows = [(10, "a b c d"), (11, "a b c d e"), (12, "p q r"), (13, "p q r s")]
    extra_rows += [(14, LONG_TEXT + " x"), (15, random_text(1, 60))]
    docs = with_conflicting_columns(
        create_documents(session, EDGE_CASE_ROWS + extra_rows), "kept"
    )
    result_df = find_near_duplicates(docs, MinHashSettings(shingle_words=1))
    duplicate_of = {11: 10, 2**63 - 1: 14}
    expected = [
        (
            doc_id,
            len(shingles(text, 1)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows
    ]
    assert Counter(result_df.collect()) == Counter(expected)
    assert_handles_empty_input(find_near_duplicates, docs, result_df.columns)
