"""Test that the data mix meets per-source targets and follows the curriculum schedules."""

import random
from collections import Counter

import numpy as np
import pytest

from planlabel.llm.mixing import (
    Curriculum,
    integrate,
    plan_mix,
    allocate_by_weight,
    build_training_order,
    with_sequence_no,
)
from planlabel.llm.queries import CURRICULUM, curriculum_mix, read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_handles_empty_input,
    assert_columns_preserved,
    create_documents,
    words,
)


def reference_capped_allocation(
    total: float, weights: list[float], limits: list[float]
) -> list[float]:
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for index, weight in enumerate(weights) if index not in capped
        )
        remaining = total - sum(limits[index] for index in capped)
        allocations = [
            limits[i] if i in capped else remaining * weight / (uncapped_weight or 1)
            for i, weight in enumerate(weights)
        ]
        over_limit = {
            index
            for index, allocation in enumerate(allocations)
            if allocation > limits[index]
        }
        if not over_limit:
            return allocations
        capped |= over_limit


def test_weighted_allocation_matches_iterative_redistribution():
    rng = random.Random(0)
    for _ in range(300):
        weights, limits = (
            [rng.randrange(upper_bound) for _ in range(6)] for upper_bound in (6, 100)
        )
        total = rng.randrange(400)
        assert allocate_by_weight(total, weights, limits) == pytest.approx(
            reference_capped_allocation(total, weights, limits)
        )


def test_curriculum_mix_meets_targets_for_weights_5_2_1(session, sample_dir):
    assert [integrate(schedule)[-1] for schedule in CURRICULUM.schedules] == [5, 2, 1]
    docs = read_documents(session, sample_dir).collect()
    sources = sorted({doc.source for doc in docs})
    sizes = [
        sum(len(words(doc.text)) for doc in docs if doc.source == source)
        for source in sources
    ]
    targets = reference_capped_allocation(
        1.5 * sum(sizes),
        ([5, 2, 1] * len(sizes))[: len(sizes)],
        [2 * size for size in sizes],
    )

    rows = curriculum_mix(session, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc.doc_id, len(words(doc.text))) for doc in docs
    )
    for source, size, target in zip(sources, sizes, targets, strict=True):
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row[2:4] == pytest.approx((size, target)) and row.taken <= 2 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    first_positions = [min(row.positions, default=2) for row in rows]
    assert first_positions == sorted(first_positions)


@pytest.fixture(scope="module")
def corpus(session):
    return create_documents(
        session,
        [
            (n, "w " * (1 + n % 7), "en", ("a", "b", "c", "d")[n % 4])
            for n in range(4000)
        ],
    )


def test_each_source_is_sampled_according_to_its_schedule(corpus):
    schedules = {"a": (4, 0), "b": (0, 0, 1, 5), "c": (2, 0, 0, 2)}
    rows = build_training_order(
        plan_mix(corpus, Curriculum(schedules, total_share=1.2, max_epochs=3))
    ).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert {row.source for row in rows} == schedules.keys()
    times = np.linspace(0, 1, 10_001)
    for source, schedule in schedules.items():
        source_rows = [row for row in rows if row.source == source]
        cumulative_weight = np.cumsum(
            np.interp(times, np.linspace(0, 1, len(schedule)), schedule)
        )
        for step in range(0, len(times), 500):
            sampled_size = sum(
                row.size for row in source_rows if row.position <= times[step]
            )
            assert sampled_size == pytest.approx(
                source_rows[0].target * cumulative_weight[step] / cumulative_weight[-1],
                abs=7,
            )
        repeat_counts = Counter(row.doc_id for row in source_rows).values()
        assert max(repeat_counts) - min(repeat_counts) <= 1


def test_plan_depends_on_seed_but_not_partitioning(spark, corpus):
    def collect_positions(docs, seed: int) -> dict:
        return dict(
            plan_mix(docs, Curriculum([(1, 2)], 0.5, seed=seed))
            .select("doc_id", "positions")
            .collect()
        )

    repartitioned_df = spark.createDataFrame(corpus.toArrow()).repartition(5)
    assert (
        collect_positions(corpus, 1)
        == collect_positions(repartitioned_df, 1)
        != collect_positions(corpus, 2)
    )


def test_order_is_preserved_after_parquet_round_trip(session, tmp_path):
    session.range(5000).repartitionByRange(7, "id").sortWithinPartitions(
        "id"
    ).write.parquet(f"{tmp_path}/sorted")
    rows = with_sequence_no(session.read.parquet(f"{tmp_path}/sorted")).collect()
    assert sorted(rows) == [(i, i) for i in range(5000)]
    assert with_sequence_no(session.range(1)).collect() == [(0, None)]


def test_plan_mix_handles_edge_cases(odd):
    plan = plan_mix(
        odd.selectExpr("*", "'old' AS SIZE", "'old' AS taken"),
        Curriculum([(1, 1)], 2, 2),
    )
    rows = plan.collect()
    expected_sizes = [
        (doc_id, source, len(words(text))) for doc_id, text, _, source in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(
        expected_sizes
    )
    assert all(
        row.taken == 2 * row.size and len(row.positions) == 2 * bool(row.size)
        for row in rows
    )
    assert (
        len({position for row in rows if row.doc_id == 5 for position in row.positions})
        == 4
    )
    assert_columns_preserved(rows)
    assert_handles_empty_input(
        lambda docs: plan_mix(docs, CURRICULUM), plan, plan.columns
    )


def test_null_source_is_assigned_last_schedule(session):
    docs = create_documents(
        session,
        [
            (n, "w " * 100, "en", source)
            for n, source in enumerate([None, "😀", "ｚ", "Z"])
        ],
    )
    targets = plan_mix(docs, Curriculum([(4, 4), (3, 3), (2, 2), (1, 1)], 0.25)).select(
        "source", "target"
    )
    assert dict(targets.collect()) == pytest.approx(
        {"Z": 40, "ｚ": 30, "😀": 20, None: 10}
    )


@pytest.mark.parametrize("schedules", [[], [(1,)], {"a": (1, -1)}])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="needs schedules"):
        Curriculum(schedules)
