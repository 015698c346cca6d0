"""Tests for row numbering, stratified splits, nearest-neighbour search and SMOTE."""

import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from planlabel.models.matrix import FINAL_TRIAL
from planlabel.operators import neighbours as neighbour_search
from planlabel.operators import smote
from planlabel.operators.identity import with_unique_ids, with_origin
from planlabel.operators.neighbours import nearest_neighbours
from planlabel.operators.numbering import with_position
from planlabel.operators.splits import with_split
from planlabel.operators.totals import with_group_totals
from planlabel.plans import inputs, sampling
from planlabel.settings import DEFAULTS, TrainingSettings
from planlabel.sources.tables import SCHEMAS, create_local_dataframe
from tests import by_hand
from tests.comparing import assert_same_rows, collect_rows

POINTS_SCHEMA = (
    "pool int, record_id bigint, slots array<int>, slot_values array<double>"
)


def session_with_partitions(spark, num_partitions: int):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_positions_are_consecutive_across_partitions(spark):
    df = (
        session_with_partitions(spark, 7)
        .range(3000)
        .selectExpr("id", "if(id < 2000, NULL, id DIV 300) AS team")
    )
    rows_by_team = defaultdict(list)
    for row in with_position(df, [F.desc("id")], ["team"]).collect():
        rows_by_team[row.team].append((-row.id, row.position))
    assert sum(map(len, rows_by_team.values())) == 3000
    for team_rows in rows_by_team.values():
        assert [position for _, position in sorted(team_rows)] == list(
            range(len(team_rows))
        )


def test_group_totals_spread_skewed_key_across_partitions(spark):
    session = session_with_partitions(spark, 16)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(3000).selectExpr("id", "greatest(id, 1999) AS team")
    result = with_group_totals(df, ["team"], "id", low=F.col("id") < 500)
    result = result.select("*", F.spark_partition_id()).collect()
    assert Counter(row.low for row in result) == {500: 2000, 0: 1000}
    assert max(Counter(row[-1] for row in result).values()) < 1000


def test_duplicates_get_unique_ids_independent_of_invalid_rows(spark):
    def collect_ids(df) -> list:
        valid_df = with_unique_ids(with_origin(df)).filter("explanation != 'NA'")
        return sorted(
            valid_df.select("given_id", "copy_no", "record_id", "explanation").collect()
        )

    texts = [(9, "a"), (4, "b"), (9, "a"), (9, "NA"), (4, "NA")]
    codes = [
        (record_id, "p", "s", "QL", "e", text, "Covered") for record_id, text in texts
    ]
    records_df = create_local_dataframe(spark, codes, SCHEMAS["labelled_codes"])
    id_rows = collect_ids(records_df)
    assert id_rows == collect_ids(
        records_df.filter("explanation != 'NA'").repartition(3)
    )
    assert [row[:3] for row in id_rows[:2]] == [(4, 1, 4), (9, 1, 9)] and id_rows[2][
        :2
    ] == (9, 2)
    for rows in (id_rows, collect_ids(records_df.drop("record_id"))):
        assert len({row.record_id for row in rows}) == 3


def test_split_is_exact_and_folds_are_balanced_for_each_class_size(spark):
    sizes = [1, 2, 3, 4, 7, 8, 12, 13, 1001]
    rows = [(size * 10_000 + index, size) for size in sizes for index in range(size)]
    split_rows = with_split(
        create_local_dataframe(spark, rows, "record_id bigint, size int"), "size"
    ).collect()
    assert sorted(row[:2] for row in split_rows) == rows
    assert all((row.subset == "test") == (row.fold is None) for row in split_rows)
    for size in sizes:
        fold_sizes = Counter(row.fold for row in split_rows if row.size == size)
        assert fold_sizes[None] == round(size / 5)
        assert (
            max(fold_sizes[fold] for fold in range(5))
            - min(fold_sizes[fold] for fold in range(5))
            <= 1
        )


def test_split_depends_on_seed_not_partitioning(spark):
    def assign_folds(num_partitions: int, seed: int) -> dict:
        df = (
            session_with_partitions(spark, num_partitions)
            .range(5000)
            .repartition(num_partitions)
            .selectExpr("id", "1 AS label")
        )
        return dict(
            with_split(df, "label", "id", TrainingSettings(seed=seed))
            .select("id", "fold")
            .collect()
        )

    baseline = assign_folds(2, seed=42)
    assert baseline == assign_folds(13, seed=42) != assign_folds(2, seed=43)
    test_ids = [record_id for record_id, fold in baseline.items() if fold is None]
    assert statistics.mean(test_ids) == pytest.approx(2500, rel=0.06)
    assert min(Counter(record_id % 5 for record_id in test_ids).values()) > 150


def test_split_is_consistent_with_folds(spark, sample_dir):
    subsets = {
        row.record_id: row.subset
        for row in sampling.stratified_split(spark, sample_dir).collect()
    }
    folds = sampling.stratified_folds(spark, sample_dir).collect()
    assert subsets == {
        row.record_id: "test" if row.fold is None else "train" for row in folds
    }


def edge_case_points() -> list[dict]:
    """Build pools of 1, 3 and 6 records, plus a large pool with one-third duplicates, payer skew and empty texts."""
    rng = random.Random(0)

    def make_point(pool: int) -> dict:
        terms = sorted(rng.sample(range(12), rng.randrange(4)))
        weights = np.array([rng.choice([1.0, 2.0]) for _ in terms])
        categories = [
            20 + rng.choice([0, rng.randrange(40)]),
            60 + rng.randrange(25),
            90 + rng.randrange(30),
        ]
        values = [*(weights / (np.linalg.norm(weights) or 1)), 1.0, 1.0, 1.0]
        return {"pool": pool, "slots": terms + categories, "slot_values": values}

    points = [
        make_point(pool)
        for pool, size in enumerate([1, 3, 6, 200])
        for _ in range(size)
    ]
    points += [points[-1]] * 100
    return [
        point | {"record_id": record_id} for record_id, point in enumerate(points, -5)
    ]


def check_neighbour_recall(
    neighbours_by_id: dict[int, list], distances: dict[int, dict[int, float]]
) -> float:
    """Assert that neighbour lists are complete, sorted and have correct distances, then return recall@5 (allowing ties)."""
    assert neighbours_by_id.keys() == distances.keys()
    hits = []
    for record_id, neighbours in neighbours_by_id.items():
        expected_distances = sorted(distances[record_id].values())[:5]
        assert (
            len({neighbour_id for _, neighbour_id in neighbours})
            == len(neighbours)
            == len(expected_distances)
        )
        assert [distance for distance, _ in neighbours] == sorted(
            distance for distance, _ in neighbours
        )
        for distance, neighbour_id in neighbours:
            assert abs(distance - distances[record_id][neighbour_id]) < 1e-9
            hits.append(distance <= expected_distances[-1] + 1e-9)
    return statistics.mean(hits)


def search(points_df, **options) -> dict[int, list]:
    return {
        row.record_id: row.neighbours
        for row in nearest_neighbours(points_df, 5, **options).collect()
    }


def test_exact_search_on_edge_cases_is_independent_of_tile_size(spark):
    points_df = create_local_dataframe(spark, edge_case_points(), POINTS_SCHEMA)
    neighbours_by_id = search(points_df)
    assert (
        check_neighbour_recall(
            neighbours_by_id, by_hand.within_group_distances(edge_case_points(), "pool")
        )
        == 1
    )
    assert search(points_df, tile_rows=12) == neighbours_by_id


def test_approx_search_of_large_groups_has_high_recall_and_is_deterministic(
    sample_matrix,
):
    same_categories = F.expr(
        "concat(slice(slots, 1, size(slots) - 3), array(600, 601, 602))"
    )
    points_df = sample_matrix.rows.withColumns(
        {"pool": F.col("label"), "slots": same_categories}
    )
    neighbours_by_id = search(points_df, exact=False, tile_rows=64)
    assert (
        0.9
        <= check_neighbour_recall(
            neighbours_by_id,
            by_hand.within_group_distances(collect_rows(points_df), "pool"),
        )
        < 1
    )
    assert (
        search(points_df.repartition(5), exact=False, tile_rows=64) == neighbours_by_id
    )


def test_large_group_search_for_few_rare_records_is_exact_with_bounded_replication(
    spark, monkeypatch
):
    def spy_assign_tiles(*args, **kwargs):
        assignments_df = original_assign_tiles(*args, **kwargs)
        replica_counts.update(
            row.record_id for row in assignments_df.filter("NOT searches").collect()
        )
        return assignments_df

    # Synthetic vectors: 100 payers with six records each and three with one, all sharing a state and an acronym.
    payers = [*sorted([*range(100)] * 6), 100, 101, 102]
    text_vectors = np.random.default_rng(0).random((len(payers), 4))
    text_vectors /= np.linalg.norm(text_vectors, axis=1, keepdims=True)
    points = [
        {
            "pool": 0,
            "record_id": record_id,
            "slots": [0, 1, 2, 3, 4 + payer, 200, 201],
            "slot_values": [*text_vector, 1, 1, 1],
        }
        for record_id, (payer, text_vector) in enumerate(
            zip(payers, text_vectors, strict=True)
        )
    ]
    original_assign_tiles = neighbour_search._seats
    replica_counts = Counter()
    monkeypatch.setattr(neighbour_search, "_seats", spy_assign_tiles)
    neighbours_by_id = search(
        create_local_dataframe(spark, points, POINTS_SCHEMA), exact=False, tile_rows=8
    )
    assert max(replica_counts.values()) == 2
    assert (
        check_neighbour_recall(
            neighbours_by_id, by_hand.within_group_distances(points, "pool")
        )
        == 1
    )


def test_large_group_replication_does_not_grow_with_rare_record_count(
    spark, monkeypatch
):
    def spy_assign_tiles(*args, **kwargs):
        assignments_df = original_assign_tiles(*args, **kwargs)
        replica_counts.update(
            (row.record_id, row.searches) for row in assignments_df.collect()
        )
        return assignments_df

    # Synthetic vectors: 30 payers with six records each and 60 with one, all sharing a state and an acronym.
    payers = [*sorted([*range(30)] * 6), *range(30, 90)]
    text_vectors = np.random.default_rng(0).random((len(payers), 4))
    text_vectors /= np.linalg.norm(text_vectors, axis=1, keepdims=True)
    points = [
        {
            "pool": 0,
            "record_id": record_id,
            "slots": [0, 1, 2, 3, 4 + payer, 200, 201],
            "slot_values": [*text_vector, 1, 1, 1],
        }
        for record_id, (payer, text_vector) in enumerate(
            zip(payers, text_vectors, strict=True)
        )
    ]
    original_assign_tiles = neighbour_search._seats
    replica_counts = Counter()
    monkeypatch.setattr(neighbour_search, "_seats", spy_assign_tiles)
    neighbours_by_id = search(
        create_local_dataframe(spark, points, POINTS_SCHEMA), exact=False, tile_rows=8
    )
    assert max(replica_counts.values()) == 2
    assert (
        check_neighbour_recall(
            neighbours_by_id, by_hand.within_group_distances(points, "pool")
        )
        == 1
    )
    assert (
        search(create_local_dataframe(spark, points, POINTS_SCHEMA), tile_rows=1)
        == neighbours_by_id
    )


def test_recall_is_at_least_90_percent_for_group_with_over_500_tiles(spark, sample_dir):
    class_df = inputs.build_training_matrix(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).rows.filter("label = 0")
    same_categories = (
        "concat(slice(slots, 1, size(slots) - 3), array(600, 601, 602)) AS slots"
    )
    points_df = class_df.selectExpr(
        "0 AS pool", "record_id", same_categories, "slot_values"
    )
    points = collect_rows(points_df)
    vectors = by_hand.to_dense_matrix(points)
    neighbours_by_id = search(
        points_df, exact=False, tile_rows=len(np.unique(vectors, axis=0)) // 501
    )

    squared_norms = (vectors**2).sum(axis=1)
    kth_distances = np.sort(
        squared_norms[::10, None] + squared_norms - 2 * vectors[::10] @ vectors.T,
        axis=1,
    )[:, 5]
    distances = np.array(
        [
            [distance for distance, _ in neighbours_by_id[row["record_id"]]]
            for row in points[::10]
        ]
    )
    assert (distances <= kth_distances[:, None] + 1e-9).mean() >= 0.9


@pytest.mark.parametrize(
    "query", [sampling.class_neighbours, sampling.class_neighbours_approx]
)
def test_neighbour_queries(spark, sample_dir, sample_matrix, query):
    sizes = sample_matrix.class_sizes()
    minority_rows = [
        row
        for row in collect_rows(sample_matrix.rows)
        if sizes[row["label"]] < max(sizes.values())
    ]
    neighbours_by_id = defaultdict(list)
    for row in sorted(query(spark, sample_dir).collect()):
        neighbours_by_id[row.record_id].append((row.squared_distance, row.neighbour_id))
        assert row.neighbour_rank == len(neighbours_by_id[row.record_id])
    assert (
        check_neighbour_recall(
            neighbours_by_id, by_hand.within_group_distances(minority_rows, "label")
        )
        == 1
    )


def assert_nearest_same_class_neighbours(
    synthetic_rows: list[dict], distances: dict[int, dict[int, float]]
) -> None:
    for row in synthetic_rows:
        same_class_distances = distances[row["record_id"]]
        assert (
            same_class_distances[row["neighbour_id"]]
            <= sorted(same_class_distances.values())[:5][-1] + 1e-9
        )
        assert 0 <= row["fraction"] < 1


def test_smote_balances_classes_by_interpolating_same_class_neighbours(
    spark, handmade_dir, handmade_matrix
):
    balanced_rows = collect_rows(sampling.smote_balance(spark, handmade_dir))
    assert set(Counter(row["coverage_status"] for row in balanced_rows).values()) == {
        38
    }
    real_rows, synthetic_rows = (
        [row for row in balanced_rows if row["synthetic"] == flag]
        for flag in (False, True)
    )
    vector_columns = ["record_id", "slots", "slot_values"]
    assert_same_rows(
        [{name: row[name] for name in vector_columns} for row in real_rows],
        handmade_matrix.rows.select(vector_columns),
    )
    assert_nearest_same_class_neighbours(
        synthetic_rows, by_hand.within_group_distances(real_rows, "coverage_status")
    )

    feature_count = handmade_matrix.space.size
    vectors_by_id = dict(
        zip(
            [row["record_id"] for row in real_rows],
            by_hand.to_dense_matrix(real_rows, feature_count),
            strict=True,
        )
    )
    for row, vector in zip(
        synthetic_rows,
        by_hand.to_dense_matrix(synthetic_rows, feature_count),
        strict=True,
    ):
        base = vectors_by_id[row["record_id"]]
        neighbour = vectors_by_id[row["neighbour_id"]]
        assert np.allclose(vector, base + row["fraction"] * (neighbour - base))
        assert row["slots"] == vector.nonzero()[0].tolist()


def test_majority_class_is_excluded_from_interpolation_join(
    spark, handmade_dir, handmade_matrix, monkeypatch
):
    def spy_interpolate(samples_df, vectors_df):
        input_class_sizes.update(row.label for row in vectors_df.collect())
        return original_interpolate(samples_df, vectors_df)

    original_interpolate = smote.with_blended_vectors
    input_class_sizes = Counter()
    monkeypatch.setattr(smote, "with_blended_vectors", spy_interpolate)
    sampling.smote_balance(spark, handmade_dir)
    sizes = handmade_matrix.class_sizes()
    assert input_class_sizes == {
        label: size for label, size in sizes.items() if size < max(sizes.values())
    }


def test_parent_sampling_is_uniform_and_deterministic_and_pairs_singleton_with_itself(
    spark,
):
    def sample_parents(num_partitions: int) -> list:
        points_df = create_local_dataframe(
            session_with_partitions(spark, num_partitions),
            edge_case_points()[:10],
            POINTS_SCHEMA,
        ).repartition(num_partitions)
        records_df = points_df.withColumnRenamed("pool", "label").withColumn(
            "trial", F.lit(FINAL_TRIAL)
        )
        return sorted(
            smote.draw_parents(
                records_df, {FINAL_TRIAL: {0: 1, 1: 3, 2: 6, 3: 6006}}, DEFAULTS
            ).collect()
        )

    samples = sample_parents(2)
    assert samples == sample_parents(5)
    assert Counter(row.label for row in samples) == {0: 6005, 1: 6003, 2: 6000}
    assert {(row.record_id, row.neighbour_id) for row in samples if row.label == 0} == {
        (-5, -5)
    }
    pair_counts = Counter(
        (row.record_id, row.neighbour_id) for row in samples if row.label == 2
    )
    assert (
        len(pair_counts) == 30
        and 150 < min(pair_counts.values())
        and max(pair_counts.values()) < 250
    )
    assert statistics.quantiles(row.fraction for row in samples) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.02
    )


def test_smote_within_folds_does_not_leak_held_out_records(
    spark, handmade_dir, handmade_matrix
):
    fold_rows = collect_rows(sampling.smote_within_folds(spark, handmade_dir))
    train_rows = collect_rows(handmade_matrix.rows.filter("fold IS NOT NULL"))
    for fold in range(5):
        rows_by_role = defaultdict(list)
        for row in fold_rows:
            if row["fold"] == fold:
                rows_by_role[row["role"]].append(row)
        for role, in_fold in {"fit": False, "validation": True}.items():
            expected = [
                row["record_id"]
                for row in train_rows
                if (row["fold"] == fold) == in_fold
            ]
            assert sorted(row["record_id"] for row in rows_by_role[role]) == sorted(
                expected
            )
        fit_sizes = Counter(row["coverage_status"] for row in rows_by_role["fit"])
        balanced_sizes = fit_sizes + Counter(
            row["coverage_status"] for row in rows_by_role["synthetic"]
        )
        assert set(balanced_sizes.values()) == {max(fit_sizes.values())}
        fit_rows = [row for row in train_rows if row["fold"] != fold]
        assert_nearest_same_class_neighbours(
            rows_by_role["synthetic"], by_hand.within_group_distances(fit_rows, "label")
        )
