"""Test queries on synthetic tables against expected results calculated by hand, without SQL."""

import math

import pytest

from planlabel.plans import features, labelling, metrics, runs
from planlabel.schema import COVERED, NOT_COVERED, TRAINING_CLASSES
from tests import handmade
from tests.comparing import assert_same_rows
from tests.handmade import START

# Rows are actual classes and columns are predicted classes, both in TRAINING_CLASSES order.
CONFUSION_MATRIX = [
    [8, 1, 0, 1, 0],
    [0, 4, 0, 0, 0],
    [2, 0, 2, 0, 0],
    [0, 0, 0, 0, 0],
    [0, 0, 0, 1, 1],
]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables: list[tuple]) -> list:
        for name, rows in tables.items():
            handmade.write_table(tmp_path / f"{name}.parquet", name, rows)
        return sorted(query(spark, str(tmp_path)).collect())

    return run_query


def make_prediction_log_rows(*outcomes: tuple) -> list[tuple]:
    """Build prediction log rows from (count, evaluation, subset, actual, predicted, confidence) tuples."""
    rows = [outcome for count, *outcome in outcomes for _ in range(count)]
    return [
        (evaluation_id, record_id, *fields, START)
        for record_id, (evaluation_id, *fields) in enumerate(rows)
    ]


def test_confusion_matrix_and_classification_report(answer):
    cells = [
        (count, 1, "test", actual, predicted, None)
        for actual, counts in zip(TRAINING_CLASSES, CONFUSION_MATRIX, strict=True)
        for predicted, count in zip(TRAINING_CLASSES, counts, strict=True)
    ]
    log = make_prediction_log_rows(
        *cells,
        (9, 1, "train", COVERED, COVERED, None),
        (1, 1, "test", None, COVERED, None),
    )
    assert [
        list(row[2:]) for row in answer(metrics.confusion_matrix, prediction_log=log)
    ] == CONFUSION_MATRIX
    scores = [
        (0.8, 0.8, 0.8, 10),
        (0.8, 1.0, 8 / 9, 4),
        (1.0, 0.5, 2 / 3, 4),
        (0.0, 0.0, 0.0, 0),
        (1.0, 0.5, 2 / 3, 2),
    ]
    expected = [
        (label, *class_scores)
        for label, class_scores in zip(TRAINING_CLASSES, scores, strict=True)
    ]
    expected += [
        ("macro avg", 0.72, 0.56, 136 / 225, 20),
        ("weighted avg", 0.86, 0.75, 7 / 9, 20),
    ]
    report = [row[2:] for row in answer(metrics.classification_report)]
    assert_same_rows(report, [*expected, ("accuracy", None, None, 0.75, 20)])


def test_diagnoses_fit_from_train_and_test_accuracy(answer):
    accuracy_pct = {
        1: (90, 86),
        2: (86, 84),
        3: (84, 85),
        4: (84, 70),
        5: (99, 90),
        6: (85, 85),
    }
    outcomes = [
        (count, evaluation_id, subset, COVERED, predicted, None)
        for evaluation_id, subset_accuracies in accuracy_pct.items()
        for subset, correct_count in zip(
            ("train", "test"), subset_accuracies, strict=True
        )
        for count, predicted in [
            (correct_count, COVERED),
            (100 - correct_count, NOT_COVERED),
        ]
    ]
    well_fitted = ("WELL-FITTED", ["consistent", "no_gap", "generalizes"])
    assert [
        row[4:6]
        for row in answer(
            metrics.diagnose_fit, prediction_log=make_prediction_log_rows(*outcomes)
        )
    ] == [
        well_fitted,
        ("UNDERFITTED", ["low_test"]),
        ("UNDERFITTED", ["low_train"]),
        ("OVERFITTED", ["low_train", "low_test", "large_gap"]),
        ("OVERFITTED", ["large_gap"]),
        well_fitted,
    ]


def test_confidence_on_boundary_falls_in_lower_bucket(answer):
    outcomes = [
        (COVERED, 96.0),
        (COVERED, 95.0),
        (NOT_COVERED, 71.0),
        (NOT_COVERED, 60.0),
        (COVERED, None),
    ]
    log = make_prediction_log_rows(
        *((1, 1, "test", COVERED, *outcome) for outcome in outcomes)
    )
    assert [
        row[1:] for row in answer(metrics.confidence_levels, prediction_log=log)
    ] == [
        ("above_70", 2, 0.5, 83.0),
        ("above_95", 1, 1.0, 96.0),
        ("none", 1, 1.0, None),
        ("up_to_60", 1, 0.0, 60.0),
    ]


def test_tied_candidates_rank_in_list_order(answer):
    fits = [
        (2, [0.5, 1.0], 0.9),
        (1, [0.5, None], 0.9),
        (3, [], None),
        (4, [0.25], 0.95),
    ]
    rows = [
        (n, 1, START, order, "m", 8, 2, folds, 1.0, test_acc, 1.0)
        for n, (order, folds, test_acc) in enumerate(fits)
    ]
    comparison_rows = answer(runs.compare_candidates, candidate_fits=rows)
    actual = [(row.cv_mean, row.cv_std, row.test_rank) for row in comparison_rows]
    assert actual == [
        (0.75, 0.25, 3),
        (None, None, 2),
        (None, None, None),
        (0.25, 0.0, 1),
    ]


def test_vocabulary_builds_bigrams_after_stop_word_removal(answer):
    texts = [("Step the DRUG", "step"), ("drug", "x"), ("ignored", "N/A")]
    codes = [
        (record_id, "Alder", "North", "ST", *fields, COVERED)
        for record_id, fields in enumerate(texts)
    ]
    idf = math.log(3 / 2) + 1
    assert_same_rows(
        answer(features.top_vocabulary, labelled_codes=codes, stop_words=[("the",)]),
        [
            ("drug", 0, 2, 2, 1.0),
            ("drug step", 1, 1, 1, idf),
            ("step", 2, 2, 1, idf),
            ("step drug", 3, 1, 1, idf),
        ],
    )


def test_phrases_match_literally_and_within_one_column(answer):
    texts = [
        ("Prior approval", "$0 copay"),
        ("prior", "approval2 copay"),
        ("c.pay", None),
    ]
    codes = [
        (record_id, None, None, None, *fields, None, None, None, START)
        for record_id, fields in enumerate(texts)
    ]
    phrases = [
        ("PA", " Prior Approval"),
        ("PA", "approval"),
        ("COST", "$0"),
        ("COST", "c.pay"),
    ]
    assert answer(
        labelling.custom_phrase_flags, raw_codes=codes, rule_phrases=phrases
    ) == [
        (0, "COST", ["$0"]),
        (0, "PA", ["approval", "prior approval"]),
        (2, "COST", ["c.pay"]),
    ]
