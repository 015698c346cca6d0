"""Test the four candidate classifiers: missing classes, kernel approximation, convergence and parallelism."""

import statistics
import threading
from dataclasses import replace

import numpy as np
import pytest
from planlabel.models.boosting import GradientBoostingEstimator
from planlabel.models.classifier import SparseRows
from planlabel.models.forest import RandomForestEstimator
from planlabel.models.logistic import Logistic
from planlabel.models.matrix import FINAL_TRIAL
from planlabel.models.svm import KernelMap, KernelSvmEstimator
from planlabel.sources.tables import read_table
from tests import by_hand
from tests.comparing import collect_rows

MIN_ACCURACY = {
    "Random Forest": 0.80,
    "Gradient Boosting": 0.90,
    "SVM": 0.85,
    "Logistic Regression": 0.90,
}
FAST_CANDIDATES = (
    RandomForestEstimator(trees=5),
    GradientBoostingEstimator(stages=3),
    KernelSvmEstimator(max_iterations=10),
    Logistic(max_iterations=10),
)


@pytest.mark.parametrize(
    "candidate", FAST_CANDIDATES, ids=lambda candidate: candidate.name
)
def test_trials_with_missing_classes_return_probabilities_for_all_classes(
    handmade_matrix, candidate
):
    examples = handmade_matrix.real_examples([0, 1, 2])
    labels_by_trial = {0: (0, 2), 1: (3,), 2: ()}
    filtered_examples = replace(
        examples,
        rows=examples.rows.filter(
            "trial = 0 AND label IN (0, 2) OR trial = 1 AND label = 3"
        ),
        sizes={
            trial: {label: examples.sizes[trial][label] for label in labels}
            for trial, labels in labels_by_trial.items()
        },
    )
    for trial, classifier in candidate.fit(filtered_examples, seed=42).items():
        probabilities = np.array(
            [
                row.probabilities
                for row in classifier.with_probabilities(handmade_matrix.rows).collect()
            ]
        )
        assert probabilities.shape[1] == 5 and np.allclose(probabilities.sum(axis=1), 1)
        assert set(probabilities.argmax(axis=1)) == set(labels_by_trial[trial] or [0])


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def test_kernel_map_approximates_rbf_kernel(sample_matrix):
    examples = sample_matrix.real_examples([FINAL_TRIAL])
    kernel = KernelMap.learn(
        examples.rows, examples.feature_count, KernelSvmEstimator.landmarks
    )
    gamma = 1 / (
        examples.feature_count
        * by_hand.to_dense_matrix(
            collect_rows(examples.rows), examples.feature_count
        ).var()
    )
    assert kernel.gamma == pytest.approx(gamma)

    test_batch = (
        sample_matrix.rows.filter("subset = 'test'")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    mapped = kernel.apply(
        SparseRows.from_arrow(test_batch["slots"], test_batch["slot_values"])
    )
    features = mapped.columns(np.arange(kernel.width - 1))
    vectors = by_hand.to_dense_matrix(test_batch.to_pylist())
    gram_matrix = vectors @ vectors.T
    exact_kernel = np.exp(
        -gamma
        * (gram_matrix.diagonal()[:, None] + gram_matrix.diagonal() - 2 * gram_matrix)
    )
    assert (
        np.abs(features.T @ features - exact_kernel).mean() < 0.03 * exact_kernel.mean()
    )


def test_logistic_retains_low_weight_terms_and_converges(handmade_matrix):
    examples = handmade_matrix.real_examples([FINAL_TRIAL])
    feature_sums = by_hand.to_dense_matrix(
        collect_rows(examples.rows), examples.feature_count
    ).sum(axis=0)
    assert feature_sums[feature_sums > 0].min() < 1e-3
    model = Logistic(max_iterations=100).fit(examples, seed=42)[FINAL_TRIAL].model
    assert model.summary.totalIterations < 100
    assert np.array_equal(
        model.coefficientMatrix.toArray().any(axis=0), feature_sums > 0
    )


def test_svm_logs_convergence_status(handmade_matrix, caplog):
    caplog.set_level("INFO", "planlabel")
    for candidate in (KernelSvmEstimator(), KernelSvmEstimator(max_iterations=2)):
        candidate.fit(handmade_matrix.real_examples([FINAL_TRIAL]), seed=42)
    assert (
        "SVM converged after" in caplog.text
        and "SVM did not converge in 2 iterations" in caplog.text
    )


def test_logistic_partition_count_grows_sublinearly_with_row_count(
    handmade_matrix, monkeypatch
):
    def count_partitions(num_rows: int) -> int:
        examples = replace(
            handmade_matrix.real_examples([FINAL_TRIAL]),
            sizes={FINAL_TRIAL: {0: num_rows // 2, 1: num_rows // 2}},
        )
        return Logistic().fit(examples, seed=42)[FINAL_TRIAL]

    monkeypatch.setattr(
        Logistic,
        "_fit",
        lambda _, examples, trial: examples.of_trial(trial).rdd.getNumPartitions(),
    )
    assert [
        count_partitions(num_rows)
        for num_rows in (24_000, 240_000, 2_400_000, 24_000_000)
    ] == [3, 24, 24, 48]


@pytest.mark.parametrize("kind", [KernelSvmEstimator, Logistic])
def test_fits_large_folds_concurrently(handmade_matrix, monkeypatch, kind):
    barrier = threading.Barrier(3, timeout=20)
    monkeypatch.setattr(kind, "_fit", lambda *_: barrier.wait())
    sizes = dict.fromkeys(range(3), {0: 5_000_000, 1: 5_000_000})
    arrival_indices = kind().fit(
        replace(handmade_matrix.real_examples(list(sizes)), sizes=sizes), seed=42
    )
    assert sorted(arrival_indices.values()) == [0, 1, 2]
