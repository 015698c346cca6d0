"""An RBF-kernel support vector classifier: an explicit kernel feature map followed by a linear SVM.

An exact kernel SVM evaluates every pair of rows. With ``t = 2 * gamma * x.y``, the kernel factors into::

    exp(-gamma * |x - y|^2) = exp(-gamma * |x|^2) * exp(-gamma * |y|^2) * (1 + t + (exp(t) - 1 - t))

The terms ``1 + t`` have an exact feature map that preserves sparsity. Only the remainder is approximated, from a
few landmark rows (the Nystroem method; Williams and Seeger, 2001).
"""

import operator
from collections import Counter
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.models.blocks import BLOCK_STORAGE, as_blocks, merge_depth
from planlabel.models.classifier import (
    ArrayClassifier,
    CandidateEstimator,
    Classifier,
    SparseRows,
)
from planlabel.models.hinge import LabelledRows, minimize_hinge
from planlabel.models.matrix import Examples
from planlabel.models.solvers import SOLVERS_AT_ONCE, log_convergence
from planlabel.runtime import task_count
from planlabel.sources.scratch import ship_package
from planlabel.sources.tables import create_local_dataframe

# The intercept is the weight of a constant feature. A large constant leaves it almost unpenalized.
_INTERCEPT_FEATURE = 10.0
_ROWS_PER_TASK = 70_000


def _exp_remainder(t: np.ndarray) -> np.ndarray:
    return np.expm1(t) - t


@dataclass(frozen=True)
class KernelMap:
    """A feature map whose dot products approximate the RBF kernel."""

    gamma: float
    feature_count: int
    landmark_slots: np.ndarray
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def learn(
        cls, df: DataFrame, feature_count: int, landmark_count: int
    ) -> "KernelMap":
        """Set ``gamma`` to 1 / (feature count * variance of all entries), and sample the landmarks."""
        mean_sum, mean_squared_norm = df.selectExpr(
            "avg(aggregate(slot_values, 0D, (sum, value) -> sum + value))",
            "avg(aggregate(slot_values, 0D, (sum, value) -> sum + value * value))",
        ).first()
        scaled_variance = mean_squared_norm - mean_sum**2 / feature_count
        gamma = 1 / scaled_variance if scaled_variance > 1e-12 else 1.0

        sample = (
            df.orderBy("example_key")
            .limit(landmark_count)
            .select("slots", "slot_values")
            .toArrow()
        )
        batch = SparseRows.from_arrow(
            *(column.combine_chunks() for column in sample.columns)
        )
        slots = np.unique(batch.slots)
        landmarks = batch.columns(slots).T
        eigvals, eigvecs = np.linalg.eigh(
            _exp_remainder(2 * gamma * landmarks @ landmarks.T)
        )
        rank_mask = eigvals > 1e-9 * eigvals.max()
        return cls(
            gamma,
            feature_count,
            slots,
            landmarks,
            (eigvecs[:, rank_mask] / eigvals[rank_mask] ** 0.5).T,
        )

    @property
    def width(self) -> int:
        """The number of mapped features."""
        return int(self.feature_count) + len(self.whitening) + 2

    def parts(self, batch: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the rescaled sparse values and each row's dense features: remainder, constant term and intercept."""
        scale = np.exp(
            -self.gamma * np.bincount(batch.rows, batch.values**2, batch.count)
        )
        dot_products = self.landmarks @ batch.columns(self.landmark_slots)
        remainder = self.whitening @ _exp_remainder(2 * self.gamma * dot_products)
        dense_features = np.vstack(
            [remainder * scale, scale, np.full(batch.count, _INTERCEPT_FEATURE)]
        ).T
        return (
            batch.values * scale[batch.rows] * (2 * self.gamma) ** 0.5,
            dense_features,
        )

    def apply(self, batch: SparseRows) -> SparseRows:
        """Return the mapped vectors: rescaled input features, then the remainder, constant term and intercept."""
        rescaled, dense_features = self.parts(batch)
        rows = np.concatenate(
            [batch.rows, np.arange(batch.count).repeat(dense_features.shape[1])]
        )
        slots = np.concatenate(
            [
                batch.slots,
                np.tile(np.arange(self.feature_count, self.width), batch.count),
            ]
        )
        values = np.concatenate([rescaled, dense_features.ravel()])
        order = np.argsort(rows, kind="stable")
        return SparseRows(
            batch.lengths + dense_features.shape[1], slots[order], values[order]
        )


@dataclass(frozen=True)
class KernelSvmClassifier(KernelMap, ArrayClassifier):
    """A fitted SVM with one row of ``weights`` per class. ``sigmoid`` (slope, offset) maps margins to probabilities."""

    weights: np.ndarray
    sigmoid: np.ndarray

    def probabilities(self, batch: SparseRows) -> np.ndarray:
        mapped = self.apply(batch)
        margins = np.array(
            [
                np.bincount(
                    mapped.rows, mapped.values * weights[mapped.slots], batch.count
                )
                for weights in self.weights
            ]
        )
        slope, offset = self.sigmoid
        # Round the margins: floating-point error in matrix products varies by batch, and equal vectors must score equally.
        scores = np.exp(-np.logaddexp(0, -(slope * margins.round(9) + offset)))
        return scores / scores.sum(axis=0)


def _apply_kernel_map(batch: pa.RecordBatch, kernel: KernelMap) -> LabelledRows:
    """Apply the kernel map to labelled vectors, using compact dtypes because every iteration reads the result."""
    vectors = SparseRows.from_arrow(batch["slots"], batch["slot_values"])
    rescaled, dense_features = kernel.parts(vectors)
    slots = pa.ListArray.from_arrays(
        vectors.offsets, vectors.slots.astype(np.min_scalar_type(kernel.width))
    )
    values = pa.ListArray.from_arrays(vectors.offsets, rescaled.astype(np.float32))
    return LabelledRows(
        batch["label"].to_numpy(),
        slots,
        values,
        np.ascontiguousarray(dense_features, np.float32),
    )


def _fit_sigmoid(
    spark: SparkSession, blocks: RDD[LabelledRows], weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling (1999) on counts of rounded margins. All classes share one sigmoid to preserve margin order."""

    def count_margins(block: LabelledRows) -> Counter:
        counts = Counter()
        for label, margins in enumerate(block.margins(weights)):
            counts.update(
                zip(
                    (block.labels == label).tolist(),
                    margins.round(2).tolist(),
                    strict=True,
                )
            )
        return counts

    margin_counts = blocks.map(count_margins).treeReduce(
        operator.add, merge_depth(blocks)
    )
    rows = [
        (float(is_positive), margin, count)
        for (is_positive, margin), count in sorted(margin_counts.items())
    ]
    counts_df = create_local_dataframe(
        spark, rows, "label double, margin double, count bigint"
    ).coalesce(1)
    train_df = counts_df.withColumn(
        "features", array_to_vector(F.array("margin"))
    ).checkpoint()
    model = LogisticRegression(
        family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
    ).fit(train_df)
    return np.array([max(model.coefficients[0], 1e-3), model.intercept])


@dataclass(frozen=True)
class KernelSvmEstimator(CandidateEstimator):
    """Minimizes ``c * summed hinge loss + squared weights / 2`` for each class (one-vs-rest)."""

    name = "SVM"
    c: float = 0.5
    landmarks: int = 64
    max_iterations: int = 1000
    tolerance: float = 1e-4

    def fit_trials(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        ship_package(examples.spark)
        return replace(examples, rows_per_task=_ROWS_PER_TASK).for_each_trial(
            self._fit, SOLVERS_AT_ONCE
        )

    def _fit(self, examples: Examples, trial: int) -> KernelSvmClassifier:
        train_df = examples.of_trial(trial).drop("features").checkpoint()
        kernel = KernelMap.learn(train_df, examples.feature_count, self.landmarks)
        num_tasks = task_count(
            examples.spark,
            examples.count(trial),
            _ROWS_PER_TASK,
            most_per_task=4 * _ROWS_PER_TASK,
        )
        blocks = (
            as_blocks(train_df, partial(_apply_kernel_map, kernel=kernel))
            .coalesce(num_tasks)
            .persist(BLOCK_STORAGE)
        )
        try:
            weights, iterations = minimize_hinge(
                blocks,
                examples.class_count,
                kernel.width,
                self.c,
                self.max_iterations,
                self.tolerance,
            )
            sigmoid = _fit_sigmoid(examples.spark, blocks, weights)
        finally:
            blocks.unpersist()
        log_convergence(self.name, iterations, self.max_iterations)
        return KernelSvmClassifier(**asdict(kernel), weights=weights, sigmoid=sigmoid)
