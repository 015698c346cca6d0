"""Test the random forest on sparse rows: splits, bootstrap sampling and memory use. All vectors are synthetic."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from planlabel.functions.vectors import with_ml_vector
from planlabel.models import forest
from planlabel.models.forest import RandomForestEstimator
from planlabel.models.matrix import FINAL_TRIAL
from tests.test_boosting import make_synthetic_examples


def test_single_tree_without_subsampling_matches_mllib(spark, monkeypatch):
    examples = make_synthetic_examples(spark, 3)
    # With only two features, both are split candidates. A uniform value fixed at 0.5 samples each row exactly once.
    two_feature_df = examples.rows.selectExpr(
        *("trial", "label", "example_key"),
        "transform(filter(slots, slot -> slot >= 10), slot -> slot - 10) AS slots",
        "filter(slot_values, (value, index) -> slots[index] >= 10) AS slot_values",
    )
    two_feature_examples = replace(
        examples, rows=with_ml_vector(two_feature_df, 2), feature_count=2
    )
    monkeypatch.setattr(forest, "uniform", lambda *_: F.lit(0.5))
    monkeypatch.setattr(forest, "_ROWS_PER_TASK", 300)
    actual = (
        RandomForestEstimator(trees=1, depth=3)
        .fit(two_feature_examples, seed=42)[FINAL_TRIAL]
        .model
    )
    expected = DecisionTreeClassifier(maxDepth=3).fit(
        two_feature_examples.for_mllib(FINAL_TRIAL)
    )
    vectors = [row.features for row in two_feature_examples.rows.take(100)]
    assert actual.trees[0].depth == 3
    assert list(map(actual.predict, vectors)) == list(map(expected.predict, vectors))


def test_training_blocks_use_sparse_storage_and_bootstrap_sampling(spark, monkeypatch):
    def grow_spy(estimator, blocks, *args):
        captured_blocks.extend(blocks.collect())
        return original_grow(estimator, blocks, *args)

    original_grow = RandomForestEstimator._grow
    captured_blocks = []
    monkeypatch.setattr(RandomForestEstimator, "_grow", grow_spy)
    model = (
        RandomForestEstimator(trees=20, depth=2)
        .fit(replace(make_synthetic_examples(spark, 3), feature_count=10_000), 42)[
            FINAL_TRIAL
        ]
        .model
    )
    (block,) = captured_blocks
    assert (model.getNumTrees, model.numFeatures, model.numClasses) == (20, 10_000, 3)
    assert len(pickle.dumps(block)) < 50 * len(block.labels)
    assert (block.drawn.mean(), (block.drawn == 0).mean()) == pytest.approx(
        (1, 1 / np.e), abs=0.03
    )
    assert len(np.unique(block.drawn, axis=0)) == 20
