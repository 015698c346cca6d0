"""Test gradient boosting on sparse rows for parity with MLlib and training cost. All vectors are synthetic."""

import uuid
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from planlabel.functions.vectors import with_ml_vector
from planlabel.models import boosting
from planlabel.models.boosting import GradientBoostingEstimator
from planlabel.models.matrix import FINAL_TRIAL, Examples
from planlabel.sources.scratch import get_shared_folder
from planlabel.sources.tables import create_local_dataframe

WIDTH = 12


def make_synthetic_examples(spark, class_count: int) -> Examples:
    rng = np.random.default_rng(0)
    vectors = rng.random((900, WIDTH)) * (
        rng.random((900, WIDTH)) < np.linspace(0.1, 0.7, WIDTH)
    )
    labels = (
        vectors @ rng.normal(size=(WIDTH, class_count))
        + rng.normal(size=(900, class_count))
    ).argmax(axis=1)
    rows = [
        (
            FINAL_TRIAL,
            int(label),
            key,
            vector.nonzero()[0].tolist(),
            vector[vector > 0].tolist(),
        )
        for key, (label, vector) in enumerate(zip(labels, vectors, strict=True))
    ]
    schema = "trial int, label int, example_key bigint, slots array<int>, slot_values array<double>"
    sizes = {FINAL_TRIAL: dict(enumerate(np.bincount(labels).tolist()))}
    get_shared_folder(spark)
    return Examples(
        with_ml_vector(create_local_dataframe(spark, rows, schema), WIDTH),
        sizes,
        class_count,
        WIDTH,
    )


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def test_model_matches_mllib_gbt_classifier(spark):
    examples = make_synthetic_examples(spark, 3)
    actual = (
        GradientBoostingEstimator(stages=22, min_leaf_rows=20)
        .fit(examples, seed=42)[FINAL_TRIAL]
        .models[1]
    )
    train_df = (
        examples.of_trial(FINAL_TRIAL)
        .selectExpr("double(label = 1) AS label", "features")
        .checkpoint()
    )
    expected = GBTClassifier(
        maxIter=22, maxDepth=4, subsamplingRate=0.8, minInstancesPerNode=20, seed=42
    ).fit(train_df)
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    for vector in [Vectors.zeros(WIDTH), *(row.features for row in train_df.take(50))]:
        expected_probabilities = expected.predictProbability(vector).toArray()
        assert actual.predictProbability(vector).toArray() == pytest.approx(
            expected_probabilities
        )


def test_each_tree_level_takes_one_pass_for_all_classes(spark):
    examples = make_synthetic_examples(spark, 5)
    one_stage_jobs = count_spark_jobs(
        spark, lambda: GradientBoostingEstimator(stages=1).fit(examples, seed=42)
    )
    three_stage_jobs = count_spark_jobs(
        spark, lambda: GradientBoostingEstimator(stages=3).fit(examples, seed=42)
    )
    assert 0 < three_stage_jobs - one_stage_jobs <= 3 * GradientBoostingEstimator.depth


def test_trees_are_independent_of_task_count(spark, monkeypatch):
    def fit_trees(num_tasks: int) -> list[str]:
        monkeypatch.setattr(boosting, "task_count", lambda *_, **__: num_tasks)
        return [
            model.toDebugString
            for model in GradientBoostingEstimator(stages=2)
            .fit(examples, seed=42)[FINAL_TRIAL]
            .models
        ]

    examples = make_synthetic_examples(spark, 2)
    assert fit_trees(1) == fit_trees(5)
