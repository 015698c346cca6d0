"""Test that the SVM solver matches MLlib's objective value using fewer Spark jobs."""

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors

from planlabel.models.classifier import SparseRows
from planlabel.models.matrix import FINAL_TRIAL
from planlabel.models.svm import KernelSvmEstimator
from tests.test_boosting import count_spark_jobs, make_synthetic_examples


@pytest.mark.parametrize("source", ["made up", "sample"])
def test_hinge_objective_matches_mllib_with_fewer_spark_jobs(spark, request, source):
    if source == "sample":
        examples = request.getfixturevalue("sample_matrix").real_examples([FINAL_TRIAL])
    else:
        examples = make_synthetic_examples(spark, 3)
    models = {}
    job_count = count_spark_jobs(
        spark, lambda: models.update(KernelSvmEstimator().fit(examples, seed=42))
    )
    svm_model = models[FINAL_TRIAL]

    (batch,) = examples.rows.drop("features").toArrow().combine_chunks().to_batches()
    kernel_features = svm_model.apply(
        SparseRows.from_arrow(batch["slots"], batch["slot_values"])
    )
    features = kernel_features.columns(np.arange(svm_model.width))
    class_masks = batch["label"].to_numpy() == np.arange(examples.class_count)[:, None]
    # Give each class its own feature block so that a single binary fit solves all one-vs-rest problems.
    stacked_rows = [
        (
            float(is_positive),
            Vectors.sparse(
                svm_model.weights.size,
                row.nonzero()[0] + label * svm_model.width,
                row[row != 0],
            ),
        )
        for label, mask in enumerate(class_masks)
        for is_positive, row in zip(mask, features.T, strict=True)
    ]
    stacked_df = (
        spark.createDataFrame(stacked_rows, ["label", "features"])
        .coalesce(1)
        .checkpoint()
    )
    reg_param = 1 / (KernelSvmEstimator.c * len(stacked_rows))
    mllib_svc = LinearSVC(
        regParam=reg_param,
        standardization=False,
        fitIntercept=False,
        maxIter=1000,
        tol=1e-4,
    )
    mllib_job_count = count_spark_jobs(
        spark, lambda: models.update(mllib=mllib_svc.fit(stacked_df))
    )

    def compute_objective(weights: np.ndarray) -> float:
        losses = np.maximum(
            0,
            1
            - np.where(class_masks, 1, -1)
            * (weights.reshape(svm_model.weights.shape) @ features),
        )
        return KernelSvmEstimator.c * losses.sum() + (weights**2).sum() / 2

    assert compute_objective(svm_model.weights) <= 1.002 * compute_objective(
        models["mllib"].coefficients.toArray()
    )
    assert job_count < mllib_job_count
