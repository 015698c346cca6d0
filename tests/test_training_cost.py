"""Tests for optimizations that speed up training without subsampling. All vectors are synthetic."""

import gc
import threading
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from planlabel.models import boosting
from planlabel.models.boosting import GradientBoostingEstimator
from planlabel.models.classifier import CandidateEstimator, ConstantClassifier
from planlabel.models.matrix import FINAL_TRIAL, TrainingMatrix
from planlabel.operators.splits import with_split
from planlabel.plans import inputs
from tests.test_boosting import make_synthetic_examples


@dataclass(frozen=True)
class BarrierCandidate(CandidateEstimator):
    """Stub estimator that blocks on a barrier until all other candidates have started fitting."""

    name: str
    meeting: threading.Barrier

    def fit_trials(self, examples, seed):
        self.meeting.wait()
        return {
            FINAL_TRIAL: ConstantClassifier(
                np.full(examples.class_count, 1 / examples.class_count)
            )
        }


def test_boosting_caches_deserialized_blocks_and_excludes_libraries_from_gc(
    spark, monkeypatch
):
    def spy_grow(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_grow(blocks.map(record_gc_tracking), *args)

    def record_gc_tracking(block):
        gc_tracked_count.add(int(any(obj is vars(np) for obj in gc.get_objects())))
        return block

    original_grow = boosting.grow
    storage_levels = []
    gc_tracked_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(boosting, "grow", spy_grow)
    GradientBoostingEstimator(stages=2).fit(make_synthetic_examples(spark, 2), seed=42)
    assert [level.deserialized for level in storage_levels] == [True, True]
    assert gc_tracked_count.value == 0


def test_stored_vectors_are_exact_and_avoid_json_serialization(
    spark, handmade_dir, monkeypatch
):
    monkeypatch.delattr("pyspark.sql.functions.to_json")
    examples = inputs.build_training_matrix(spark, handmade_dir).balanced_examples(
        [FINAL_TRIAL]
    )
    rows = examples.rows.collect()
    assert len(rows) == examples.count(FINAL_TRIAL)
    assert all(
        row.features
        == Vectors.sparse(examples.feature_count, row.slots, row.slot_values)
        for row in rows
    )


def count_fit_records_for_large_class(query, spark, data_dir, monkeypatch) -> int:
    """Return how many records of a 150,000-record class the query would use for fitting."""

    def capture_settings(records_df, stop_words, settings):
        raise InterruptedError(settings)

    monkeypatch.setattr(TrainingMatrix, "build", capture_settings)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, data_dir)
    records_df = spark.range(150_000).selectExpr("id AS record_id", "0 AS label")
    return (
        with_split(records_df, "label", settings=exc_info.value.args[0])
        .filter("is_fitted")
        .count()
    )
