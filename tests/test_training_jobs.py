"""Tests for the training job, its pipeline, and the run tracking and model registry tables."""

import re
import statistics
from pathlib import Path

import pytest
from planlabel.jobs.tracking import ModelRegistry, RunTracker
from planlabel.plans import inputs, runs_sql
from planlabel.schema import CONDITIONS_ST, TRAINING_CLASSES
from planlabel.settings import TrainingSettings
from planlabel.sources.tables import read_table
from tests import by_hand
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("training")


def held_out(df) -> set:
    return set(df.filter("subset = 'test'").select("record_id", "copy_no").collect())


def test_features_can_be_fitted_on_train_subset_only(spark, sample_dir, sample_matrix):
    matrix = inputs.build_training_matrix(
        spark, sample_dir, TrainingSettings(features_from_train_only=True)
    )
    train_slots_df = (
        matrix.rows.filter("subset = 'train'").selectExpr("explode(slots)").distinct()
    )
    assert train_slots_df.count() == matrix.space.size < sample_matrix.space.size


def acronym_agreement_rate(predictions: list[tuple[str, str]]) -> float:
    label_pairs = [
        (by_hand.token_class(acronym), prediction)
        for acronym, prediction in predictions
    ]
    return statistics.mean(
        expected == prediction for expected, prediction in label_pairs if expected
    )


def test_logging_runs_again_does_not_create_duplicates(spark, handmade_dir, tmp_path):
    fits_df = read_table(spark, handmade_dir, "candidate_fits")
    tracker = RunTracker(spark, str(tmp_path))
    tracker.log(fits_df.filter("run_id < 4"))
    tracker.log(fits_df)
    assert_same_rows(
        tracker.entries(), run_sql(runs_sql.TRACK_TRAINING_RUNS, handmade_dir)
    )


def test_registering_again_adds_only_new_runs_and_preserves_versions(
    spark, handmade_dir, tmp_path
):
    fits_df = read_table(spark, handmade_dir, "candidate_fits")
    registry = ModelRegistry(spark, str(tmp_path))
    for batch_df in (fits_df.filter("run_id = 1"), fits_df):
        registry.adopt(read_table(spark, handmade_dir, "saved_models"))
        registry.register(batch_df)
    versions = registry.versions().select("model_version", "run_id").collect()
    assert sorted(versions) == [(2, None), (7, None), (8, 1), (9, 4), (10, 5), (11, 3)]
