"""Queries over the historical training runs in ``candidate_fits``."""

from pyspark.sql import DataFrame, SparkSession

from planlabel.jobs.tracking import ModelRegistry, RunTracker
from planlabel.operators import candidates
from planlabel.sources.scratch import create_scratch_folder
from planlabel.sources.tables import read_table


def _read_candidate_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_fits")


def compare_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's candidates by CV mean and standard deviation, test accuracy, fit time and rank."""
    return candidates.with_fold_summary(
        candidates.with_test_rank(_read_candidate_fits(spark, data_dir))
    ).select(
        "fit_id",
        "run_id",
        "model_name",
        "cv_mean",
        "cv_std",
        "test_accuracy",
        "fit_seconds",
        "test_rank",
    )


def select_best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model with its accuracy gaps and fit status."""
    return candidates.winners(_read_candidate_fits(spark, data_dir)).select(
        "run_id",
        "fit_id",
        "model_name",
        "train_accuracy",
        "test_accuracy",
        "cv_mean",
        "train_test_gap",
        "train_cv_gap",
        "fit_status",
    )


def track_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the training runs to the tracking tables and return the logged entries."""
    tracker = RunTracker(spark, create_scratch_folder(spark, "tracking"))
    tracker.log(_read_candidate_fits(spark, data_dir))
    return tracker.entries()


def register_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the saved models into the registry, register each run's best model and return all versions."""
    registry = ModelRegistry(spark, create_scratch_folder(spark, "tracking"))
    registry.adopt(read_table(spark, data_dir, "saved_models"))
    registry.register(_read_candidate_fits(spark, data_dir))
    return registry.versions().drop("model_path")
