"""Queries that apply the latest model in ``saved_models``."""

from pyspark.sql import DataFrame, SparkSession

from planlabel.jobs import evaluation
from planlabel.jobs import scoring as jobs
from planlabel.models.saved import TableModel, load_model
from planlabel.operators import scoring
from planlabel.sources.scratch import create_scratch_folder, temporary_tables
from planlabel.sources.tables import (
    create_local_dataframe,
    read_repartitioned_table,
    read_table,
    table_path,
)

_PREDICTION_CHANGES_SCHEMA = (
    "old_prediction string, new_prediction string, requests bigint, old_mean_probability double, "
    "new_mean_probability double"
)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned_table(spark, data_dir, "score_requests")


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_batches")


@temporary_tables()
def _evaluate(spark: SparkSession, data_dir: str) -> evaluation.Evaluation:
    labelled_path = table_path(data_dir, "labelled_codes")
    return evaluation.evaluate(
        spark,
        load_model(spark, data_dir),
        labelled_path,
        create_scratch_folder(spark, "reports"),
    )


def apply_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request as a sparse vector in the saved model's feature space."""
    vectors_df = load_model(spark, data_dir).space.with_vectors(
        _read_requests(spark, data_dir)
    )
    return vectors_df.select("request_id", "slots", "slot_values")


def unseen_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests with unseen categories or no in-vocabulary terms, per month."""
    return scoring.unseen_inputs(
        _read_requests(spark, data_dir), load_model(spark, data_dir).space
    )


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests, write a JSON document for each, and return the nested results."""
    model = load_model(spark, data_dir)
    return jobs.score_requests(
        model, _read_requests(spark, data_dir), create_scratch_folder(spark, "answers")
    )


def score_code_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the batches, write a JSON document for each, and return one row per scored entry."""
    model = load_model(spark, data_dir)
    scored_df = jobs.score_batches(
        model, _read_batches(spark, data_dir), create_scratch_folder(spark, "answers")
    )
    return scored_df.drop("payer_name", "state_name")


def batch_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored batch as one JSON document, and return the documents."""
    model = load_model(spark, data_dir)
    return jobs.export_batch_documents(
        model, _read_batches(spark, data_dir), create_scratch_folder(spark, "documents")
    )


def batch_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the codes in each batch by predicted class."""
    return scoring.prediction_counts(
        scoring.entry_results(
            _read_batches(spark, data_dir), load_model(spark, data_dir)
        )
    )


def predict_unlabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return predicted labels for the source rows that the clean job drops."""
    codes_df = read_repartitioned_table(spark, data_dir, "raw_codes")
    return jobs.propose_labels(
        load_model(spark, data_dir), codes_df, create_scratch_folder(spark, "proposals")
    )


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between the saved model and the labelling rules, per payer."""
    codes_df = read_repartitioned_table(spark, data_dir, "raw_codes")
    return scoring.agreement_with_rules(codes_df, load_model(spark, data_dir))


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the two latest saved models. The result is empty if fewer than two exist."""
    match TableModel.load_newest(spark, data_dir, count=2):
        case [new_model, old_model]:
            return scoring.prediction_changes(
                _read_requests(spark, data_dir), old_model, new_model
            )
        case _:
            return create_local_dataframe(spark, [], _PREDICTION_CHANGES_SCHEMA)


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the labelled codes, and return its accuracies and fit status."""
    return _evaluate(spark, data_dir).summary


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the labelled codes, and return the report with one row per metric."""
    return _evaluate(spark, data_dir).figures
