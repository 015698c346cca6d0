"""Queries over the logged predictions in ``prediction_log``."""

from pyspark.sql import DataFrame, SparkSession

from planlabel import schema
from planlabel.operators import metrics
from planlabel.sources.tables import read_table

BY_EVALUATION = ("evaluation_id",)
MATRIX_COLUMNS = {
    schema.CONDITIONS: "as_conditions",
    schema.CONDITIONS_PA: "as_pa",
    schema.CONDITIONS_ST: "as_st",
    schema.COVERED: "as_covered",
    schema.NOT_COVERED: "as_not_covered",
}


def _read_held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.held_out_predictions(read_table(spark, data_dir, "prediction_log"))


def _held_out_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_cells(
        _read_held_out_predictions(spark, data_dir), BY_EVALUATION
    )


def accuracy_by_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train accuracy, test accuracy and the gap between them for each evaluation."""
    counts_df = metrics.count_cells(
        read_table(spark, data_dir, "prediction_log"), [*BY_EVALUATION, "subset"]
    )
    return metrics.accuracies(counts_df, BY_EVALUATION)


def diagnose_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fit status, reasons and recommendations for evaluations with both train and test accuracy."""
    accuracy_df = accuracy_by_evaluation(spark, data_dir).filter(
        "train_test_gap IS NOT NULL"
    )
    return metrics.with_diagnosis(
        accuracy_df.drop("skipped_rows", "train_rows", "test_rows")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-class confusion matrix for each evaluation's test set."""
    return metrics.confusion_matrix(
        _read_held_out_predictions(spark, data_dir), BY_EVALUATION, MATRIX_COLUMNS
    )


def observed_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation's test confusion matrix over its observed labels, with one row per cell."""
    return metrics.observed_cells(
        _held_out_confusion_counts(spark, data_dir), BY_EVALUATION
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each evaluation's per-class precision, recall, F1 and support, plus averages and accuracy."""
    return metrics.classification_report(
        _held_out_confusion_counts(spark, data_dir), BY_EVALUATION
    )


def class_metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation's per-class scores in long format, with sanitized metric names."""
    metrics_df = metrics.report_measures(
        classification_report(spark, data_dir), BY_EVALUATION
    )
    return metrics_df.select(*BY_EVALUATION, "label", "metric_name", "metric_value")


def confidence_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and accuracy of test predictions per evaluation and confidence bucket."""
    return metrics.confidence_levels(
        _read_held_out_predictions(spark, data_dir), BY_EVALUATION
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence quantiles for correct and incorrect predictions per class, across evaluations."""
    return metrics.confidence_quantiles(_read_held_out_predictions(spark, data_dir))
