"""Input loaders shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from planlabel.models.matrix import TrainingMatrix
from planlabel.operators import labelling
from planlabel.settings import DEFAULTS, TrainingSettings
from planlabel.sources.tables import (
    read_repartitioned_table,
    read_stop_words,
    table_path,
)


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop words to exclude from text features."""
    return read_stop_words(spark, table_path(data_dir, "stop_words"))


def read_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training records from ``labelled_codes``."""
    return labelling.filter_training_records(
        read_repartitioned_table(spark, data_dir, "labelled_codes")
    )


def build_training_matrix(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULTS
) -> TrainingMatrix:
    """Build the training set's feature vectors with their train/test split."""
    return TrainingMatrix.build(
        read_training_set(spark, data_dir), stop_words(spark, data_dir), settings
    )
