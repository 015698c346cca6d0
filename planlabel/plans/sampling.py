"""Queries that split the training set and balance its classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.models.matrix import FINAL_TRIAL
from planlabel.models.studies import fold_roles
from planlabel.operators import labelling
from planlabel.operators.neighbours import nearest_neighbours
from planlabel.operators.splits import with_split
from planlabel.plans.inputs import build_training_matrix
from planlabel.schema import STATUS
from planlabel.settings import UNBOUNDED, UNSPLIT
from planlabel.sources.scratch import materialized
from planlabel.sources.tables import read_table


def _split_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    training_df = labelling.filter_training_records(
        read_table(spark, data_dir, "labelled_codes")
    )
    return with_split(training_df.select("record_id", STATUS), STATUS).drop("is_fitted")


@materialized
def _find_minority_neighbours(
    spark: SparkSession, data_dir: str, exact: bool
) -> DataFrame:
    matrix = build_training_matrix(spark, data_dir, UNSPLIT)
    class_sizes = matrix.class_sizes()
    minority_labels = [
        label for label, size in class_sizes.items() if size < max(class_sizes.values())
    ]
    minority_df = matrix.rows.filter(
        F.col("label").isin(minority_labels)
    ).withColumnRenamed("label", "pool")
    return (
        nearest_neighbours(
            minority_df, matrix.settings.neighbours, exact, matrix.settings.seed
        )
        .select("record_id", "pool", F.posexplode("neighbours"))
        .select(
            "record_id",
            F.expr("pos + 1 AS neighbour_rank"),
            matrix.class_name("pool").alias(STATUS),
            "col.neighbour_id",
            "col.squared_distance",
        )
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training record to a subset, holding out 20% of each class as ``test``."""
    return _split_training_set(spark, data_dir).drop("fold")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training record to a cross-validation fold. Test records get a null fold."""
    return _split_training_set(spark, data_dir).drop("subset")


def class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest same-class neighbours of each minority-class record."""
    return _find_minority_neighbours(spark, data_dir, exact=True)


def class_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``class_neighbours`` without an all-pairs search in large groups. May miss some neighbours."""
    return _find_minority_neighbours(spark, data_dir, exact=False)


@materialized
def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training vectors, oversampled with SMOTE until all classes are the same size."""
    matrix = build_training_matrix(spark, data_dir, UNSPLIT)
    synthetic_df = matrix.synthetic_records([FINAL_TRIAL])
    return matrix.rows.unionByName(synthetic_df, allowMissingColumns=True).select(
        matrix.class_name().alias(STATUS),
        F.isnotnull("draw").alias("synthetic"),
        "record_id",
        "neighbour_id",
        "fraction",
        "slots",
        "slot_values",
    )


@materialized
def smote_within_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five balanced cross-validation sets, excluding validation and test rows from SMOTE to avoid leakage."""
    return fold_roles(build_training_matrix(spark, data_dir, UNBOUNDED))
