"""The training matrix and the class-balanced examples used to fit classifiers.

A *trial* is one fit of a candidate estimator. Trials 0, 1, ... hold out the corresponding fold of the train
subset for validation, and ``FINAL_TRIAL`` uses the whole train subset.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from planlabel.functions.common import ColumnOrName, complex_literal
from planlabel.functions.vectors import ml_vector_fields
from planlabel.operators import smote
from planlabel.operators.features import FeatureSpace
from planlabel.operators.identity import ORIGIN_COLUMNS, with_unique_ids, with_origin
from planlabel.operators.splits import TRAIN, with_split
from planlabel.runtime import map_concurrently
from planlabel.schema import CODE_COLUMNS, STATUS
from planlabel.settings import DEFAULTS, TrainingSettings
from planlabel.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_tables,
)

FINAL_TRIAL = -1
EXAMPLE_COLUMNS = ("trial", "label", "example_key", "slots", "slot_values", "features")
_TASKS_PER_CORE = 3


def explode_trials(df: DataFrame, trials: Sequence[int]) -> DataFrame:
    """Duplicate each row for every ``trial`` that trains on it. Test rows have a null fold and are dropped."""
    exploded_df = df.withColumn(
        "trial", F.explode(complex_literal(list(trials), "array<int>"))
    )
    return exploded_df.filter("is_fitted AND fold != trial")


@dataclass(frozen=True)
class Examples:
    """Training data for a set of trials: ``rows`` with ``EXAMPLE_COLUMNS``, and row counts by trial and label.

    ``example_key`` is a hash that identifies a row. It also serves as a deterministic source of randomness.
    """

    rows: DataFrame
    sizes: smote.ClassSizes
    class_count: int
    feature_count: int
    rows_per_task: int = 10_000

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``rows`` belongs to."""
        return self.rows.sparkSession

    def count(self, trial: int) -> int:
        """Return the number of training rows in a trial."""
        return sum(self.sizes[trial].values())

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits that saturates the cores. More would only cause cache contention."""
        max_tasks = max(map(self._task_count, self.sizes))
        return max(
            1, _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism // max_tasks
        )

    def for_each_trial[Result](
        self, fit: Callable[["Examples", int], Result], min_workers: int = 1
    ) -> dict[int, Result]:
        """Fit the trials in parallel, with a concurrency limit of at least ``min_workers``."""
        return map_concurrently(
            self.spark,
            lambda trial: fit(self, trial),
            self.sizes,
            max(min_workers, self.fits_at_once),
        )

    def _task_count(self, trial: int) -> int:
        return max(1, math.ceil(self.count(trial) / self.rows_per_task))

    def of_trial(self, trial: int) -> DataFrame:
        """Return one trial's rows, partitioned and sorted deterministically because MLlib samples per partition."""
        trial_df = self.rows.filter(f"trial = {trial}")
        return trial_df.repartition(
            self._task_count(trial), "example_key"
        ).sortWithinPartitions("example_key")

    def for_mllib(self, trial: int) -> DataFrame:
        """Return one trial's ``label`` and ``features``. The label metadata declares all classes, even absent ones.

        The DataFrame is checkpointed because MLlib serializes its lineage on every iteration.
        """
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": self.class_count}}
        label = F.col("label").cast("double").alias("label", metadata=label_metadata)
        return self.of_trial(trial).select(label, "features").checkpoint()


def _store_with_ml_vectors(df: DataFrame, size: int, folder: str) -> DataFrame:
    """Materialize ``df`` with ``features``. Reading a struct back as a vector avoids formatting and parsing numbers."""
    df.withColumn("features", ml_vector_fields(size)).write.parquet(f"{folder}/rows")
    schema = StructType([*df.schema, StructField("features", VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(f"{folder}/rows")


def _filter_train_records(records: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Return the records whose ID appears in the train subset."""
    split_df = with_split(
        with_unique_ids(materialize(records.select(*ORIGIN_COLUMNS, STATUS))),
        STATUS,
        settings=settings,
    )
    return materialize(
        records.join(split_df.filter(f"subset = '{TRAIN}'"), "given_id", "left_semi")
    )


@dataclass(frozen=True)
class TrainingMatrix:
    """A materialized training set. ``rows`` holds each record's IDs, ``label``, split and feature vector.

    ``sizes`` holds row counts by fold, label and ``is_fitted``. Test records have fold ``None``.
    """

    space: FeatureSpace
    classes: Sequence[str]
    rows: DataFrame
    sizes: Mapping[tuple[int | None, int, bool], int]
    settings: TrainingSettings

    @classmethod
    def build(
        cls,
        records: DataFrame,
        stop_words: Sequence[str],
        settings: TrainingSettings = DEFAULTS,
    ) -> "TrainingMatrix":
        """Learn features and classes from a training set, then split it after vectorizing to avoid shuffling text."""
        records = with_origin(records).select(*ORIGIN_COLUMNS, *CODE_COLUMNS)
        source_df = (
            _filter_train_records(records, settings)
            if settings.features_from_train_only
            else records
        )
        space = FeatureSpace.learn(source_df, stop_words, settings.max_terms)
        vectors_df = materialize(
            space.with_vectors(records).select(
                *ORIGIN_COLUMNS, STATUS, "slots", "slot_values"
            )
        )
        classes = sorted(
            row[STATUS] for row in vectors_df.select(STATUS).distinct().collect()
        )
        label = (F.array_position(complex_literal(classes), F.col(STATUS)) - 1).cast(
            "int"
        )
        labelled_df = with_unique_ids(
            vectors_df.withColumn("label", label).drop(STATUS)
        )
        split_df = with_split(labelled_df, "label", settings=settings)
        matrix_df = _store_with_ml_vectors(
            split_df, space.size, create_scratch_folder(split_df.sparkSession, "table")
        )
        sizes = {
            row[:3]: row["count"]
            for row in matrix_df.groupBy("fold", "label", "is_fitted").count().collect()
        }
        return cls(space, classes, matrix_df, sizes, settings)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``rows`` belongs to."""
        return self.rows.sparkSession

    @property
    def fold_trials(self) -> list[int]:
        """The cross-validation trials, one per fold."""
        return list(range(self.settings.folds))

    def class_name(self, label: ColumnOrName = "label") -> Column:
        """Map a label index to its class name."""
        return F.get(complex_literal(self.classes), label)

    def class_sizes(self, trial: int | None = None) -> dict[int, int]:
        """Count real records by label in a trial's training data, or in the whole matrix if ``trial`` is ``None``."""
        sizes = Counter()
        for (fold, label, is_fitted), count in self.sizes.items():
            if trial is None or (is_fitted and fold != trial):
                sizes[label] += count
        return dict(sizes)

    def draw_parents(self, trials: Sequence[int]) -> DataFrame:
        """Sample the SMOTE parents needed to balance each trial, using only that trial's training records."""
        sizes = {trial: self.class_sizes(trial) for trial in trials}
        return smote.draw_parents(
            explode_trials(self.rows, trials), sizes, self.settings
        )

    def synthetic_records(self, trials: Sequence[int]) -> DataFrame:
        """Return ``draw_parents`` with interpolated vectors. Only minority classes are shuffled for the join."""
        trial_sizes = map(self.class_sizes, trials)
        minority_labels = {
            label
            for sizes in trial_sizes
            for label, size in sizes.items()
            if size < max(sizes.values())
        }
        parents_df = self.rows.filter(F.col("label").isin(sorted(minority_labels)))
        return smote.with_blended_vectors(self.draw_parents(trials), parents_df)

    def real_examples(self, trials: Sequence[int]) -> Examples:
        """Return the trials' training examples without oversampling."""
        keyed_df = self.rows.withColumn(
            "example_key", F.xxhash64(F.lit(self.settings.seed), "record_id")
        )
        examples_df = explode_trials(keyed_df, trials).select(*EXAMPLE_COLUMNS)
        sizes = {trial: self.class_sizes(trial) for trial in trials}
        return Examples(examples_df, sizes, len(self.classes), self.space.size)

    def _synthetic_examples(self, trials: Sequence[int]) -> DataFrame:
        key = F.xxhash64(F.lit(self.settings.seed), "trial", "label", "draw")
        folder = create_scratch_folder(self.spark, "table")
        with temporary_tables():
            keyed_df = self.synthetic_records(trials).withColumn("example_key", key)
            return _store_with_ml_vectors(
                keyed_df.select(*EXAMPLE_COLUMNS[:-1]), self.space.size, folder
            )

    def balanced_examples(self, trials: Sequence[int]) -> Examples:
        """Return the trials' training examples with every class oversampled to the majority class size."""
        real = self.real_examples(trials)
        balanced_df = real.rows.union(self._synthetic_examples(trials))
        sizes = {
            trial: dict.fromkeys(label_counts, max(label_counts.values(), default=0))
            for trial, label_counts in real.sizes.items()
        }
        return Examples(balanced_df, sizes, real.class_count, real.feature_count)
