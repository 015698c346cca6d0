"""Base classes and shared helpers for candidate estimators and fitted classifiers."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.vectors import with_ml_vector
from planlabel.models.matrix import Examples
from planlabel.sources.scratch import ship_package
from planlabel.sources.tables import create_local_dataframe

_ARRAYS_SCHEMA = "name string, dtype string, shape array<int>, values array<double>"


class Classifier(ABC):
    """A fitted model that classifies feature vectors."""

    @abstractmethod
    def with_probabilities(self, vectors: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column with one value per class, in label order."""

    def importances(self) -> dict[int, float] | None:
        """Return the non-zero impurity-based feature importances by slot, or ``None`` for a model without splits."""
        return None

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""


@dataclass(frozen=True)
class MllibClassifier(Classifier):
    """A wrapper that delegates scoring and persistence to a fitted MLlib model."""

    model_class: ClassVar[type]
    model: Model

    def with_probabilities(self, vectors: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            with_ml_vector(vectors, self.model.numFeatures)
        )
        return scored_df.select(
            *vectors.columns, vector_to_array(F.col("_scores")).alias("probabilities")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(cls.model_class.read().session(spark).load(path))


MLLIB_OUTPUT_COLS = {
    "probabilityCol": "_scores",
    "rawPredictionCol": "_raw_scores",
    "predictionCol": "_label",
}


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors within a task, stored as flattened entries and an entry count per vector."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, slots: pa.ListArray, values: pa.ListArray) -> Self:
        """Build a batch from Arrow list arrays of slots and values."""
        return cls(
            slots.value_lengths().to_numpy(),
            slots.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @property
    def count(self) -> int:
        """The number of vectors."""
        return len(self.lengths)

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each vector's entries, followed by the end offset of the last vector."""
        return np.r_[0, np.cumsum(self.lengths)].astype(np.int32)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.count), self.lengths)

    def columns(self, slots: np.ndarray) -> np.ndarray:
        """Return a dense matrix of shape (slots, vectors) for the given ``slots``, which must be distinct."""
        slot_positions = (
            pc.index_in(self.slots, pa.array(slots, pa.int32()))
            .fill_null(len(slots))
            .to_numpy()
        )
        dense = np.zeros((len(slots) + 1, self.count), self.values.dtype)
        dense[slot_positions, self.rows] = self.values
        return dense[:-1]


def as_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix of shape (classes, vectors) to an Arrow array with one list per vector."""
    class_count, vector_count = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(vector_count + 1, dtype=np.int32) * class_count, matrix.T.ravel()
    )


class ArrayClassifier(Classifier):
    """A classifier whose dataclass fields are NumPy arrays. It scores Arrow batches on the executors."""

    @abstractmethod
    def probabilities(self, batch: SparseRows) -> np.ndarray:
        """Return class probabilities as a matrix of shape (classes, vectors)."""

    def with_probabilities(self, vectors: DataFrame) -> DataFrame:
        def score(slots: pa.Array, values: pa.Array) -> pa.Array:
            return as_list_column(
                self.probabilities(SparseRows.from_arrow(slots, values))
            )

        ship_package(vectors.sparkSession)
        return vectors.withColumn(
            "probabilities", F.arrow_udf(score, "array<double>")("slots", "slot_values")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {name: np.asarray(value) for name, value in asdict(self).items()}
        rows = [
            (name, array.dtype.name, array.shape, array.astype(float).ravel())
            for name, array in arrays.items()
        ]
        create_local_dataframe(spark, rows, _ARRAYS_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        rows = spark.read.schema(_ARRAYS_SCHEMA).parquet(path).collect()
        return cls(
            **{
                name: np.array(values, dtype).reshape(shape)
                for name, dtype, shape, values in rows
            }
        )


@dataclass(frozen=True)
class ConstantClassifier(ArrayClassifier):
    """Predicts the same probabilities for every vector. Used when the training data has fewer than two classes."""

    shares: np.ndarray

    def probabilities(self, batch: SparseRows) -> np.ndarray:
        return np.repeat(self.shares[:, None], batch.count, axis=1)


class CandidateEstimator(ABC):
    """A classification algorithm and its hyperparameters."""

    name: ClassVar[str]

    def fit(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        """Fit one classifier per trial in ``examples``."""
        trainable = {
            trial: sizes for trial, sizes in examples.sizes.items() if len(sizes) > 1
        }
        classifiers = (
            self.fit_trials(replace(examples, sizes=trainable), seed)
            if trainable
            else {}
        )
        labels = np.arange(examples.class_count)
        for trial in examples.sizes.keys() - trainable.keys():
            class_mask = np.isin(labels, list(examples.sizes[trial]) or labels)
            classifiers[trial] = ConstantClassifier(class_mask / class_mask.sum())
        return classifiers

    @abstractmethod
    def fit_trials(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        """Fit one classifier per trial. Every trial must have at least two classes."""
