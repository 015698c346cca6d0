"""Self-contained models for scoring codes, bundling features, classes, a classifier and its metrics."""

import itertools
import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal
from planlabel.functions.vectors import argmax, softmax
from planlabel.models.boosting import GradientBoostingClassifier
from planlabel.models.classifier import Classifier, ConstantClassifier
from planlabel.models.forest import RandomForestClassifier
from planlabel.models.logistic import LogisticRegression
from planlabel.models.svm import KernelSvmClassifier
from planlabel.operators.features import (
    CATALOG_SCHEMA,
    CATEGORY_KINDS,
    TERM,
    FeatureSpace,
    with_category_values,
)
from planlabel.runtime import run_concurrently
from planlabel.sources import filesystem
from planlabel.sources.tables import (
    collect_lookup_table,
    read_stop_words,
    read_table,
    table_path,
)
from planlabel.sources.versions import resolve_input

CLASSIFIER_TYPES = {
    classifier_type.__name__: classifier_type
    for classifier_type in (
        RandomForestClassifier,
        GradientBoostingClassifier,
        KernelSvmClassifier,
        LogisticRegression,
        ConstantClassifier,
    )
}
_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class SavedModel(ABC):
    """A model that scores codes using its training-time feature space, without refitting."""

    version: int
    model_type: str
    classes: Sequence[str]
    metrics: Mapping[str, object]
    space: FeatureSpace

    @abstractmethod
    def _with_outcome(self, codes: DataFrame, trim_acronym: bool) -> DataFrame:
        """Add ``probabilities``, and the predicted class index as ``_winner``."""

    def predict(self, codes: DataFrame, trim_acronym: bool = True) -> DataFrame:
        """Add ``probabilities`` in class order, the ``prediction``, and that class's ``probability``.

        Supports null and unseen input values, as well as streaming DataFrames.
        """
        return self._with_outcome(codes, trim_acronym).select(
            *codes.columns,
            "probabilities",
            F.get(complex_literal(self.classes), "_winner").alias("prediction"),
            F.get("probabilities", "_winner").alias("probability"),
        )


@dataclass(frozen=True)
class TableModel(SavedModel):
    """A linear model stored in the ``saved_models`` and ``saved_features`` tables. Scoring runs in the JVM."""

    intercepts: Sequence[float]
    term_weights: Sequence[Sequence[float]]

    @classmethod
    def load_newest(
        cls, spark: SparkSession, data_dir: str, count: int = 1
    ) -> list["TableModel"]:
        """Load up to ``count`` models, latest first, from a folder containing both tables and ``stop_words``."""
        model_rows, stop_words = run_concurrently(
            spark,
            read_table(spark, data_dir, "saved_models")
            .orderBy(F.desc("model_version"))
            .limit(count)
            .collect,
            lambda: read_stop_words(spark, table_path(data_dir, "stop_words")),
        )
        features = read_table(spark, data_dir, "saved_features")
        return [cls._assemble(model, features, stop_words) for model in model_rows]

    @classmethod
    def _assemble(
        cls, model: Row, features: DataFrame, stop_words: Sequence[str]
    ) -> "TableModel":
        catalog = features.filter(f"model_version = {model.model_version}")
        terms = catalog.filter(f"kind = '{TERM}'").select("slot", "weights")
        space, weights = run_concurrently(
            features.sparkSession,
            lambda: FeatureSpace.from_catalog(catalog, stop_words),
            lambda: dict(collect_lookup_table(terms, "terms")),
        )
        return cls(
            version=model.model_version,
            model_type=model.model_type,
            classes=model.classes,
            metrics=model.metrics.asDict(),
            space=space,
            intercepts=model.intercepts,
            term_weights=[weights[slot] for slot in space.term_slots],
        )

    def _with_outcome(self, codes: DataFrame, trim_acronym: bool) -> DataFrame:
        def add_term(scores: Column, term: Column) -> Column:
            weights = F.get(
                complex_literal(self.term_weights, "array<array<double>>"),
                term["indices"],
            )
            return F.zip_with(
                scores, weights, lambda score, weight: score + weight * term["values"]
            )

        def compute_base_score(index: int, intercept: float) -> Column:
            return (
                F.expr(
                    " + ".join(
                        f"nvl({kind}_weights[{index}], 0D)" for kind in CATEGORY_KINDS
                    )
                )
                + intercept
            )

        base_scores = F.array(
            *itertools.starmap(compute_base_score, enumerate(self.intercepts))
        )
        weighted_df = with_category_values(
            codes, self.space.categories, "weights", trim_acronym
        )
        return (
            self.space.vocabulary.with_weights(weighted_df)
            .withColumn(
                "_scores",
                F.aggregate(
                    F.arrays_zip("tfidf.indices", "tfidf.values"), base_scores, add_term
                ),
            )
            .withColumns(
                {
                    "probabilities": softmax("_scores", len(self.classes)),
                    "_winner": argmax("_scores"),
                }
            )
        )


@dataclass(frozen=True)
class TrainedModel(SavedModel):
    """A model fitted by any candidate estimator, stored in a single folder."""

    classifier: Classifier

    def _with_outcome(self, codes: DataFrame, trim_acronym: bool) -> DataFrame:
        scored_df = self.classifier.with_probabilities(
            self.space.with_vectors(codes, trim_acronym)
        )
        return scored_df.withColumn("_winner", argmax("probabilities"))

    def save(self, path: str) -> None:
        """Write the model to a new folder. Metadata is written last, so a partially written model can't be loaded."""
        spark = self.space.catalog.sparkSession
        run_concurrently(
            spark,
            lambda: self.space.catalog.write.parquet(f"{path}/features"),
            lambda: self.classifier.save(spark, f"{path}/classifier"),
        )
        metadata = {
            "version": self.version,
            "model_type": self.model_type,
            "classes": self.classes,
            "metrics": self.metrics,
            "stop_words": self.space.vocabulary.stop_words,
        }
        filesystem.create_file(
            spark, f"{path}/{_METADATA_FILE}", json.dumps(metadata, indent=2).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        """Load a model written by ``save``. The training data isn't needed."""
        metadata = json.loads(
            filesystem.read_text_file(spark, f"{path}/{_METADATA_FILE}")
        )
        stop_words = metadata.pop("stop_words")
        catalog = spark.read.schema(CATALOG_SCHEMA).parquet(f"{path}/features")
        space, classifier = run_concurrently(
            spark,
            lambda: FeatureSpace.from_catalog(catalog, stop_words),
            lambda: CLASSIFIER_TYPES[metadata["model_type"]].load(
                spark, f"{path}/classifier"
            ),
        )
        return cls(**metadata, space=space, classifier=classifier)


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """Load the current model from a training job's model folder or a folder of saved-model tables."""
    path = resolve_input(spark, path)
    if filesystem.exists(spark, f"{path}/{_METADATA_FILE}"):
        return TrainedModel.load(spark, path)
    has_tables = filesystem.exists(spark, table_path(path, "saved_models"))
    if models := has_tables and TableModel.load_newest(spark, path):
        return models[0]
    raise FileNotFoundError(f"No saved model in {path}")
