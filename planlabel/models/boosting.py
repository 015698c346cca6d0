"""One-vs-rest gradient-boosted trees.

The algorithm and fitted models match MLlib's ``GBTClassifier``. MLlib trains on dense rows and scans every feature of
every row at each tree level, although a row has only a few dozen non-zero features out of many thousands. This module
instead grows trees from histograms that Spark aggregates over the sparse rows, for all classes in the same passes.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.vectors import with_ml_vector
from planlabel.models.blocks import BLOCK_STORAGE, as_blocks, short_pass
from planlabel.models.classifier import (
    MLLIB_OUTPUT_COLS,
    CandidateEstimator,
    Classifier,
)
from planlabel.models.histograms import Bins, Block
from planlabel.models.matrix import Examples
from planlabel.models.trees import Tree, as_mllib_model, grow
from planlabel.runtime import map_concurrently, task_count, run_concurrently
from planlabel.sources import filesystem
from planlabel.sources.scratch import get_shared_folder, ship_package
from planlabel.sources.tables import create_local_dataframe

# Each stage samples rows per partition, so the partitioning used for sampling must depend only on the data.
_ROWS_PER_SAMPLE = 50_000
_STAGES_PER_CHECKPOINT = 20
_SLICED_FEATURES_COL = "_sliced_features"
_SLOTS_SCHEMA = "feature_count int, slots array<int>"


def _find_splittable_slots(rows: DataFrame, min_leaf_rows: int) -> list[int]:
    """Return the feature slots a tree can split on, or ``[0]`` if there are none.

    Dropping the other slots does not change the trees. A slot present in fewer than ``min_leaf_rows`` rows cannot meet
    the minimum leaf size, and among slots that are identical in every row, a tree always selects the first.
    """
    entries_df = rows.select(
        "example_key", F.inline(F.arrays_zip("slots", "slot_values"))
    )
    slot_stats_df = entries_df.groupBy("slots").agg(
        F.count("*").alias("filled"),
        F.bit_xor(F.xxhash64("example_key", "slot_values")).alias("digest"),
    )
    deduplicated_df = (
        slot_stats_df.filter(F.col("filled") >= min_leaf_rows)
        .groupBy("filled", "digest")
        .min("slots")
    )
    return sorted(slot for *_, slot in deduplicated_df.collect()) or [0]


def _slice_features(vectors: DataFrame, slots: Sequence[int]) -> DataFrame:
    return VectorSlicer(
        inputCol="features", outputCol=_SLICED_FEATURES_COL, indices=list(slots)
    ).transform(vectors)


@dataclass(frozen=True)
class GradientBoostingClassifier(Classifier):
    """One binary model per class over the selected feature ``slots``. Probabilities are normalised to sum to 1."""

    models: Sequence[GBTClassificationModel]
    feature_count: int
    slots: Sequence[int]

    def with_probabilities(self, vectors: DataFrame) -> DataFrame:
        scored_df = _slice_features(
            with_ml_vector(vectors, self.feature_count), self.slots
        )
        prob_cols = [f"_chance_{label}" for label in range(len(self.models))]
        for model, prob_col in zip(self.models, prob_cols, strict=True):
            scored_df = model.transform(scored_df).withColumn(
                prob_col, vector_to_array(F.col("_scores"))[1]
            )
            scored_df = scored_df.drop(*MLLIB_OUTPUT_COLS.values())
        total = sum(map(F.col, prob_cols))
        return scored_df.select(
            *vectors.columns,
            F.array(*(F.col(name) / total for name in prob_cols)).alias(
                "probabilities"
            ),
        )

    def importances(self) -> dict[int, float]:
        importance_sums = Counter()
        for vector in (model.featureImportances for model in self.models):
            importance_sums.update(
                dict(zip(vector.indices.tolist(), vector.values.tolist(), strict=True))
            )
        total = importance_sums.total()
        return {
            self.slots[i]: importance / total
            for i, importance in importance_sums.items()
            if importance
        }

    def save(self, spark: SparkSession, path: str) -> None:
        def save_class_model(label: int) -> None:
            self.models[label].write().session(spark).save(f"{path}/class-{label}")

        map_concurrently(spark, save_class_model, range(len(self.models)))
        create_local_dataframe(
            spark, [(self.feature_count, self.slots)], _SLOTS_SCHEMA
        ).write.parquet(f"{path}/slots")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        def load_class_model(label: int) -> GBTClassificationModel:
            return (
                GBTClassificationModel.read()
                .session(spark)
                .load(f"{path}/class-{label}")
            )

        labels = range(len(filesystem.list_child_names(spark, path, "class-*")))
        feature_count, slots = (
            spark.read.schema(_SLOTS_SCHEMA).parquet(f"{path}/slots").first()
        )
        return cls(
            list(map_concurrently(spark, load_class_model, labels).values()),
            feature_count,
            slots,
        )


@dataclass(frozen=True)
class GradientBoostingEstimator(CandidateEstimator):
    """Boosts regression trees with log loss, subsampling a ``row_share`` fraction of the rows at each stage."""

    name = "Gradient Boosting"
    stages: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    row_share: float = 0.8
    min_leaf_rows: int = 2

    def fit_trials(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        """Fit the trials concurrently to share the cores, since each tree level is only a short Spark job."""
        ship_package(examples.spark)
        examples = replace(examples, rows_per_task=_ROWS_PER_SAMPLE)
        return map_concurrently(
            examples.spark,
            lambda trial: self._fit(examples, trial, seed),
            examples.sizes,
        )

    def _fit(
        self, examples: Examples, trial: int, seed: int
    ) -> GradientBoostingClassifier:
        spark = examples.spark
        row_count = examples.count(trial)
        get_shared_folder(spark)
        train_df = examples.of_trial(trial).drop("features").checkpoint()
        slots = _find_splittable_slots(train_df, self.min_leaf_rows)
        bins = Bins.learn(train_df, row_count, slots)
        subsample_mask = F.array(
            *(F.rand(seed + stage + 1) < self.row_share for stage in range(self.stages))
        )
        trial_count = len(examples.sizes)
        partition_count = math.ceil(
            task_count(
                spark,
                row_count * trial_count,
                least_per_task=10_000,
                most_per_task=500_000,
            )
            / trial_count
        )
        repartitioned_df = train_df.withColumn("drawn", subsample_mask).repartition(
            partition_count, "example_key"
        )
        blocks = as_blocks(
            repartitioned_df,
            partial(Block.pack, bins=bins, class_count=examples.class_count),
        )
        ensembles = self._boost(blocks, bins, examples.class_count)

        params = {
            "featuresCol": _SLICED_FEATURES_COL,
            "maxIter": self.stages,
            "maxDepth": self.depth,
            "stepSize": float(self.learning_rate),
            "subsamplingRate": float(self.row_share),
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": seed,
            **MLLIB_OUTPUT_COLS,
        }
        models = run_concurrently(
            spark,
            *(
                partial(as_mllib_model, spark, ensemble, bins, slots, params)
                for ensemble in ensembles
            ),
        )
        return GradientBoostingClassifier(models, examples.feature_count, slots)

    def _boost(
        self, blocks: RDD[Block], bins: Bins, class_count: int
    ) -> list[list[tuple[Tree, float]]]:
        """Run the boosting stages and return ``(tree, weight)`` pairs per class. The first tree has weight 1."""
        ensembles = [[] for _ in range(class_count)]
        cached_rdds = []
        try:
            for stage in range(self.stages):
                cached_rdds.append(blocks.persist(BLOCK_STORAGE))
                if stage and stage % _STAGES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                trees = grow(
                    blocks, bins, class_count, stage, self.depth, self.min_leaf_rows
                )
                if stage:
                    cached_rdds.pop(0).unpersist()
                weight, leaf_updates = self.learning_rate if stage else 1.0, []
                for label, tree in enumerate(trees):
                    ensembles[label].append((tree, weight))
                    leaf_updates += [
                        (label, path, weight * node.mean)
                        for path, node in tree.items()
                        if not node.above
                    ]
                blocks = short_pass(
                    blocks, partial(map, partial(Block.advanced, steps=leaf_updates))
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return ensembles
