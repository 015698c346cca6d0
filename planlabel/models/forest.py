"""Random forest trained on sparse rows, using MLlib for prediction and persistence.

The algorithm matches MLlib's ``RandomForestClassifier``, whose own fit stores every feature of every row, even though
a row has only a few dozen out of many thousands. Here one Spark job grows one level of all trees: tasks build class
histograms over each node's candidate bins, and the histograms are reduced by tree to select the best splits.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import classification
from pyspark.sql import functions as F

from planlabel.functions.vectors import uniform
from planlabel.models.blocks import BLOCK_STORAGE, as_blocks, merge_depth
from planlabel.models.classifier import (
    MLLIB_OUTPUT_COLS,
    CandidateEstimator,
    Classifier,
    MllibClassifier,
)
from planlabel.models.histograms import Bins
from planlabel.models.matrix import Examples
from planlabel.models.trees import mllib_ensemble, mllib_metadata
from planlabel.runtime import task_count
from planlabel.sources.scratch import get_shared_folder, ship_package

_ROWS_PER_TASK = 50_000
# The number of times a row appears in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(16)])


class RandomForestClassifier(MllibClassifier):
    """A fitted random forest."""

    model_class = classification.RandomForestClassificationModel

    def importances(self) -> dict[int, float]:
        importances = self.model.featureImportances
        return dict(
            zip(importances.indices.tolist(), importances.values.tolist(), strict=True)
        )


@dataclass(frozen=True)
class _Node:
    """A tree node with its bootstrap class counts. At a split node, rows in the ``above`` bins go right."""

    counts: list[int]
    above: range | None = None
    gain: float = -1.0


type _Tree = dict[int, _Node]
"""Nodes keyed by ID, parents first. The root is 1, and the children of ``n`` are ``2 * n`` and ``2 * n + 1``."""


def _gini(counts: np.ndarray) -> np.ndarray:
    return 1 - ((counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)) ** 2).sum(
        axis=-1
    )


def _find_impure_nodes(tree: _Tree, level: int) -> list[int]:
    return [
        node_id
        for node_id, node in tree.items()
        if node_id >> level == 1 and max(node.counts) < sum(node.counts)
    ]


@dataclass(frozen=True)
class _HistogramIndex:
    """Histogram cells for the nodes' candidate bins. ``of_bin`` maps each ``used`` bin and node to a cell, or -1."""

    numbers: list[int]
    used: np.ndarray
    of_bin: np.ndarray
    count: int

    @classmethod
    def lay_out(cls, node_bins: Mapping[int, np.ndarray]) -> Self:
        """Assign cell indices in node order. An extra column covers rows that reach none of the nodes."""
        used_bins, inverse = np.unique(
            np.concatenate(list(node_bins.values())), return_inverse=True
        )
        cells = np.full((len(used_bins), len(node_bins) + 1), -1, np.int32)
        cells[
            inverse,
            np.arange(len(node_bins)).repeat(list(map(len, node_bins.values()))),
        ] = np.arange(len(inverse))
        return cls(list(node_bins), used_bins, cells, len(inverse))


@dataclass(frozen=True)
class _RowBlock:
    """A block of rows from one partition, indexed by bin. ``drawn`` holds each row's bootstrap weight per tree."""

    labels: np.ndarray
    drawn: np.ndarray
    rows_by_bin: pa.ListArray

    @classmethod
    def pack(cls, batch: pa.RecordBatch, bins: Bins) -> Self:
        """Build a block from rows with a label, one uniform random value per tree and a feature vector."""
        random_values = batch["lots"].flatten().to_numpy().reshape(len(batch), -1)
        bootstrap_weights = np.ascontiguousarray(
            np.searchsorted(_POISSON_CDF, random_values).astype(np.uint8).T
        )
        return cls(batch["label"].to_numpy(), bootstrap_weights, bins.listed(batch)[1])

    def roots(self, class_count: int) -> np.ndarray:
        """Return the bootstrap class counts at the root of each tree."""
        return np.array(
            [np.bincount(self.labels, weights, class_count) for weights in self.drawn],
            np.int64,
        )

    def _places(self, tree: _Tree, node_ids: list[int]) -> np.ndarray:
        """Map each row to its node's index in ``node_ids``, else ``len(node_ids)``. Only visits rows that go right."""
        row_groups = np.zeros(len(self.labels), np.intp)
        group_by_node = {1: 0}
        row_indices = self.rows_by_bin.values.to_numpy()
        offsets = self.rows_by_bin.offsets.to_numpy()
        for node_id, node in tree.items():
            if node.above:
                group_by_node[2 * node_id], group_by_node[2 * node_id + 1] = (
                    group_by_node[node_id],
                    len(group_by_node),
                )
                rows = row_indices[
                    offsets[node.above.start] : offsets[node.above.stop]
                ].astype(np.intp)
                row_groups[rows[row_groups[rows] == group_by_node[node_id]]] = (
                    group_by_node[2 * node_id + 1]
                )
        node_positions = np.full(len(group_by_node), len(node_ids))
        node_positions[[group_by_node[node_id] for node_id in node_ids]] = np.arange(
            len(node_ids)
        )
        return node_positions[row_groups]

    def counts(
        self, tree_id: int, tree: _Tree, index: _HistogramIndex, class_count: int
    ) -> np.ndarray:
        """Return the bootstrap class counts for every candidate bin of one tree, in node order."""
        entries = self.rows_by_bin.take(index.used)
        rows = entries.values.to_numpy().astype(np.intp)
        starts = (np.arange(len(index.used)) * index.of_bin.shape[1]).repeat(
            np.diff(entries.offsets.to_numpy())
        )
        cells = index.of_bin.take(starts + self._places(tree, index.numbers).take(rows))
        matches = np.flatnonzero(cells >= 0)
        rows = rows[matches]
        cell_offsets = cells[matches] * class_count
        counts = np.bincount(
            cell_offsets + self.labels[rows],
            self.drawn[tree_id][rows],
            index.count * class_count,
        )
        return counts.astype(np.int64).reshape(-1, class_count)


def _sample_feature_bins(
    bins: Bins, feature_count: int, seed: int, tree_id: int, node_id: int
) -> np.ndarray:
    """Sample a feature subset for one node and return its bins in ascending order."""
    rng = np.random.default_rng([seed % 2**64, tree_id, node_id])
    slots = np.sort(
        rng.choice(feature_count, math.ceil(math.sqrt(feature_count)), replace=False)
    )
    starts, ends = np.searchsorted(bins.slots, [slots, slots + 1])
    lengths = ends - starts
    return np.arange(lengths.sum()) + (ends - lengths.cumsum()).repeat(lengths)


def _split_node(
    node_id: int, node: _Node, bins: Bins, candidates: np.ndarray, counts: np.ndarray
) -> _Tree:
    """Split at the first threshold with the highest gain. Return the node and its children, or ``{}`` if no gain."""
    cumulative = np.vstack([np.zeros(counts.shape[1], np.int64), counts.cumsum(axis=0)])
    right = (
        cumulative[
            np.searchsorted(bins.slots[candidates], bins.slots[candidates], "right")
        ]
        - cumulative[:-1]
    )
    parent = np.array(node.counts)
    right_fraction = right.sum(axis=1) / parent.sum()
    gains = (
        _gini(parent)
        - right_fraction * _gini(right)
        - (1 - right_fraction) * _gini(parent - right)
    )
    if gains.max(initial=0) <= 1e-15:
        return {}
    best = gains.argmax()
    return {
        node_id: _Node(
            node.counts, bins.above(int(candidates[best])), float(gains[best])
        ),
        2 * node_id: _Node((parent - right[best]).tolist()),
        2 * node_id + 1: _Node(right[best].tolist()),
    }


def _grow_level(
    blocks: RDD[_RowBlock],
    trees: Mapping[int, _Tree],
    level: int,
    bins: Bins,
    feature_count: int,
    seed: int,
) -> dict[int, _Tree]:
    """Split the nodes at one level and return the updated and new nodes, keyed by tree."""

    def get_candidate_bins(tree_id: int) -> dict[int, np.ndarray]:
        node_ids = _find_impure_nodes(trees[tree_id], level)
        return {
            node_id: _sample_feature_bins(bins, feature_count, seed, tree_id, node_id)
            for node_id in node_ids
        }

    def build_histograms(
        partition: Iterable[_RowBlock],
    ) -> Iterator[tuple[int, np.ndarray]]:
        if local_blocks := list(partition):
            for tree_id, tree in trees.items():
                index = _HistogramIndex.lay_out(get_candidate_bins(tree_id))
                yield tree_id, sum(
                    block.counts(tree_id, tree, index, len(tree[1].counts))
                    for block in local_blocks
                )

    def find_best_splits(entry: tuple[int, np.ndarray]) -> tuple[int, _Tree]:
        (tree_id, counts), nodes = entry, {}
        for node_id, candidates in get_candidate_bins(tree_id).items():
            nodes |= _split_node(
                node_id,
                trees[tree_id][node_id],
                bins,
                candidates,
                counts[: len(candidates)],
            )
            counts = counts[len(candidates) :]
        return tree_id, nodes

    return (
        blocks.mapPartitions(build_histograms)
        .reduceByKey(np.add, blocks.getNumPartitions())
        .map(find_best_splits)
        .collectAsMap()
    )


def _to_mllib_nodes(tree: _Tree, bins: Bins) -> Iterator[tuple]:
    mllib_ids = {node_id: position for position, node_id in enumerate(tree)}
    for node_id, node in tree.items():
        children, split = (-1, -1), (-1, [], -1)
        if node.above:
            children = mllib_ids[2 * node_id], mllib_ids[2 * node_id + 1]
            split = (
                int(bins.slots[node.above[0]]),
                [bins.thresholds[node.above[0]]],
                -1,
            )
        label = node.counts.index(max(node.counts))
        impurity = float(_gini(np.array(node.counts)))
        yield mllib_ids[node_id], label, impurity, node.counts, sum(
            node.counts
        ), node.gain, *children, split


@dataclass(frozen=True)
class RandomForestEstimator(CandidateEstimator):
    """Fits trees on bootstrap samples using Gini impurity and sqrt(feature count) candidate features per split."""

    name = "Random Forest"
    trees: int = 100
    depth: int = 8

    def fit_trials(self, examples: Examples, seed: int) -> dict[int, Classifier]:
        get_shared_folder(examples.spark)
        ship_package(examples.spark)
        return replace(examples, rows_per_task=_ROWS_PER_TASK).for_each_trial(
            partial(self._fit, seed=seed)
        )

    def _fit(self, examples: Examples, trial: int, seed: int) -> RandomForestClassifier:
        spark = examples.spark
        train_df = examples.of_trial(trial).drop("features").checkpoint()
        bins = Bins.learn(
            train_df, examples.count(trial), range(examples.feature_count)
        )
        tree_ids = F.sequence(F.lit(0), F.lit(self.trees - 1))
        random_values = F.transform(
            tree_ids, lambda tree_id: uniform(F.lit(seed), "example_key", tree_id)
        )
        bootstrap_df = train_df.select(
            "label", random_values.alias("lots"), "slots", "slot_values"
        )
        num_tasks = task_count(
            spark,
            examples.count(trial),
            _ROWS_PER_TASK,
            most_per_task=5 * _ROWS_PER_TASK,
        )
        blocks = (
            as_blocks(bootstrap_df, partial(_RowBlock.pack, bins=bins))
            .coalesce(num_tasks)
            .persist(BLOCK_STORAGE)
        )
        try:
            trees = self._grow(
                blocks, bins, examples.class_count, examples.feature_count, seed
            )
        finally:
            blocks.unpersist()

        params = {"impurity": "gini", "maxDepth": self.depth, "seed": seed}
        forest_metadata = mllib_metadata(
            spark,
            "classification.RandomForestClassificationModel",
            {
                **params,
                "numTrees": self.trees,
                "featureSubsetStrategy": "sqrt",
                "bootstrap": True,
                **MLLIB_OUTPUT_COLS,
            },
            numFeatures=examples.feature_count,
            numClasses=examples.class_count,
            numTrees=self.trees,
        )
        tree_metadata = mllib_metadata(
            spark, "classification.DecisionTreeClassificationModel", params
        )
        node_rows = [
            (tree_id, node)
            for tree_id, tree in enumerate(trees)
            for node in _to_mllib_nodes(tree, bins)
        ]
        tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(self.trees)]
        return RandomForestClassifier(
            mllib_ensemble(
                spark,
                RandomForestClassifier.model_class,
                forest_metadata,
                tree_rows,
                node_rows,
            )
        )

    def _grow(
        self,
        blocks: RDD[_RowBlock],
        bins: Bins,
        class_count: int,
        feature_count: int,
        seed: int,
    ) -> list[_Tree]:
        root_counts = blocks.map(lambda block: block.roots(class_count)).treeReduce(
            np.add, merge_depth(blocks)
        )
        trees = [{1: _Node(counts)} for counts in root_counts.tolist()]
        for level in range(self.depth):
            if active_trees := {
                tree_id: tree
                for tree_id, tree in enumerate(trees)
                if _find_impure_nodes(tree, level)
            }:
                for tree_id, nodes in _grow_level(
                    blocks, active_trees, level, bins, feature_count, seed
                ).items():
                    trees[tree_id] |= nodes
        return trees
