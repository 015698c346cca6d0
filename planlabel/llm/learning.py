"""Shared training utilities for the text classifiers: bounded sampling of labeled texts, softmax and an optimizer."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.llm.frames import materialize_and_clean_shuffle
from planlabel.llm.text import has_word
from planlabel.sources.scratch import temporary_tables
from planlabel.sources.tables import collect_lookup_table, create_local_dataframe

_MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``rows`` and ``text_bytes`` in a training sample. These bound the data collected to the driver."""

    rows: int
    text_bytes: int


class TrainingSample(NamedTuple):
    """Untruncated texts and their class indices into the sorted ``labels``."""

    texts: pa.Array
    targets: np.ndarray
    labels: list


@temporary_tables()
def draw_sample(
    docs: DataFrame,
    label: str,
    labels: DataFrame | None,
    bound: SampleLimits,
    seed: int,
) -> TrainingSample:
    """Sample labeled texts by content hash, roughly balanced across labels where enough rows are available.

    The ``label`` column is read from ``docs``, or from ``labels`` joined on ``doc_id`` if given. Rows with no label or
    no words are excluded, and (label, text) pairs are deduplicated. The sample and its order are independent of input
    partitioning and row order. Sampling runs on hashes, so only the selected texts are transferred.
    """
    spark = docs.sparkSession

    def get_labeled_rows(df: DataFrame) -> DataFrame:
        joined_df = (
            df
            if labels is None
            else df.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")
        )
        return joined_df.filter("label IS NOT NULL")

    hashed_df = docs.filter(
        has_word(F.col("text")) & (F.octet_length("text") <= bound.text_bytes)
    ).select(
        F.col(label).alias("label") if labels is None else "doc_id",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1).alias("lot"),
        F.octet_length("text").alias("size"),
        "text",
    )
    candidates_df = materialize_and_clean_shuffle(
        get_labeled_rows(hashed_df).select("label", "lot", "size").distinct()
    )
    counts_df = candidates_df.groupBy("label").count()
    local_counts_df = create_local_dataframe(
        spark, collect_lookup_table(counts_df, "labels", _MAX_LABELS), counts_df.schema
    )
    ranked_rows = (
        candidates_df.join(F.broadcast(local_counts_df), "label")
        .orderBy(F.col("lot").cast("double") * F.col("count"), "label", "lot")
        .limit(bound.rows)
        .collect()
    )
    cumulative_bytes = itertools.accumulate(row.size for row in ranked_rows)
    sample_keys = [
        row[:2]
        for row, total in zip(ranked_rows, cumulative_bytes, strict=True)
        if total <= bound.text_bytes
    ]
    keys_df = F.broadcast(
        create_local_dataframe(
            spark, sample_keys, candidates_df.select("label", "lot").schema
        )
    )
    sample_df = get_labeled_rows(hashed_df.join(keys_df, "lot", "left_semi")).join(
        keys_df, ["label", "lot"], "left_semi"
    )
    sample_table = (
        sample_df.select("lot", "label", "text")
        .distinct()
        .toArrow()
        .sort_by("label")
        .sort_by("lot")
    )
    classes, targets = np.unique(sample_table["label"].to_pylist(), return_inverse=True)
    return TrainingSample(
        sample_table["text"].combine_chunks(), targets, classes.tolist()
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logit_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of each row's cross-entropy loss with respect to its logits."""
    gradient = softmax(logits)
    gradient[np.arange(len(targets)), targets] -= 1
    return gradient


class Adam:
    """Adam optimizer (Kingma and Ba) with a learning rate that decays linearly to 0 over ``steps`` steps."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._parameters = parameters
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._rates = enumerate(
            np.linspace(learning_rate, 0, steps, endpoint=False).tolist(), 1
        )

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Run one optimization step, updating the parameters in place."""
        timestep, learning_rate = next(self._rates)
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**timestep) ** 0.5 / (1 - 0.9**timestep)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            parameter -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
