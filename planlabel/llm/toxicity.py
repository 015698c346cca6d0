"""Toxicity scoring with a bag-of-subwords model (based on Joulin et al. and Bojanowski et al., 2017).

A word vector is the sum of the embeddings of its hashed character n-grams, so an unseen misspelling shares most of its
vector with the correct word. A text vector is the mean of its word vectors and is classified by a linear softmax layer.
The embeddings and the output layer are trained jointly.

The model is linear up to the softmax, so the embeddings are projected through the output layer first. Scoring a text
then sums one scalar per n-gram instead of a full vector.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.llm.batches import (
    GOLDEN_GAMMA,
    apply_in_chunks,
    tokenize_lowercase,
    mix64,
    counts_to_offsets,
    expand_ranges,
    run_start_mask,
)
from planlabel.llm.frames import broadcast_with_code, expand_struct
from planlabel.llm.learning import (
    Adam,
    TrainingSample,
    SampleLimits,
    draw_sample,
    logit_gradient,
    softmax,
)

_PRIOR_DOCUMENTS = 16


@dataclass(frozen=True)
class SubwordSettings:
    """Hyperparameters of the subword model.

    N-grams of the lengths in ``gram_lengths`` are hashed to ``buckets`` embeddings of size ``dimensions``. Training
    runs ``steps`` passes over a ``sample`` of the labelled documents. ``penalty`` is the L2 regularisation strength
    relative to the summed loss.
    """

    gram_lengths: tuple[int, ...] = (3, 4, 5, 6)
    buckets: int = 1 << 21
    dimensions: int = 8
    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=8 << 20)
    steps: int = 80
    learning_rate: float = 0.3
    penalty: float = 0.001
    seed: int = 42


class SubwordFeatures(NamedTuple):
    """A batch of texts as two sparse matrices: relative term frequencies per text, and n-grams per distinct word."""

    text_count: int
    texts: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    word_count: int
    gram_words: np.ndarray
    grams: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: SubwordSettings) -> Self:
        """Extract features. Words are lowercased, stripped of punctuation and space-padded to mark word boundaries."""
        words = tokenize_lowercase(texts)
        normalised = pc.utf8_lower(
            pc.ascii_trim(words.vocabulary, string.punctuation)
        ).dictionary_encode()
        pair_keys, counts = np.unique(
            words.owners << 32 | normalised.indices.to_numpy()[words.codes],
            return_counts=True,
        )
        text_ids, word_ids = np.divmod(pair_keys, 1 << 32)
        term_freqs = counts / np.bincount(words.owners)[text_ids]

        padded_words = "".join(
            f" {word} " for word in normalised.dictionary.to_pylist()
        )
        char_hashes = mix64(np.frombuffer(padded_words.encode("utf-32-le"), "<u4"))
        char_word_ids = np.arange(len(normalised.dictionary), dtype=np.int32).repeat(
            pc.utf8_length(normalised.dictionary).to_numpy() + 2
        )
        hashes, gram_words, grams = char_hashes, [], []
        for length in range(1, max(settings.gram_lengths) + 1):
            if length in settings.gram_lengths:
                starts = np.flatnonzero(
                    char_word_ids[: len(hashes)] == char_word_ids[length - 1 :]
                )
                gram_words.append(char_word_ids[starts])
                grams.append(
                    ((hashes[starts] >> 32) * settings.buckets >> 32).astype(np.int32)
                )
            hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes[length:]
        return cls(
            len(texts),
            text_ids,
            word_ids,
            term_freqs,
            len(normalised.dictionary),
            *map(np.concatenate, (gram_words, grams)),
        )

    def average(self, gram_values: np.ndarray) -> np.ndarray:
        """Sum the n-gram values of each word, then average over the words of each text."""
        word_values = np.bincount(
            self.gram_words, gram_values[self.grams], self.word_count
        )
        return np.bincount(
            self.texts, word_values[self.words] * self.shares, self.text_count
        )

    def spread(self, text_values: np.ndarray, gram_count: int) -> np.ndarray:
        """Apply the transpose of ``average`` to backpropagate gradients from texts to n-grams."""
        word_values = np.bincount(
            self.words, text_values[self.texts] * self.shares, self.word_count
        )
        return np.bincount(self.grams, word_values[self.gram_words], gram_count)

    def document_frequencies(self, targets: np.ndarray, buckets: int) -> np.ndarray:
        """Return the document frequency of each n-gram bucket, per class."""
        gram_counts = np.bincount(self.gram_words, minlength=self.word_count)
        grams = self.grams[np.argsort(self.gram_words, kind="stable")]
        offsets = counts_to_offsets(gram_counts)
        frequencies = np.zeros(2 * buckets, np.int64)
        text_starts = np.flatnonzero(run_start_mask(self.texts))
        for text_id, word_ids in zip(
            self.texts[text_starts], np.split(self.words, text_starts)[1:], strict=True
        ):
            frequencies[
                targets[text_id] * buckets
                + grams[expand_ranges(offsets[word_ids], gram_counts[word_ids])[1]]
            ] += 1
        return frequencies.reshape(2, buckets)


def _compute_learning_rate_scales(frequencies: np.ndarray) -> np.ndarray:
    """Return a learning rate scale in [0, 1] per n-gram, from its squared log-count ratio (Wang and Manning, 2012).

    Only a few words make a long text toxic. Without this prior, the model overfits a small sample on the other words.
    """
    non_toxic, toxic = frequencies * (
        frequencies.sum() / np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    )
    squared_log_ratios = (
        np.log((toxic + _PRIOR_DOCUMENTS) / (non_toxic + _PRIOR_DOCUMENTS)) ** 2
    )
    return (squared_log_ratios / squared_log_ratios.max(initial=1e-9)).astype(
        np.float32
    )


def _logits(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Return the two-class logits ``[0, margin] + bias``. Softmax depends only on their difference."""
    return np.column_stack([np.zeros_like(margins), margins]) + bias


@dataclass(frozen=True)
class SubwordModel:
    """A fitted softmax layer and the ``embeddings`` of the buckets in ``grams``. All other embeddings are zero."""

    settings: SubwordSettings
    grams: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: TrainingSample, settings: SubwordSettings) -> Self:
        """Minimise class-balanced cross-entropy. N-grams that occur in only one text keep a zero embedding."""
        if not set(sample.labels) <= {0, 1}:
            raise ValueError(f"Toxicity labels must be 0 or 1, not {sample.labels}")
        targets = np.array(sample.labels, np.intp)[sample.targets]
        sample_weights = 0.5 / np.bincount(targets)[targets]
        features = SubwordFeatures.of(sample.texts, settings)
        frequencies = features.document_frequencies(targets, settings.buckets)
        in_vocab = frequencies.sum(axis=0) > 1
        grams = np.flatnonzero(in_vocab)
        entry_mask = in_vocab[features.grams]
        features = features._replace(
            gram_words=features.gram_words[entry_mask],
            grams=counts_to_offsets(in_vocab)[features.grams[entry_mask]],
        )
        lr_scales = _compute_learning_rate_scales(frequencies[:, grams])

        unscaled = np.zeros((len(grams), settings.dimensions), np.float32)
        output = np.random.default_rng(settings.seed).standard_normal(
            (settings.dimensions, 2), np.float32
        )
        bias = np.zeros(2, np.float32)
        optimiser = Adam(
            [unscaled, output, bias], settings.learning_rate, settings.steps
        )
        decay = settings.penalty / max(len(targets), 1)
        for _ in range(settings.steps):
            margins = features.average(
                lr_scales * (unscaled @ (output[:, 1] - output[:, 0]))
            )
            logit_grads = (
                logit_gradient(_logits(margins, bias), targets)
                * sample_weights[:, None]
            )
            gram_grads = np.outer(
                lr_scales * features.spread(logit_grads[:, 1], len(grams)), [-1, 1]
            ).astype(np.float32)
            optimiser.step(
                [
                    gram_grads @ output.T + decay * unscaled,
                    unscaled.T @ gram_grads + decay * output,
                    logit_grads.sum(0),
                ]
            )
        return cls(settings, grams, lr_scales[:, None] * unscaled, output, bias)

    def bucket_margins(self) -> np.ndarray:
        """Return each bucket's contribution to the margin, the toxic logit minus the non-toxic logit."""
        margins = np.zeros(self.settings.buckets, np.float32)
        margins[self.grams] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return margins


def fit_toxicity_model(
    docs: DataFrame,
    label_col: str = "toxic",
    labels: DataFrame | None = None,
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Fit a model that predicts ``label_col`` (0 or 1) from ``text``. See ``draw_sample`` for how rows are sampled."""
    return SubwordModel.fit(
        draw_sample(docs, label_col, labels, settings.sample, settings.seed), settings
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, based only on the full text, and ``predicted``, which is 1 if ``score >= threshold``, else 0.

    The score is the probability of label 1 assuming balanced classes. A text with no words has a zero vector, so its
    score depends only on the bias. A model with no usable training data returns 0.5. Rows are scored independently, so
    null ids and duplicate rows need no special handling.
    """
    settings = model.settings
    bias = model.bias
    margins = broadcast_with_code(docs.sparkSession, model.bucket_margins())

    def score_chunk(texts: pa.Array) -> pa.Array:
        scores = softmax(
            _logits(SubwordFeatures.of(texts, settings).average(margins.value), bias)
        )[:, 1].astype(np.float64)
        return pa.StructArray.from_arrays(
            [scores, (scores >= threshold).astype(np.int32)], ["score", "predicted"]
        )

    def score(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(score_chunk, texts)

    return expand_struct(
        docs, F.arrow_udf(score, "score double, predicted int")("text")
    )
