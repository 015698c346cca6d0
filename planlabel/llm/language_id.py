"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's one-hot encoded
bytes, followed by global max pooling and a softmax layer. The probabilities are then averaged over the text's windows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.llm.batches import apply_in_chunks, get_bytes_and_offsets, expand_ranges
from planlabel.llm.frames import broadcast_with_code, expand_struct
from planlabel.llm.learning import (
    Adam,
    TrainingSample,
    SampleLimits,
    draw_sample,
    logit_gradient,
    softmax,
)

UNDETERMINED = "und"
_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters.

    The network has ``filters`` filters for each of the ``widths`` and reads ``window`` bytes at a time. It is trained
    on a ``sample`` of the labeled documents for ``steps`` steps of ``batch`` windows each.
    """

    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    window: int = 128
    sample: SampleLimits = SampleLimits(rows=10_000, text_bytes=16 << 20)
    steps: int = 600
    batch: int = 64
    learning_rate: float = 0.02
    seed: int = 42


def split_into_windows(
    texts: pa.Array, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte windows of the texts, each window's text index, and the number of bytes it covers.

    Each window includes the extra trailing bytes needed at its last filter positions. ASCII letters are lowercased,
    and windows are padded with spaces past the end of the text.
    """
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    width = settings.window + max(settings.widths) - 1
    text_indices, window_indices = expand_ranges(
        0, -(-np.diff(offsets) // settings.window)
    )
    starts = offsets[text_indices] + window_indices * settings.window
    remaining_bytes = offsets[text_indices + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return (
        _pad_windows(windows, remaining_bytes),
        text_indices,
        np.minimum(remaining_bytes, settings.window),
    )


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(windows.shape[1]) < lengths[:, None], windows, ord(" "))


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. Each kernel has one row of filter weights per tap and byte value, so convolution is a lookup."""

    settings: NetworkSettings
    languages: list[str]
    kernels: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: TrainingSample, settings: NetworkSettings) -> Self:
        """Train on random windows, balanced across languages. Some are truncated to simulate short texts."""
        rng = np.random.default_rng(settings.seed)
        shapes = [(width, 256, settings.filters) for width in settings.widths]
        shapes += [
            (len(settings.widths) * settings.filters, len(sample.labels)),
            len(sample.labels),
        ]
        parameters = [0.1 * rng.standard_normal(shape, np.float32) for shape in shapes]
        network = cls(settings, sample.labels, parameters[:-2], *parameters[-2:])
        if not sample.labels:
            return network

        windows, text_indices, _ = split_into_windows(sample.texts, settings)
        targets = sample.targets[text_indices]
        sampling_weights = 1 / np.bincount(targets)[targets]
        optimizer = Adam(parameters, settings.learning_rate, settings.steps)
        for batch_indices in rng.choice(
            len(windows),
            (settings.steps, settings.batch),
            p=sampling_weights / sampling_weights.sum(),
        ):
            lengths = rng.integers(
                max(settings.widths), 2 * windows.shape[1], len(batch_indices)
            )
            optimizer.step(
                network.gradients(
                    _pad_windows(windows[batch_indices], lengths),
                    targets[batch_indices],
                )
            )
        return network

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per kernel width, indexed by (position, window, filter)."""
        columns = windows.T.astype(np.intp, order="C")
        length = self.settings.window
        feature_maps = []
        for kernel in self.kernels:
            feature_maps.append(kernel[0].take(columns[:length], axis=0))
            for tap in range(1, len(kernel)):
                feature_maps[-1] += kernel[tap].take(
                    columns[tap : tap + length], axis=0
                )
        return feature_maps

    def _features(self, feature_maps: list[np.ndarray]) -> np.ndarray:
        return np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of logits per window."""
        return self._features(self._responses(windows)) @ self.output + self.bias

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to the kernels, output weights and bias."""
        feature_maps = self._responses(windows)
        features = self._features(feature_maps)
        logit_grads = logit_gradient(features @ self.output + self.bias, targets) / len(
            windows
        )
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (features > 0), len(self.kernels)
        )
        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, pooled_grad in zip(
            kernel_grads, feature_maps, pooled_grads, strict=True
        ):
            max_positions = feature_map.argmax(axis=0)
            for tap, tap_grad in enumerate(kernel_grad):
                np.add.at(
                    tap_grad,
                    (
                        np.take_along_axis(windows, max_positions + tap, 1),
                        np.arange(tap_grad.shape[1]),
                    ),
                    pooled_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, weighting windows by the bytes they cover."""
        weighted_sums = np.zeros((len(texts), 1 + len(self.languages)))
        windows, text_indices, byte_counts = split_into_windows(texts, self.settings)
        if self.languages and len(windows):
            batches = np.split(
                windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
            )
            np.add.at(
                weighted_sums[:, 1:],
                text_indices,
                softmax(np.vstack(list(map(self.logits, batches))))
                * byte_counts[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            weighted_sums.argmax(axis=1)
        )
        scores = weighted_sums.max(axis=1) / np.maximum(weighted_sums.sum(axis=1), 1)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_network(
    docs: DataFrame,
    label: str = "lang",
    labels: DataFrame | None = None,
    settings: NetworkSettings = NetworkSettings(),
) -> ByteNetwork:
    """Train a network to predict the language in the ``label`` column from ``text``.

    See ``draw_sample`` for how training rows are selected.
    """
    return ByteNetwork.fit(
        draw_sample(docs, label, labels, settings.sample, settings.seed), settings
    )


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts with no letters get ``und`` and a score of 0, as do all texts if the training sample was empty. Ties resolve
    to the language that sorts first. Rows are scored independently, so null ids and duplicate rows need no special
    handling.
    """
    broadcast_network = broadcast_with_code(docs.sparkSession, network)

    def predict(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(broadcast_network.value.predict, texts)

    text_with_letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return expand_struct(
        docs, F.arrow_udf(predict, "lang_pred string, score double")(text_with_letters)
    )
