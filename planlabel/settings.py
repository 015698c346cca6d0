"""Training run configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for feature extraction, data splitting and class balancing.

    Features are fitted on all records unless ``features_from_train_only`` is set, which also excludes the
    test set from the vocabulary, IDF weights and category lists.

    Classifiers are fitted on at most ``max_fit_records`` training records per class, sampled by the split hash;
    ``None`` disables the limit. Features, predictions and metrics always cover every record.
    """

    max_terms: int = 500
    test_share: float = 0.2
    folds: int = 5
    neighbours: int = 5
    seed: int = 42
    features_from_train_only: bool = False
    max_fit_records: int | None = 100_000


DEFAULTS = TrainingSettings()
UNBOUNDED = TrainingSettings(max_fit_records=None)
UNSPLIT = TrainingSettings(test_share=0, folds=1, max_fit_records=None)
