"""Deterministic, stratified train/test splits with exact sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.operators.numbering import with_shuffled_position
from planlabel.settings import DEFAULTS, TrainingSettings

TRAIN = "train"
TEST = "test"


def with_split(
    records: DataFrame,
    label_col: str,
    key_col: str = "record_id",
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Add ``subset`` (``train`` or ``test``), a cross-validation ``fold`` for train records, and ``is_fitted``.

    Each class is ordered by a hash of the seed and the key. The first ``test_share`` of its records, rounded to the
    nearest whole record, form the test set, and the rest are assigned to folds round-robin. The first
    ``max_fit_records`` train records of each class are used for fitting. The same records therefore get the same
    split regardless of cluster or row order.
    """
    test_size = F.round(F.col("group_size") * settings.test_share).cast("bigint")
    train_index = F.col("position") - test_size
    split_columns = {
        "subset": F.when(train_index < 0, TEST).otherwise(TRAIN),
        "fold": F.when(
            train_index >= 0, F.pmod(train_index, settings.folds).cast("int")
        ),
        "is_fitted": (
            train_index >= 0
            if settings.max_fit_records is None
            else train_index.between(0, settings.max_fit_records - 1)
        ),
    }
    shuffled = with_shuffled_position(records, key_col, [label_col], settings.seed)
    return shuffled.withColumns(split_columns).select(*records.columns, *split_columns)
