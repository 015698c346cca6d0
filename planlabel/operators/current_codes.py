"""The latest status for each payer, state and acronym."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.text import clean_acronym
from planlabel.operators.numbering import top_n_rows_per_group
from planlabel.schema import STATUS

MERGE_KEY = ("payer_name", "state_name", "acronym_clean")


def to_change_records(cleaned_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project cleaned codes onto the current-codes schema, dropping rows with an incomplete merge key."""
    return cleaned_df.select(
        "payer_name",
        "state_name",
        clean_acronym().alias("acronym_clean"),
        "record_id",
        STATUS,
        F.coalesce("issued_at", "received_at").alias("effective_at"),
        *passthrough_cols,
    ).filter(
        "payer_name IS NOT NULL AND state_name IS NOT NULL AND acronym_clean != ''"
    )


def get_latest_changes(changes: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Return the latest change per key by ``effective_at``, breaking ties by the highest ``record_id``.

    Taking the maximum makes merges idempotent and order-independent.
    """
    order_by = [F.desc("effective_at"), F.desc("record_id")]
    return top_n_rows_per_group(
        changes, 1, order_by, [*MERGE_KEY, *extra_key_cols]
    ).drop("position")
