"""Assign unique IDs to labelled records consistently across training and evaluation.

The train/test split is based on record IDs, so both jobs must assign the same ID to a record, even when source IDs
are missing or duplicated. This takes two steps to avoid shuffling text columns: ``with_origin`` works row by row, and
``with_unique_ids`` runs on the narrower rows left after vectorization or scoring.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.text import null_if_marker
from planlabel.operators.labelling import is_training_record
from planlabel.operators.numbering import with_position
from planlabel.schema import CODE_COLUMNS, SOURCE_COLUMNS

ORIGIN_COLUMNS = ("given_id", "precedence")


def with_origin(codes: DataFrame) -> DataFrame:
    """Add ``ORIGIN_COLUMNS``, which are independent of the table's format, file layout and other rows.

    ``given_id`` is the ``record_id``, falling back to a hash of the source lineage columns and then to a content
    hash. ``precedence`` is the sort key for rows that share an ID. Training records sort first, so their positions
    are stable regardless of which other rows a job filters out.
    """
    content_hash = F.xxhash64(*map(null_if_marker, CODE_COLUMNS))
    id_candidates = [F.col("record_id")] if "record_id" in codes.columns else []
    if set(SOURCE_COLUMNS) <= set(codes.columns):
        id_candidates.append(
            F.xxhash64(*(F.col(name).cast("string") for name in SOURCE_COLUMNS))
        )
    precedence = F.struct(
        (~is_training_record(codes).eqNullSafe(True)).alias("unusable"),
        content_hash.alias("content"),
    )
    return codes.withColumns(
        {"given_id": F.coalesce(*id_candidates, content_hash), "precedence": precedence}
    )


def with_unique_ids(materialized_df: DataFrame) -> DataFrame:
    """Add a unique ``record_id`` and ``copy_no``, the one-based row number within each ``given_id``.

    The first occurrence keeps its ``given_id``. The sort is skipped when there are no duplicate IDs.
    """
    if materialized_df.select(F.count("*") == F.count_distinct("given_id")).first()[0]:
        numbered_df = materialized_df.withColumn("position", F.lit(0))
    else:
        # Identical rows are interchangeable, so any tiebreaker works. It also spreads duplicates across tasks.
        tiebreak_df = materialized_df.withColumn(
            "_tie", F.monotonically_increasing_id()
        )
        numbered_df = with_position(tiebreak_df, ["precedence", "_tie"], ["given_id"])
    id_columns = {
        "copy_no": F.expr("int(position + 1)"),
        "record_id": F.expr(
            "if(position = 0, given_id, xxhash64(given_id, bigint(position)))"
        ),
    }
    return numbered_df.withColumns(id_columns).drop("precedence", "position", "_tie")
