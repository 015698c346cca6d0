"""Pipeline that turns raw documents into token ids in training order.

Each stage consumes the output of the previous one. Stage outputs are materialized as Parquet in the shared scratch
directory, so losing an executor only recomputes the current stage. Every stage except the last preserves its input
columns and updates ``n_chars``.

Each stage's operator defines how nulls, ties and duplicate rows are handled. Extra columns pass through unchanged,
regardless of their names, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.common import quote_identifier
from planlabel.llm.frames import materialize_and_clean_shuffle
from planlabel.llm.line_dedup import remove_similar_lines
from planlabel.llm.mixing import plan_mix, build_training_order, with_sequence_no
from planlabel.llm.near_dedup import drop_near_duplicates
from planlabel.llm.pieces import Tokenizer
from planlabel.llm.quality import apply_quality_rules
from planlabel.llm.queries import CURRICULUM, read_documents
from planlabel.sources.scratch import materialized

_OPERATOR_INPUTS = ("doc_id", "text", "source")


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator, packing pass-through columns into a struct so that its output can't overwrite them."""
    extra_cols = docs.drop(*_OPERATOR_INPUTS).columns
    extra_struct = F.struct(*(quote_identifier(name) for name in extra_cols))
    result = operator(docs.select(*_OPERATOR_INPUTS, extra_struct.alias("others")))
    restored = {name: F.col("others")[name] for name in extra_cols} | {
        "n_chars": F.length("text").cast("long")
    }
    return result.select(
        *(
            restored[name].alias(name) if name in extra_cols else name
            for name in docs.columns
        )
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are too short, repetitive or lose too much text."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, and drop documents that lose all their lines."""
    has_lines_left = "n_removed_lines = 0 OR n_removed_lines < n_lines"
    return _apply_preserving_columns(
        docs, lambda df: remove_similar_lines(df).filter(has_lines_left)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return _apply_preserving_columns(docs, drop_near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet per-source targets, and sort the result into training order."""
    return _apply_preserving_columns(
        docs, lambda df: build_training_order(plan_mix(df, CURRICULUM))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``. ``sequence_no`` is the training order."""
    return Tokenizer(spark).encode(with_sequence_no(docs), verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(
            spark, materialize_and_clean_shuffle(docs) if stage_index else docs, sf_dir
        )
    return docs
