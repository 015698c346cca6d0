"""Exact corpus token statistics, computed from a single histogram of document lengths.

The corpus is tokenized once, and counts per length are partially aggregated before the shuffle. A corpus of ``n``
tokens has at most ``sqrt(2 * n) + 1`` distinct lengths, so the histogram is small. Totals, quantiles and truncation
statistics are all derived from its suffix sums.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal
from planlabel.llm.frames import materialize_and_clean_shuffle, with_prefix_sums
from planlabel.sources.scratch import materialized

_RANGE_BITS = 6


@materialized
def length_histogram(docs: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct value of ``length``, such as ``Tokenizer.token_count()``, with these columns:

    - ``n_tokens`` and ``documents``: the length and its row count;
    - ``documents_at_least`` and ``tokens_at_least``: the row and token counts of documents at least this long;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length;
    - ``quantile``: the fraction of rows at most this long;
    - ``total_documents`` and ``total_tokens``.

    All rows are counted, including duplicates and rows with null ids. A null length is treated as 0.
    """
    lengths_df = docs.select(
        F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens")
    )
    counts_df = materialize_and_clean_shuffle(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    )
    n_tokens = F.col("n_tokens")
    documents = F.col("documents")
    tokens = n_tokens * documents
    total_documents, total_tokens = (
        F.lit(total).cast("long")
        for total in counts_df.select(F.sum(documents), F.sum(tokens)).first()
    )
    suffix_sums_df = with_prefix_sums(
        counts_df,
        [],
        -F.shiftright(n_tokens, _RANGE_BITS),
        [-n_tokens],
        longer=documents,
        in_longer=tokens,
    )
    longer_docs = F.col("longer")
    longer_doc_tokens = F.col("in_longer")
    return suffix_sums_df.select(
        n_tokens,
        documents,
        (longer_docs + documents).alias("documents_at_least"),
        (longer_doc_tokens + tokens).alias("tokens_at_least"),
        (total_tokens - longer_doc_tokens + longer_docs * n_tokens).alias(
            "truncated_tokens"
        ),
        ((total_documents - longer_docs) / total_documents).alias("quantile"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def compute_truncation_stats(
    histogram_df: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count the documents truncated and the tokens kept and lost at each context ``limit``."""
    exceeds_limit = F.col("n_tokens") > F.col("limit")
    # Suffix sums decrease with length, so the maximum above a limit is the total for all documents above it.
    truncated_docs = F.max(
        F.when(exceeds_limit, F.col("documents_at_least")).otherwise(0)
    )
    tokens_lost = F.max(
        F.when(exceeds_limit, F.col("tokens_at_least")).otherwise(0)
    ) - truncated_docs * F.col("limit")
    return (
        histogram_df.withColumn(
            "limit", F.explode(complex_literal(list(limits), "array<bigint>"))
        )
        .groupBy("limit")
        .agg(
            truncated_docs.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def compute_length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability (``share``) in [0, 1], return the smallest ``n_tokens`` whose quantile reaches it."""
    fractions = [
        Fraction(probability).limit_denominator() for probability in probabilities
    ]
    targets = [
        {"share": float(frac), "parts": frac.numerator, "whole": frac.denominator}
        for frac in fractions
    ]
    return (
        histogram_df.select(
            "*",
            F.inline(
                complex_literal(
                    targets, "array<struct<share double, parts bigint, whole bigint>>"
                )
            ),
        )
        .filter(
            "(total_documents - documents_at_least + documents) * whole >= total_documents * parts"
        )
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
