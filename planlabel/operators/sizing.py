"""Estimate the size of the feature space for a raw code table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import truncate_to_month
from planlabel.operators.features import CATEGORY_KINDS, TERM, category_tokens
from planlabel.operators.labelling import normalize_nulls
from planlabel.operators.numbering import top_n_rows
from planlabel.operators.terms import with_terms

# A sketch counts exactly up to 2**14 values, and beyond that with a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def estimate_feature_cardinality(
    codes: DataFrame, stop_words: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts of payers, states, acronyms and terms, per month received and overall (``all``).

    Theta sketches depend only on the set of values, so duplicate rows have no effect. The monthly sketches
    are merged for the total to avoid a second scan.
    """
    kinds = (*CATEGORY_KINDS, TERM)
    exploded = (
        with_terms(normalize_nulls(codes), stop_words)
        .withColumns({**category_tokens(), "month": truncate_to_month("received_at")})
        .select(
            "month", *CATEGORY_KINDS, F.posexplode_outer("terms").alias("index", TERM)
        )
    )
    # Hash values because sketches ignore the empty string. Count categories only on a code's first exploded row.
    conditions = {
        kind: f"{kind} IS NOT NULL AND nvl(index, 0) = 0" for kind in CATEGORY_KINDS
    }
    conditions[TERM] = f"{TERM} IS NOT NULL"
    monthly = exploded.groupBy("month").agg(
        *(
            F.theta_sketch_agg(
                F.when(F.expr(condition), F.xxhash64(kind)), _SKETCH_LG_NOM_ENTRIES
            ).alias(kind)
            for kind, condition in conditions.items()
        )
    )
    overall = monthly.agg(
        *(F.theta_union_agg(kind, _SKETCH_LG_NOM_ENTRIES).alias(kind) for kind in kinds)
    )
    return (
        monthly.selectExpr("left(string(month), 7) AS period", *kinds)
        .unionByName(overall.withColumn("period", F.lit("all")))
        .unpivot("period", kinds, "kind", "sketch")
        .select(
            "period", "kind", F.theta_sketch_estimate("sketch").alias("distinct_values")
        )
    )


def frequent_terms(
    codes: DataFrame, stop_words: Sequence[str], max_terms: int
) -> DataFrame:
    """Return the ``max_terms`` most frequent terms in raw codes, ranked by frequency.

    Tasks partially aggregate terms before the shuffle, so exact counts cost about as much as a sketch would.
    """
    # A plain explode would make Catalyst filter on the terms first, and so compute them several times.
    term_totals = (
        with_terms(normalize_nulls(codes), stop_words)
        .select(F.explode_outer("terms").alias("term"))
        .dropna()
        .groupBy("term")
        .agg(F.count("*").alias("estimated_count"))
    )
    return top_n_rows(
        term_totals, max_terms, [-F.col("estimated_count"), "term"]
    ).withColumnRenamed("position", "term_rank")
