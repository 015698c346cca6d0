"""Unigram and bigram extraction and TF-IDF weighting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.text import WORD_CHARACTER, descriptive_text
from planlabel.operators.numbering import top_n_rows


def with_terms(codes: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``terms``: the unigrams of a code's descriptive text, excluding stop words, followed by its bigrams.

    A token is a run of at least two letters, digits or underscores. Bigrams are built after filtering, so they
    can span removed text.
    """
    tokens = F.regexp_extract_all(descriptive_text(), F.lit(WORD_CHARACTER + "{2,}"), 0)
    remover = StopWordsRemover(
        inputCol="_words", outputCol="_kept", stopWords=stop_words, caseSensitive=True
    )
    left_tokens = "slice(_kept, 1, greatest(size(_kept) - 1, 0))"
    right_tokens = "slice(_kept, 2, size(_kept))"
    bigrams = F.expr(
        f"zip_with({left_tokens}, {right_tokens}, (word, next) -> concat(word, ' ', next))"
    )
    tokenized = remover.transform(codes.withColumn("_words", tokens))
    return tokenized.withColumn("terms", F.concat("_kept", bigrams)).drop(
        "_words", "_kept"
    )


def term_counts(
    codes: DataFrame, stop_words: Sequence[str], keys: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return one row per record and distinct ``term``, with the term frequency in ``occurrences``.

    Counts are computed as run lengths in each record's sorted terms to avoid a shuffle.
    """
    is_run_boundary = "i = 0 OR i = size(terms) OR get(terms, i) != get(terms, i - 1)"
    return (
        with_terms(codes, stop_words)
        .selectExpr(*keys, "sort_array(terms) AS terms")
        .selectExpr(
            "*", f"filter(sequence(0, size(terms)), i -> {is_run_boundary}) AS bounds"
        )
        .selectExpr("*", "posexplode(slice(bounds, 2, size(bounds))) AS (run, end)")
        .selectExpr(
            *keys, "terms[end - 1] AS term", "bigint(end - bounds[run]) AS occurrences"
        )
    )


def top_terms(codes: DataFrame, stop_words: Sequence[str], max_terms: int) -> DataFrame:
    """Return the ``max_terms`` most frequent terms with their smoothed ``idf`` and a ``slot`` in code point order.

    Ties are broken by term sort order, whereas ``CountVectorizer`` breaks them nondeterministically.
    """
    total_records = codes.agg(F.count("*")).scalar()
    frequent_terms = (
        term_counts(codes, stop_words, keys=())
        .groupBy("term")
        .agg(
            F.sum("occurrences").alias("total_count"),
            F.count("*").alias("record_count"),
        )
        .orderBy(F.desc("total_count"), "term")
        .limit(max_terms)
    )
    return top_n_rows(frequent_terms, max_terms, ["term"]).select(
        "term",
        F.expr("position - 1 AS slot"),
        "total_count",
        "record_count",
        (F.log((total_records + 1) / (F.col("record_count") + 1)) + 1).alias("idf"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features. A setting caps their number, so they can be embedded in the query plan."""

    stop_words: Sequence[str]
    terms: Sequence[str]
    idf: Sequence[float]

    @classmethod
    def learn(
        cls, codes: DataFrame, stop_words: Sequence[str], max_terms: int
    ) -> "Vocabulary":
        """Fit a vocabulary of the most frequent terms in ``codes``, in code point order."""
        rows = sorted(
            top_terms(codes, stop_words, max_terms).collect(), key=lambda row: row.slot
        )
        return cls(stop_words, [row.term for row in rows], [row.idf for row in rows])

    def with_weights(self, codes: DataFrame) -> DataFrame:
        """Add ``tfidf``: the ascending ``indices`` of a code's vocabulary terms and their L2-normalized ``values``."""
        # MLlib rejects an empty vocabulary. The empty string is a safe placeholder because it is never a term.
        terms, idf = (list(self.terms), self.idf) if self.terms else ([""], [1.0])
        weighted = with_terms(codes, self.stop_words)
        for stage in (
            CountVectorizerModel.from_vocabulary(
                terms, inputCol="terms", outputCol="_counts"
            ),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_raw"
            ),
            Normalizer(p=2.0, inputCol="_raw", outputCol="_unit"),
        ):
            weighted = stage.transform(weighted)
        return weighted.withColumn("tfidf", F.unwrap_udt("_unit")).drop(
            "terms", "_counts", "_raw", "_unit"
        )
