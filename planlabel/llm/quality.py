"""Quality rules, in built-in functions only.

The base rules judge a text by itself. The line-frequency rule looks across a host: a line that many of its
documents share is boilerplate and is removed, and a document that was little else is rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import named_struct
from planlabel.llm.frames import (
    join_as_struct,
    prepare_skew_join,
    materialize_and_clean_shuffle,
    expand_struct,
)
from planlabel.llm.text import (
    document_text,
    has_word,
    index_range,
    join_lines,
    bind_once,
    split_lines,
    split_words,
)
from planlabel.sources.scratch import materialized

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules.

    A text fails the base rules with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them
    in repeated three-word windows. A line is boilerplate if it is in more than ``max_line_documents`` documents of a
    host and also in more than ``max_line_percent`` of them. A document is depleted if more than
    ``max_removed_percent`` of its words are boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: float = 50
    max_line_documents: int = 4
    max_line_percent: float = 0.5
    max_removed_percent: float = 60


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Each window becomes one number, with its hash as the quotient and its start as the remainder. Sorting these
    brings equal windows together, and only neighbours with one hash are compared word by word.
    """
    count = F.size(words)

    def key(start: Column) -> Column:
        window_hash = F.xxhash64(
            *(words[start + step] for step in range(_REPEAT_NGRAM_SIZE))
        )
        return (
            F.call_function("div", F.shiftrightunsigned(window_hash, 2), count) * count
            + start
        )

    def covered(keys: Column) -> Column:
        def both_windows(place: Column) -> Column:
            first, second = (
                (keys[place + step] % count).cast("int") for step in (0, 1)
            )
            equal = F.slice(words, first + 1, _REPEAT_NGRAM_SIZE) == F.slice(
                words, second + 1, _REPEAT_NGRAM_SIZE
            )
            return F.when(
                equal,
                F.concat(
                    *(
                        F.sequence(start, start + _REPEAT_NGRAM_SIZE - 1)
                        for start in (first, second)
                    )
                ),
            )

        alike = F.filter(
            index_range(F.size(keys) - 1),
            lambda place: keys[place + 1] - keys[place] < count,
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.array_compact(F.transform(alike, both_windows)))
            )
        )

    return bind_once(
        F.sort_array(F.transform(index_range(count - _REPEAT_NGRAM_SIZE + 1), key)),
        covered,
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    worded_lines = F.filter(split_lines(text), has_word)

    def measure(words: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS)),
            "n_dup_lines": bind_once(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in measures.items()}
        )

    return bind_once(split_words(text), measure)


def _hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """A narrow row per line with a word. Lines are alike if they differ only in case, spacing and numbers."""
    lines = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.xxhash64(host).alias("host"),
        F.posexplode(split_lines(document_text())).alias("line_no", "line"),
    )
    summary = bind_once(
        split_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0")),
        lambda words: named_struct(
            line_hash=F.xxhash64(F.array_join(words, " ")), words=F.size(words)
        ),
    )
    return expand_struct(lines, summary).filter("words > 0").drop("line")


@materialized
def find_boilerplate(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    """The ``line_numbers`` of the boilerplate of each document that has any, and the ``words`` in these lines.

    Only hashes are shuffled. Distinct documents are counted in two steps, the first of them keyed by document too, so
    that neither a hot host nor a hot line meets in one task.
    """
    lines = materialize_and_clean_shuffle(_hash_lines(docs, host))
    hosts = lines.groupBy("host").agg(
        F.count_distinct("doc_id").alias("host_documents")
    )
    shared = (
        lines.groupBy("host", "line_hash")
        .agg(F.count_distinct("doc_id").alias("documents"))
        .filter(F.col("documents") > rules.max_line_documents)
    )
    frequent = materialize_and_clean_shuffle(
        shared.join(prepare_skew_join(hosts), "host")
        .filter(
            100 * F.col("documents") > rules.max_line_percent * F.col("host_documents")
        )
        .select("host", "line_hash")
    )
    return (
        lines.join(frequent, ["host", "line_hash"], "left_semi")
        .groupBy("doc_id", "line_no")
        .agg(F.max("words").alias("words"))
        .groupBy("doc_id")
        .agg(
            F.collect_list("line_no").alias("line_numbers"),
            F.sum("words").alias("words"),
        )
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Remove the boilerplate from ``text`` and judge every row.

    Adds the ``text_measures`` of the text as it came, ``base_failed``, ``n_removed_lines``, ``n_removed_words``,
    ``depleted`` and ``kept``, which holds if the document neither failed nor is depleted.

    A figure that is exactly at its limit passes. An empty text fails the base rules. Null is a host like any other.
    Rows that share an id count as one document, and all lose the same line numbers. A row without an id isn't
    counted and loses no lines.
    """
    # Measuring comes before the join, so texts are shuffled only for a caller that wants them back.
    measured = expand_struct(docs, compute_text_metrics(document_text()))
    joined, name = join_as_struct(measured, find_boilerplate(docs, rules, host))
    found, words = F.col(name), F.col("n_words")
    removed_words = F.coalesce(found.words, F.lit(0))
    base_failed = (words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * words
    )
    depleted = 100 * removed_words > rules.max_removed_percent * words
    remainder = bind_once(
        split_lines(F.col("text")),
        lambda lines: join_lines(
            lines, F.array_except(index_range(F.size(lines)), found.line_numbers)
        ),
    )
    verdict = {
        "text": F.when(found.isNull(), F.col("text")).otherwise(remainder),
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(found.line_numbers), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": removed_words,
        "depleted": depleted,
        "kept": ~(base_failed | depleted),
    }
    return joined.withColumns(verdict).drop(name)
