"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that collide with the operators' intermediate columns or require escaping.
CONFLICTING_COLUMNS = (
    *(
        "_fields",
        "_FINDINGS",
        "_group",
        "_stretch",
        "_lot",
        "_before",
        "_demand",
        "_file",
        "_row",
        "others",
        "count",
    ),
    *(
        "line",
        "line_no",
        "words",
        "host",
        "digest",
        "bucket",
        "component",
        "body",
        "fingerprint",
        "label",
        "a.b `c`",
    ),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so that texts with different seeds are unlikely to overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 9)))
        for _ in range(num_words)
    )


def create_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from texts (assigned zero-based IDs) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    complete_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows_with_ids
    ]
    return create_local_dataframe(spark, complete_rows, SCHEMA)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_columns_preserved(rows: list, *extra_columns: str) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def assert_handles_empty_input(
    operator, docs: DataFrame, expected_columns: list[str]
) -> None:
    result_df = operator(docs.limit(0))
    assert (result_df.columns, result_df.collect()) == (expected_columns, [])


LONG_TEXT = "\n".join(random_text(seed, 200) for seed in range(1000, 1500))
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n\n\x0b", "en", None),
    (None, random_text(1, 60), "en", "web"),
    (None, None, None, None),
    (5, random_text(2, 60), None, "web"),
    (5, random_text(2, 60), None, "web"),
    (-(2**63), "Ünï códe 😀 \0 ＡＢ", "de", "é"),
    (2**63 - 1, LONG_TEXT, "fr", "books"),
]
