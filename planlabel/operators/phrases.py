"""Detectors built from user-defined phrase lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.functions.detectors import ASCII_ALPHANUMERIC
from planlabel.functions.text import is_null_marker, trim

_TOKEN_PATTERN = f"{ASCII_ALPHANUMERIC}+"


def _build_phrase_index(phrases: DataFrame) -> DataFrame:
    """Return each flag's distinct phrases with their regex and their first token, if any, as ``anchor``."""
    escaped_phrase = F.regexp_replace("phrase", r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{ASCII_ALPHANUMERIC})"),
        escaped_phrase,
        F.lit(f"(?!{ASCII_ALPHANUMERIC})"),
    )
    return (
        phrases.select("flag", F.lower(trim("phrase")).alias("phrase"))
        .filter("phrase != ''")
        .distinct()
        .withColumns(
            {
                "anchor": F.regexp_extract("phrase", _TOKEN_PATTERN, 0),
                "pattern": pattern,
            }
        )
    )


def phrase_flags(codes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the ``phrases`` matched in the expansion or explanation, grouped by record and flag.

    Phrases are matched literally, in lowercase, with no adjacent ASCII letter or digit. A phrase's first token
    is therefore a whole token in any text it matches. Using that token as the join key makes the cost scale
    with text length rather than the number of phrases. An empty token is added to every text so that
    symbol-only phrases can also match.
    """
    tokens = F.array_union(
        F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0), F.array(F.lit(""))
    )
    return (
        codes.select(
            "record_id", F.explode(F.array("expansion", "explanation")).alias("cell")
        )
        .filter(~is_null_marker("cell"))
        .select("record_id", F.lower("cell").alias("text"))
        .withColumn("anchor", F.explode(tokens))
        .join(_build_phrase_index(phrases), "anchor")
        .filter("phrase = anchor OR (contains(text, phrase) AND text RLIKE pattern)")
        .groupBy("record_id", "flag")
        .agg(F.sort_array(F.collect_set("phrase")).alias("phrases"))
    )
