"""Column expressions for working with words and lines of text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITESPACE = " \t\n\v\f\r"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. ``lower`` is the fast path for ASCII-only text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return F.array_remove(F.split(text, f"[{_ASCII_WHITESPACE}]+"), "")


def word_count(text: Column) -> Column:
    """Return the number of words in the text."""
    return F.size(split_words(text)).cast("long")


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return F.ltrim(text, F.lit(_ASCII_WHITESPACE)) != ""


def split_lines(text: Column) -> Column:
    """Split text into lines, keeping empty lines."""
    return F.split(text, "\n")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``. The empty range needs a guard because ``sequence`` would count down."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def join_lines(lines: Column, line_numbers: Column) -> Column:
    """Join the lines at the zero-based ``line_numbers`` with newlines, in their original order."""
    return F.array_join(
        F.transform(F.sort_array(line_numbers), lambda i: lines[i]), "\n"
    )
