"""Detect credentials in text using only built-in Spark functions and no shuffle.

Regex patterns detect secrets with a known format. The entropy scan detects random-looking strings: it extracts runs of
a character class as candidates and slides a window over each. A window of ``w`` characters with counts ``c`` has
Shannon entropy ``log2(w) - sum(c * log2(c)) / w``. Each step changes two counts, so only two terms need updating.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal, named_struct
from planlabel.llm.frames import expand_struct
from planlabel.llm.text import document_text, index_range, bind_once

# Fixed-point unit for entropy terms, so incremental updates over a long string do not accumulate rounding error.
_BIT_UNIT = 2.0**-32
_MATCHES_PER_BLOCK = 128


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match is reported if group ``value_group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    value_group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` has at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.9
    ),
)

# Common false positives of the entropy scan. Candidates that contain a match for any of these are not reported.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[0-9]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]++)?[0-9]*+(?:[+/_-]|$))++$",  # words, slugs and paths
    r"^[a-z]*+(?:[A-Z][a-z]{2,}+)++$",  # camel-case names
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity hashes
    r"(?i:example|placeholder|changeme|abcdefgh|01234567)",  # documentation placeholders and sequential characters
)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of a string of ``char_class`` characters, in bits per character."""
    window_size = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) / _BIT_UNIT)
        for count in range(window_size + 1)
    ]
    term_lookup = complex_literal(terms, "array<bigint>")
    alphabet = F.lit(char_class.alphabet)

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state.counts[symbol]
        return named_struct(
            counts=F.transform(
                state.counts,
                lambda old, i: F.when(i == symbol, old + delta).otherwise(old),
            ),
            total=state.total - term_lookup[count] + term_lookup[count + delta],
            lowest=state.lowest,
        )

    def find_min_term_sum(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            with_min = state.withField("lowest", F.least(state.lowest, state.total))
            trimmed = F.when(
                i >= window_size, update_count(with_min, symbols[i - window_size], -1)
            ).otherwise(state)
            return bind_once(
                trimmed,
                lambda trimmed_state: update_count(trimmed_state, symbols[i], +1),
            )

        initial = named_struct(
            counts=F.array_repeat(F.lit(0), len(char_class.alphabet)),
            total=F.lit(0).cast("long"),
            lowest=F.lit(terms[-1]).cast("long"),
        )
        return F.aggregate(
            index_range(F.size(symbols)),
            initial,
            slide_window,
            lambda acc: F.least(acc.lowest, acc.total),
        )

    min_term_sum = bind_once(
        F.transform(
            F.split(candidate, ""), lambda char: F.position(char, alphabet) - 1
        ),
        find_min_term_sum,
    )
    return math.log2(window_size) - min_term_sum * _BIT_UNIT / window_size


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _find_spans(
    text: Column,
    kind: str,
    rank: int,
    regex: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost, non-overlapping regex matches that satisfy ``predicate``.

    Spark returns the matches and the gaps between them, but not their offsets, so each end offset is a prefix sum of
    their lengths. Per-block subtotals reduce the otherwise quadratic cost for texts with many matches.
    """
    block_size = _MATCHES_PER_BLOCK

    def build_spans(matches: Column, indices: Column, increments: Column) -> Column:
        def build_span(subtotals: Column, i: Column) -> Column:
            full_blocks = (i / block_size).cast("int")
            remainder = i % block_size
            lengths = F.concat(
                F.slice(subtotals, 1, full_blocks),
                F.slice(increments, i - remainder + 1, remainder + 1),
            )
            length = F.length(matches[i])
            return bind_once(
                _array_sum(lengths),
                lambda end: named_struct(
                    start=end - length, rank=F.lit(rank), end=end, kind=F.lit(kind)
                ),
            )

        block_indices = index_range((F.size(increments) / block_size).cast("int"))
        return bind_once(
            F.transform(
                block_indices,
                lambda i: _array_sum(
                    F.slice(increments, i * block_size + 1, block_size)
                ),
            ),
            lambda subtotals: F.transform(indices, lambda i: build_span(subtotals, i)),
        )

    def filter_and_locate(matches: Column) -> Column:
        increments = F.zip_with(
            F.split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return bind_once(
            F.filter(index_range(F.size(matches)), lambda i: predicate(matches[i])),
            lambda indices: bind_once(
                F.when(F.size(indices) > 0, increments),
                lambda bound: build_spans(matches, indices, bound),
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(regex), 0), filter_and_locate)


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, pattern.regex, pattern.value_group))
            >= pattern.min_length
        )

    return _find_spans(text, pattern.kind, rank, pattern.regex, meets_min_length)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def is_secret(candidate: Column) -> Column:
        is_allowed = (
            candidate.rlike("|".join(f"(?:{regex})" for regex in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~is_allowed & (
            max_window_entropy(candidate, char_class) >= char_class.min_bits
        )

    return _find_spans(
        text,
        char_class.kind,
        rank,
        f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
        is_secret,
    )


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    character_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each finding.

    Offsets are zero-based and in code points. Each kind is scanned independently, so findings of different kinds may
    overlap. Findings are sorted by start offset, with ties broken by the order the kinds are listed in, patterns first.
    ``allow_list`` applies only to the entropy scan.

    Rows are processed independently, so null ids and duplicate rows need no special handling, and streaming DataFrames
    are supported. Empty text produces no findings.
    """
    text = document_text()
    span_arrays = [
        _find_pattern_spans(text, pattern, rank)
        for rank, pattern in enumerate(patterns)
    ]
    for rank, char_class in enumerate(character_classes, len(patterns)):
        span_arrays.append(_find_entropy_spans(text, char_class, rank, allow_list))
    secrets = F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: named_struct(kind=span.kind, start=span.start, end=span.end),
    )
    return expand_struct(docs, named_struct(secrets=secrets))
