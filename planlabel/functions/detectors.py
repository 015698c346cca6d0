"""Detectors for prior authorization (PA) and step therapy (ST) in free text.

All detectors are case-insensitive but use different boundary rules:

===================  ==================  ========  ========  =======  ==============
detector             used by             ``PA-2``  ``PA_X``  ``DST``  ``Prior Auth``
===================  ==================  ========  ========  =======  ==============
``WORD_DETECTOR``    the cleaner         yes       no        no       yes
``TOKEN_DETECTOR``   the augmenter       yes       yes       yes      no
``STRICT_DETECTOR``  audits              no        yes       no       yes
===================  ==================  ========  ========  =======  ==============

None of them produces false positives on strings such as ``PA2``, ``PAST`` or ``STEP``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlabel.functions.common import ColumnOrName
from planlabel.functions.text import WORD_CHARACTER, or_empty

# Long-form phrases for each restriction.
PA_PHRASES = (
    "prior authorization",
    "prior auth",
    "authorization required",
    "must be approved",
    "approval needed",
)
ST_PHRASES = ("step therapy", "step-therapy")

ASCII_ALPHANUMERIC = "[A-Za-z0-9]"


def _alternation_pattern(literals: Sequence[str]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, literals))})"


def _with_boundaries(excluded_chars: str, pattern: str) -> str:
    return f"(?<!{excluded_chars})(?:{pattern})(?!{excluded_chars})"


def word_pattern(literals: Sequence[str]) -> str:
    """Build a regex matching any of ``literals`` with no adjacent Unicode letter, digit or underscore."""
    # Java's lookbehind checks one UTF-16 code unit, so it would miss letters outside the Basic Multilingual Plane.
    return (
        f"(?:^|[^{WORD_CHARACTER}]){_alternation_pattern(literals)}(?!{WORD_CHARACTER})"
    )


def token_pattern(tokens: Sequence[str]) -> str:
    """Build a regex matching any of ``tokens`` with no adjacent ASCII alphanumeric or trailing Unicode digit."""
    return (
        _with_boundaries(ASCII_ALPHANUMERIC, _alternation_pattern(tokens))
        + r"(?!\p{Nd})"
    )


def strict_pattern(code: str, phrases: Sequence[str]) -> str:
    """Build a regex matching a code or phrase with no adjacent ASCII alphanumeric, excluding codes like ``PA-2``."""
    return _with_boundaries(
        ASCII_ALPHANUMERIC,
        f"{_alternation_pattern(phrases)}|{_alternation_pattern([code])}(?!(?s:.)[0-9])",
    )


@dataclass(frozen=True)
class RestrictionDetector:
    """Regex-based detector with one pattern per restriction. Null text never matches."""

    name: str
    pa_pattern: str
    st_pattern: str

    def pa(self, text: ColumnOrName) -> Column:
        """Check whether the text mentions prior authorization."""
        return F.rlike(or_empty(text), F.lit(self.pa_pattern))

    def st(self, text: ColumnOrName) -> Column:
        """Check whether the text mentions step therapy."""
        return F.rlike(or_empty(text), F.lit(self.st_pattern))


WORD_DETECTOR = RestrictionDetector(
    "word", word_pattern(["pa", *PA_PHRASES]), word_pattern(["st", *ST_PHRASES])
)
TOKEN_DETECTOR = RestrictionDetector(
    "token", token_pattern(["pa"]), token_pattern(["st", "dst"])
)
STRICT_DETECTOR = RestrictionDetector(
    "strict", strict_pattern("pa", PA_PHRASES), strict_pattern("st", ST_PHRASES)
)
