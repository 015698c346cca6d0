"""Expressions for normalizing manually entered text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlabel.functions.common import ColumnOrName, as_column, complex_literal
from planlabel.schema import NULL_MARKERS

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
WORD_CHARACTER = r"[\p{L}\p{N}_]"
UNKNOWN = "UNKNOWN"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_null_marker(cell: ColumnOrName) -> Column:
    """Check whether the value is a null marker such as ``N/A``. Returns null for null input."""
    return F.array_contains(complex_literal(NULL_MARKERS), as_column(cell))


def null_if_marker(cell: ColumnOrName) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    cell = as_column(cell)
    return F.when(~is_null_marker(cell), cell)


def or_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def fill_unknown(name: ColumnOrName) -> Column:
    """Replace a null payer or state name with ``UNKNOWN``."""
    return F.coalesce(name, F.lit(UNKNOWN))


def clean_acronym(acronym: ColumnOrName = "acronym") -> Column:
    """Trim and uppercase an acronym for use as a categorical value."""
    return F.upper(trim(acronym))


def descriptive_text() -> Column:
    """Concatenate and lowercase a code's expansion and explanation, skipping nulls."""
    return F.lower(F.concat_ws(" ", "expansion", "explanation"))


def truncate_text(text: ColumnOrName, width: ColumnOrName) -> Column:
    """Truncate text to ``width`` characters, appending ``...`` if it was longer."""
    truncated = F.concat(F.left(text, width), F.lit("..."))
    return F.when(F.length(text) > as_column(width), truncated).otherwise(
        as_column(text)
    )
