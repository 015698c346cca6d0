"""Expressions for decoding and parsing CSV file contents stored in a column.

Spark's CSV reader applies one encoding and one header to all input files, and silently accepts undecodable bytes
and truncated uploads. Delivered files vary in all these respects, so each is parsed with string functions.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlabel.functions.text import or_empty

# cp1252 equals latin-1 except between 0x80 and 0x9F, where it leaves five bytes undefined.
_CP1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_DEFINED_IN_CP1252 = "".join(
    latin1_char for latin1_char, cp1252_char in _CP1252.items() if cp1252_char
)
_UNDEFINED_IN_CP1252 = "".join(
    latin1_char for latin1_char, cp1252_char in _CP1252.items() if not cp1252_char
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_UNCLOSED_CELL = rf'\A"{_QUOTED_CONTENT}\z'

# Matches one segment of a quoted field: plain text, then either an escaped quote or the closing quote and the rest.
_QUOTING = r'(?s)(?:\A"|\G)([^"]*+)"(?:(")|(.*))'


def is_utf8(content: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def is_cp1252(content: Column) -> Column:
    """Check whether the bytes are valid cp1252."""
    return ~F.decode(content, "ISO-8859-1").rlike(f"[{_UNDEFINED_IN_CP1252}]")


def choose_encoding(valid_utf8: Column, valid_cp1252: Column) -> Column:
    """Choose ``utf-8`` if valid, then ``cp1252``, falling back to ``latin-1``."""
    return F.when(valid_utf8, "utf-8").when(valid_cp1252, "cp1252").otherwise("latin-1")


def detect_encoding(content: Column) -> Column:
    """Return the first supported encoding that can decode the entire content."""
    return choose_encoding(is_utf8(content), is_cp1252(content))


def decode_bytes(content: Column, encoding: Column) -> Column:
    """Decode bytes to a string using the given encoding."""
    latin1_text = F.decode(content, "ISO-8859-1")
    return (
        F.when(encoding == "utf-8", content.cast("string"))
        .when(
            encoding == "cp1252",
            F.translate(latin1_text, _DEFINED_IN_CP1252, "".join(_CP1252.values())),
        )
        .otherwise(latin1_text)
    )


def decode(content: Column, encoding: Column) -> Column:
    """Decode file content to a string, stripping any leading UTF-8 byte order mark (BOM)."""
    after_bom = F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    return decode_bytes(
        F.when(F.startswith(content, F.lit(codecs.BOM_UTF8)), after_bom).otherwise(
            content
        ),
        encoding,
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD)), "")


def split_cells(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(records: Column) -> Column:
    """Check for an unclosed quote. Such a field extends to the end of the file, so only the last one is checked."""
    last_cell = F.try_element_at(
        split_cells(F.try_element_at(records, F.lit(-1))), F.lit(-1)
    )
    return or_empty(last_cell).rlike(_UNCLOSED_CELL)


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field returned by ``split_cells``."""
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _QUOTING, "$1$2$3")
    ).otherwise(cell)
