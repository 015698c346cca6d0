"""Naive reference implementations used to verify the library's results."""

import re
from dataclasses import dataclass, field

import numpy as np

from planlabel import schema


def decode(content: bytes) -> tuple[str, str]:
    """Return the detected encoding and decoded text of a file."""
    for encoding in ("utf-8", "cp1252", "latin-1"):
        try:
            return encoding, content.removeprefix(b"\xef\xbb\xbf").decode(encoding)
        except UnicodeDecodeError:
            continue
    raise AssertionError("latin-1 decodes everything")


def split_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return ``None`` on an unterminated quote."""
    records = []
    cells = [""]
    state = "start"
    line_start = 0
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        if state == "quoted":
            if pair == '""':
                position += 1
            if pair == '""' or character != '"':
                cells[-1] += character
            else:
                state = "plain"
        elif character == "\n" or pair == "\r\n":
            if position > line_start:
                records.append(cells)
            position += pair == "\r\n"
            cells = [""]
            state = "start"
            line_start = position + 1
        elif character == ",":
            cells, state = [*cells, ""], "start"
        elif character == '"' and state == "start":
            state = "quoted"
        else:
            cells[-1], state = cells[-1] + character, "plain"
        position += 1
    if state == "quoted":
        return None
    return records + [cells] * (position > line_start)


@dataclass
class Sheet:
    """The result of parsing one input file. ``records`` is populated only for accepted files."""

    encoding: str
    verdict: str
    names: list[str] | None = None
    unnamed: int | None = None
    record_count: int | None = None
    records: list[dict] = field(default_factory=list)


def read_sheet(content: bytes) -> Sheet:
    """Decode, parse and validate a CSV file."""
    encoding, text = decode(content)
    rows = split_csv(text)
    if rows is None or any(len(row) > len(rows[0]) for row in rows):
        return Sheet(encoding, "malformed")
    if not rows:
        return Sheet(encoding, "empty")
    headers = [name.strip() for name in rows[0]]
    columns_by_index = {
        i: schema.COLUMN_BY_HEADER.get(name, name)
        for i, name in enumerate(headers)
        if name and "Unnamed" not in name
    }
    column_names = list(columns_by_index.values())
    metadata = column_names, len(headers) - len(column_names), len(rows) - 1
    if len(set(column_names)) < len(column_names):
        return Sheet(encoding, "duplicate_column", *metadata)
    if not set(headers) & set(schema.HEADER_ALIASES[schema.STATUS]):
        return Sheet(encoding, "no_status", *metadata)
    padded_rows = [row + [""] * len(headers) for row in rows[1:]]
    records = [
        {
            name: None if row[i] in schema.NULL_MARKERS else row[i]
            for i, name in columns_by_index.items()
        }
        for row in padded_rows
    ]
    return Sheet(encoding, "accepted", *metadata, records)


_COVERED_PATTERN = r"\A(y|yes|part b[ \n]covered)\Z|\Acovered(?!(?s:.)*(condition|not))"
_NOT_COVERED_PATTERN = r"not covered|\A(n|no|not applicable|n/a|non-covered)\Z"


def _first_match(text: str, rules: dict[str, str]) -> str | None:
    return next(
        (label for pattern, label in rules.items() if re.search(pattern, text)), None
    )


def mentions(text: str) -> list[str]:
    """Return the restriction flags that the cleaning rules detect in a text."""
    patterns = {
        "PA": "pa|prior auth(orization)?|authorization required|must be approved|approval needed",
        "ST": "st|step[ -]therapy",
    }
    return [
        flag
        for flag, pattern in patterns.items()
        if re.search(rf"(?i)\b({pattern})\b", text)
    ]


def tokens(acronym: str) -> list[str]:
    """Return the restriction flags that the augmentation rules detect in an acronym."""
    acronym_tokens = {
        match[0].lower() for match in re.finditer(r"[A-Za-z0-9]++(?!\d)", acronym)
    }
    return [
        flag
        for flag, aliases in {"PA": {"pa"}, "ST": {"st", "dst"}}.items()
        if acronym_tokens & aliases
    ]


def _restricted_class(text: str) -> str | None:
    flags = mentions(text)
    return f"{schema.CONDITION} ({' & '.join(flags)} Required)" if flags else None


def clean(record: dict) -> dict | None:
    """Apply the cleaning rules to a sheet record. Return ``None`` if it is rejected."""
    status = (record[schema.STATUS] or "").strip().lower()
    acronym = record.get("acronym") or ""
    rules = {
        "cover(ed|age) with condition": schema.CONDITION,
        _COVERED_PATTERN: schema.COVERED,
        _NOT_COVERED_PATTERN: schema.NOT_COVERED,
    }
    label = _restricted_class(status) or _first_match(status, rules)
    if label == schema.CONDITION:
        label = _restricted_class(acronym) or label
    return label and record | {schema.STATUS: label} | (
        {"acronym": acronym} if "acronym" in record else {}
    )


def augment(record: dict) -> dict | None:
    """Apply the augmentation rules to a sheet record. Return ``None`` if it is rejected."""
    if None in record.values():
        return None
    rules = {
        _NOT_COVERED_PATTERN: schema.NOT_COVERED,
        "condition": schema.CONDITIONS,
        _COVERED_PATTERN: schema.COVERED,
    }
    base_label = _first_match(record[schema.STATUS].strip().lower(), rules)
    acronym = record.get("acronym", "").strip()
    label = token_class(acronym) or base_label
    return base_label and record | {schema.STATUS: label} | (
        {"acronym": acronym} if "acronym" in record else {}
    )


def token_class(acronym: str) -> str | None:
    """Return the class label implied by an acronym's PA, ST or DST token, if any."""
    flags = tokens(acronym)
    return (
        schema.CONDITIONS_ST
        if "ST" in flags
        else schema.CONDITIONS_PA if flags else None
    )


def to_dense_matrix(rows: list[dict], num_features: int | None = None) -> np.ndarray:
    """Convert sparse rows with ``slots`` and ``slot_values`` to a dense matrix."""
    matrix = np.zeros(
        (
            len(rows),
            num_features or 1 + max(slot for row in rows for slot in row["slots"]),
        )
    )
    for vector, row in zip(matrix, rows, strict=True):
        vector[row["slots"]] = row["slot_values"]
    return matrix


def within_group_distances(
    rows: list[dict], group_column: str
) -> dict[int, dict[int, float]]:
    """Return the squared Euclidean distance from each record to every other record in its group."""
    distances = {}
    for group_key in {row[group_column] for row in rows}:
        group_rows = [row for row in rows if row[group_column] == group_key]
        ids, vectors = [row["record_id"] for row in group_rows], to_dense_matrix(
            group_rows
        )
        gram = vectors @ vectors.T
        for record_id, squared_distances in zip(
            ids, gram.diagonal()[:, None] + gram.diagonal() - 2 * gram, strict=True
        ):
            distances[record_id] = {
                other_id: distance
                for other_id, distance in zip(
                    ids, squared_distances.tolist(), strict=True
                )
                if other_id != record_id
            }
    return distances
