"""Test the file ingestion queries against the pure-Python reference implementation."""

import random
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from planlabel.plans import files
from planlabel.schema import CODE_COLUMNS, STATUS, TRAINING_CLASSES
from tests import by_hand, handmade
from tests.comparing import assert_same_rows

JOBS = {"clean": by_hand.clean, "augment": by_hand.augment}


@pytest.fixture(scope="module")
def scrambled_dir(spark, tmp_path_factory) -> str:
    # Fuzz data: random sequences of quotes, delimiters and invalid UTF-8 bytes, plus two very large files.
    rng = random.Random(0)
    fragments = [
        b'"',
        b'"',
        b'""',
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"Yes",
        b"NA",
        b"PA",
        b"\xc3\xa9",
        b"\x92",
        b"\x9d",
    ]
    headers = [
        b"Coverage Status,Acronym,,Note\n",
        b'\xef\xbb\xbf" Note","coverage status",x,y\r\n',
        b"",
    ]
    contents = [
        rng.choice(headers) + b"".join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(1500)
    ]
    contents += [
        headers[0] + b'Yes,"' + b'a""\n' * 200_000 + b'"',
        headers[0] + b"No,PA,,x\n" * 30_000,
    ]
    folder = tmp_path_factory.mktemp("scrambled")
    rows = [
        (file_id, "scrambled.csv", datetime(2026, 1, 1), content)
        for file_id, content in enumerate(contents)
    ]
    handmade.write_table(folder / "code_files.parquet", "code_files", rows)
    return str(folder)


@pytest.fixture(scope="module", params=["handmade_dir", "scrambled_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def contents(data_dir) -> dict[int, bytes]:
    return {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{data_dir}/code_files.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def sheets(contents) -> dict[int, by_hand.Sheet]:
    return {
        file_id: by_hand.read_sheet(content) for file_id, content in contents.items()
    }


def accepted_sheets(sheets):
    return [
        (file_id, sheet)
        for file_id, sheet in sheets.items()
        if sheet.verdict == "accepted"
    ]


def numbered_records(sheets):
    return [
        (file_id, *entry)
        for file_id, sheet in sheets.items()
        for entry in enumerate(sheet.records, 1)
    ]


def test_decoding(spark, data_dir, contents):
    expected = []
    for file_id, content in contents.items():
        encoding, text = by_hand.decode(content)
        expected.append((file_id, encoding, len(content), len(text), text))
    assert_same_rows(files.decode_code_files(spark, data_dir).collect(), expected)


def test_validation(spark, data_dir, sheets):
    expected = []
    for file_id, sheet in sheets.items():
        has_acronym = None if sheet.names is None else "acronym" in sheet.names
        expected.append(
            (
                file_id,
                sheet.verdict,
                sheet.names,
                sheet.unnamed,
                has_acronym,
                sheet.record_count,
            )
        )
    assert_same_rows(files.validate_code_files(spark, data_dir).collect(), expected)


def test_reading(spark, data_dir, sheets):
    expected = [
        (
            file_id,
            row_no,
            *map(record.get, CODE_COLUMNS),
            {name: cell for name, cell in record.items() if name not in CODE_COLUMNS},
        )
        for file_id, row_no, record in numbered_records(sheets)
    ]
    assert sorted(files.read_code_files(spark, data_dir).collect()) == sorted(expected)


def test_null_profile(spark, data_dir, sheets):
    expected = []
    for file_id, sheet in accepted_sheets(sheets):
        null_counts = {
            name: sum(record[name] is None for record in sheet.records)
            for name in sheet.names
        }
        expected += [
            (file_id, name, sheet.record_count, count, sum(null_counts.values()))
            for name, count in null_counts.items()
        ]
    assert_same_rows(files.file_null_profile(spark, data_dir).collect(), expected)


def test_retention(spark, data_dir, sheets):
    expected = []
    for file_id, sheet in accepted_sheets(sheets):
        for job, transform in JOBS.items():
            before = sheet.record_count
            after = sum(transform(record) is not None for record in sheet.records)
            expected.append(
                (
                    file_id,
                    job,
                    before,
                    before - after,
                    after,
                    100 * after / before if before else None,
                )
            )
    assert_same_rows(files.file_retention_summary(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    ("job", "query"),
    [("clean", files.clean_code_files), ("augment", files.augment_code_files)],
)
def test_labelling(spark, data_dir, sheets, job, query):
    expected = [
        (file_id, row_no, *map(labelled.get, CODE_COLUMNS))
        for file_id, row_no, record in numbered_records(sheets)
        if (labelled := JOBS[job](record))
    ]
    assert expected
    assert_same_rows(query(spark, data_dir).collect(), expected)


def test_table_jobs_respect_per_file_schema(spark, data_dir, sheets):
    def filter_training_record(record: dict) -> dict | None:
        is_complete = None not in record.values() and record.keys() >= set(CODE_COLUMNS)
        return record if is_complete and record[STATUS] in TRAINING_CLASSES else None

    expected = [
        (
            job,
            file_id,
            row_no,
            result[STATUS],
            {name: cell for name, cell in result.items() if name not in CODE_COLUMNS},
        )
        for job, transform in (JOBS | {"train": filter_training_record}).items()
        for file_id, row_no, record in numbered_records(sheets)
        if (result := transform(record))
    ]
    assert sorted(files.carry_extra_columns(spark, data_dir).collect()) == sorted(
        expected
    )


def test_lookalike_warnings(spark, data_dir, sheets):
    expected = []
    for file_id, sheet in accepted_sheets(sheets):
        acronyms = [
            record.get("acronym") or "" for record in sheet.records if record[STATUS]
        ]
        lookalikes = [
            acronym
            for acronym in acronyms
            if re.search("PA[23]|ST[12]|PAST|PART|STEP|DST", acronym.upper())
        ]
        for flag in ("PA", "ST"):
            if flagged := [
                acronym for acronym in lookalikes if flag in by_hand.mentions(acronym)
            ]:
                expected.append(
                    (file_id, flag, len(lookalikes), len(flagged), flagged[:3])
                )
    assert sorted(files.file_lookalike_warnings(spark, data_dir).collect()) == sorted(
        expected
    )


def expected_report_entries(job: str, record: dict) -> list[tuple[str, str]]:
    null_columns = [name for name, cell in record.items() if cell is None]
    entries = [
        ("retention", "read"),
        *(("missing_cells", name) for name in null_columns),
    ]
    if labelled := JOBS[job](record):
        flags = (by_hand.mentions if job == "clean" else by_hand.tokens)(
            record.get("acronym") or ""
        )
        return [
            *entries,
            ("retention", "kept"),
            ("classes", labelled[STATUS]),
            *(("acronym_matches", flag) for flag in flags),
        ]
    if STATUS in null_columns:
        return [*entries, ("retention", "missing_status")]
    if null_columns and job == "augment":
        return [*entries, ("retention", "missing_cell")]
    return [
        *entries,
        ("retention", "unrecognized_status"),
        ("unrecognized_statuses", record[STATUS].strip()),
    ]


def test_report(spark, data_dir, sheets):
    records = [record for *_, record in numbered_records(sheets)]
    expected = Counter(
        (job, *entry)
        for job in JOBS
        for record in records
        for entry in expected_report_entries(job, record)
    )
    assert {
        row[:3]: row.row_count
        for row in files.file_labelling_report(spark, data_dir).collect()
    } == expected


def test_fixture_files_cover_every_validation_result_and_encoding():
    parsed_sheets = [by_hand.read_sheet(content) for content in handmade.SHEETS]
    assert {sheet.verdict for sheet in parsed_sheets} == {
        "accepted",
        "empty",
        "no_status",
        "duplicate_column",
        "malformed",
    }
    assert {sheet.encoding for sheet in parsed_sheets} == {"utf-8", "cp1252", "latin-1"}
