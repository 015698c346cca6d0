"""Test the jobs that read and write directories of CSV files."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from planlabel.schema import STATUS
from planlabel.sources.deliveries import read_codes, read_deliveries
from planlabel.sources.versions import VersionedFolder, resolve_input
from tests import by_hand, handmade

SHEETS = dict(enumerate(map(by_hand.read_sheet, handmade.SHEETS), 1))


def as_counter(records) -> Counter:
    return Counter(
        frozenset((name, value or None) for name, value in record.items())
        for record in records
    )


def read_written_records(spark, path) -> list[dict]:
    output_sheets = [
        by_hand.read_sheet(file.read_bytes())
        for file in Path(resolve_input(spark, str(path))).rglob("*.csv")
    ]
    assert {(sheet.encoding, sheet.verdict) for sheet in output_sheets} == {
        ("utf-8", "accepted")
    }
    return [record for sheet in output_sheets for record in sheet.records]


def own_cells(row) -> dict:
    """Convert a row of a mixed-schema table to a dict containing only its source file's columns."""
    record = row.asDict()
    extra_columns = record.pop("extra")
    missing_columns = record.pop("absent_cells")
    return {
        name: value for name, value in record.items() if name not in missing_columns
    } | extra_columns


def expected_cleaned_records() -> list[dict]:
    return [
        cleaned | {"source_file_id": str(file_id), "source_row_no": str(row_no)}
        for file_id, sheet in SHEETS.items()
        for row_no, record in enumerate(sheet.records, 1)
        if (cleaned := by_hand.clean(record))
    ]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("in box")
    for file_id, content in enumerate(handmade.SHEETS, 1):
        (folder / f"{file_id}__codes 100% é.csv").write_bytes(content)
    (folder / "notes.txt").write_text("not a sheet")
    return str(folder)


def test_files_without_id_prefix_get_distinct_ids(spark, tmp_path):
    for folder in ("january", "february"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "2026 codes.CSV").write_text("Coverage Status\nyes\n")
    assert (
        read_deliveries(spark, str(tmp_path)).select("file_id").distinct().count() == 2
    )


def test_duplicate_file_ids_are_disambiguated_or_rejected(spark, tmp_path):
    for name in ("january/1.csv", "february/1.csv", "1.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("Coverage Status\nyes\n")
    names_by_id = dict(
        read_deliveries(spark, str(tmp_path)).select("file_id", "file_name").collect()
    )
    assert len(names_by_id) == 3 and names_by_id[1] == "1.csv"
    (tmp_path / "1__again.csv").touch()
    with pytest.raises(ValueError, match="both claim the id 1"):
        read_deliveries(spark, str(tmp_path))


def test_reads_files_with_different_schemas_as_one_table(spark, tmp_path):
    valid_sheets = {file_id: sheet for file_id, sheet in SHEETS.items() if file_id <= 5}
    for file_id in valid_sheets:
        (tmp_path / f"part {file_id}.csv").write_bytes(handmade.SHEETS[file_id - 1])
    expected = [record for sheet in valid_sheets.values() for record in sheet.records]
    assert as_counter(
        map(own_cells, read_codes(spark, str(tmp_path)).collect())
    ) == as_counter(expected)


def test_splits_large_file_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    rows = [(record_id, f"Yes, {record_id}") for record_id in range(9999)] + [
        (9999, "it’s covered")
    ]
    lines = [
        "record_id,Coverage Status",
        *(f'{record_id},"{status}"' for record_id, status in rows),
    ]
    (tmp_path / "codes.csv").write_bytes("\r\n".join(lines).encode("cp1252"))
    actual = (
        read_codes(session, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert (
        sorted(row[:2] for row in actual) == rows
        and len({row.task for row in actual}) > 5
    )


@pytest.mark.parametrize(
    "top",
    [
        "\n\r\nAcronym,Coverage Status\n",
        "\ufeff\r\nAcronym,Coverage Status\r\n",
        '"Acronym\n\n",Coverage Status\n',
        '\ufeff"Acronym","Coverage Status"\r\n',
    ],
)
def test_parses_header_with_leading_blank_lines_or_embedded_newlines(
    spark, tmp_path, top
):
    # Synthetic headers that mimic messy spreadsheet exports.
    (tmp_path / "odd.csv").write_bytes(f"{top}PA,Yes".encode())
    (tmp_path / "plain.csv").write_text("Coverage Status,Acronym\nNo,ST\n")
    codes_df = read_codes(spark, str(tmp_path))
    assert codes_df.columns == ["acronym", STATUS]
    assert sorted(codes_df.collect()) == [("PA", "Yes"), ("ST", "No")]


def test_detects_encoding_and_line_endings_per_file(spark, tmp_path):
    # Synthetic data: each file has a status that round-trips only in its encoding, null markers and a short record.
    file_specs = [
        ("utf-8", "\r\n", "😀 é"),
        ("cp1252", "\r\n", "it’s 5 €"),
        ("latin-1", "\n", "é \x81\x92\r"),
    ]
    for encoding, line_ending, status in file_specs:
        lines = ["Acronym,Coverage Status", f'N/A,"{status}"', "PA,NULL", "ST", ""]
        (tmp_path / f"{encoding}.csv").write_bytes(
            line_ending.join(lines).encode(encoding)
        )
    expected = [
        row
        for *_, status in file_specs
        for row in [(None, status), ("PA", None), ("ST", None)]
    ]
    assert Counter(map(tuple, read_codes(spark, str(tmp_path)).collect())) == Counter(
        expected
    )


def test_error_reports_first_invalid_file(spark, tmp_path):
    # Synthetic data: one valid file, two with only blank lines and one without a status column.
    for name, text in {
        "a": "Coverage Status\nYes\n",
        "b": "\n\n",
        "c": "Acronym\nPA\n",
        "d": "\n\n\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(ValueError, match=r"b\.csv is unusable: empty"):
        read_codes(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("sheet", "fault"),
    [(8, "duplicate_column"), (9, "more cells than"), (10, "malformed")],
)
def test_rejects_malformed_file(spark, tmp_path, sheet, fault):
    (tmp_path / "codes.csv").write_bytes(handmade.SHEETS[sheet])
    with pytest.raises(
        (ValueError, SparkRuntimeException), match=f"codes.csv is unusable: .*{fault}"
    ):
        read_codes(spark, str(tmp_path)).collect()


def test_rejects_uncommitted_first_run_output_as_input(spark, tmp_path):
    with VersionedFolder(spark, tmp_path).publish() as folder:
        spark.range(1).toDF("Coverage Status").write.csv(f"{folder}/data", header=True)
        with pytest.raises(FileNotFoundError, match="has not finished"):
            read_deliveries(spark, str(tmp_path))


def test_rejects_file_without_coverage_status_column(spark, tmp_path):
    (tmp_path / "labelled.csv").write_text("Acronym,Status\nPA,Covered\n")
    with pytest.raises(
        ValueError, match=r"labelled.csv is unusable: no_status.*'Status'"
    ):
        read_codes(spark, str(tmp_path))
