"""Parse delivered CSV files, one file per input row, into validated sheets and their records."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planlabel.functions import csv_syntax
from planlabel.functions.common import (
    complex_literal,
    evaluate_once,
    percent,
    named_struct,
    reusable,
)
from planlabel.functions.statuses import SCHEMES, LabellingScheme
from planlabel.functions.text import null_if_marker, trim
from planlabel.operators import labelling
from planlabel.schema import ABSENT_CELLS, COLUMN_BY_HEADER, CODE_COLUMNS, EXTRA, STATUS
from planlabel.sources.scratch import materialize

ACCEPTED = "accepted"


def decode(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``encoding`` and its decoded ``text``."""
    content = F.col("content")
    with_encoding = deliveries.withColumn(
        "encoding", csv_syntax.detect_encoding(content)
    )
    return with_encoding.withColumn(
        "text", csv_syntax.decode(content, F.col("encoding"))
    )


def _parse_header_names(header_line: Column) -> Column:
    return F.transform(
        csv_syntax.split_cells(header_line), lambda cell: trim(csv_syntax.unquote(cell))
    )


def _canonical_column_name(name: Column) -> Column:
    return F.try_element_at(
        complex_literal(COLUMN_BY_HEADER, "map<string,string>"), name
    )


def header_names(header_line: Column) -> Column:
    """Return the column names, with aliases resolved to canonical names and null for unnamed columns."""
    return F.transform(
        _parse_header_names(header_line),
        lambda name: F.when(
            (name != "") & ~name.contains("Unnamed"),
            F.coalesce(_canonical_column_name(name), name),
        ),
    )


@reusable
def _validation_status() -> Column:
    lines = F.col("lines")
    names = F.array_compact("header")
    max_cell_count = F.array_max(
        F.transform(lines, lambda line: F.size(csv_syntax.split_cells(line)))
    )
    return (
        F.when(
            csv_syntax.has_unclosed_quote(lines) | (max_cell_count > F.size("header")),
            "malformed",
        )
        .when(F.size(lines) == 0, "empty")
        .when(F.size(F.array_distinct(names)) < F.size(names), "duplicate_column")
        .when(~F.array_contains("own_cells", STATUS), "no_status")
        .otherwise(ACCEPTED)
    )


@reusable
def _column_layout() -> Column:
    """Return the header indices of a file's six code columns (null if absent) and its extra columns."""

    def column_index(name: Column) -> Column:
        return (F.array_position("header", name) - 1).cast("int")

    indices = F.transform(
        complex_literal(CODE_COLUMNS),
        lambda name: F.when(F.array_contains("own_cells", name), column_index(name)),
    )
    extra_names = F.array_except("column_names", "own_cells")
    absent_field = {
        ABSENT_CELLS: F.array_except(complex_literal(CODE_COLUMNS), "own_cells")
    }
    return evaluate_once(
        named_struct(
            places=indices,
            extra_names=extra_names,
            extra_places=F.transform(extra_names, column_index),
            **absent_field,
        )
    )


@reusable
def _record_cells() -> dict[str, Column]:
    """Extract the six code columns and ``extra`` from a record's ``raw`` cells using its file's layout."""

    def value_at(index: Column) -> Column:
        return null_if_marker(csv_syntax.unquote(F.get("raw", index)))

    columns = {
        name: value_at(F.get("places", index))
        for index, name in enumerate(CODE_COLUMNS)
    }
    return columns | {
        "extra": F.map_from_arrays("extra_names", F.transform("extra_places", value_at))
    }


@reusable
def _missing_columns() -> Column:
    null_checks = ", ".join(
        f"if(places[{i}] >= 0 AND {name} IS NULL, '{name}', NULL)"
        for i, name in enumerate(CODE_COLUMNS)
    )
    return F.expr(
        f"concat(array_compact(array({null_checks})), filter(extra_names, name -> extra[name] IS NULL))"
    )


@reusable
def _file_metadata() -> Column:
    metadata = named_struct(
        file_name="file_name",
        byte_count="byte_count",
        content=F.when(F.col("verdict") != ACCEPTED, F.col("content")),
        encoding="encoding",
        verdict="verdict",
        column_names="column_names",
        unnamed_columns=F.expr("array_size(header) - array_size(column_names)"),
        has_acronym=F.expr(
            "if(column_names IS NULL, NULL, array_contains(own_cells, 'acronym'))"
        ),
        records=F.expr("if(column_names IS NULL, NULL, size(lines) - 1L)"),
    )
    return evaluate_once(metadata)


@dataclass(frozen=True)
class Sheets:
    """Delivered files parsed as CSV sheets.

    ``files`` has one row per file with its ``encoding``, its validation status (``verdict``) and, if it is parseable,
    its ``column_names`` and number of ``records``. ``rows`` has the records of the accepted files, plus one row per
    file with a null ``row_no`` and that metadata in ``file``, so a single materialized table can serve every query.
    """

    files: DataFrame
    rows: DataFrame

    @classmethod
    def parse(cls, deliveries: DataFrame) -> Self:
        """Parse files without a shuffle. Only known aliases map to code columns; other headers are extra columns."""
        header_line = F.get("lines", 0)
        present_code_columns = F.array_compact(
            F.transform(_parse_header_names(header_line), _canonical_column_name)
        )
        validated = (
            decode(deliveries)
            .withColumn("lines", evaluate_once(csv_syntax.split_records(F.col("text"))))
            .withColumns(
                {"header": header_names(header_line), "own_cells": present_code_columns}
            )
            .withColumn("verdict", evaluate_once(_validation_status()))
            .withColumn(
                "column_names",
                F.expr(
                    "if(verdict IN ('malformed', 'empty'), NULL, array_compact(header))"
                ),
            )
            .withColumn("file", _file_metadata())
        )
        lines = F.posexplode_outer(
            F.when(F.col("verdict") == ACCEPTED, F.col("lines"))
        ).alias("index", "line")
        rows = (
            validated.withColumn("layout", _column_layout())
            .select("file_id", "file", "layout.*", lines)
            .withColumn("row_no", F.expr("nullif(bigint(index), 0)"))
            .withColumn(
                "raw",
                F.when(F.isnotnull("row_no"), csv_syntax.split_cells(F.col("line"))),
            )
            .withColumns(_record_cells())
            .select(
                *(
                    "file_id",
                    "file.file_name",
                    "row_no",
                    *CODE_COLUMNS,
                    EXTRA,
                    ABSENT_CELLS,
                    "file.column_names",
                ),
                _missing_columns().alias("missing_columns"),
                F.when(F.isnull("row_no"), F.col("file")).alias("file"),
                F.array_size("file.column_names").alias("column_count"),
            )
        )
        return cls(validated.select("file_id", "file.*"), rows)

    def ruled(self, *schemes: LabellingScheme) -> Self:
        """Return a copy with each scheme's rule results added to the records."""
        return type(self)(self.files, apply_rules(self.rows, *schemes))

    def stored(self) -> Self:
        """Return a copy materialized to a scratch table, so later queries don't parse the files again."""
        rows = materialize(self.rows, "column_count")
        return type(self)(
            rows.filter("row_no IS NULL").select("file_id", "file.*"), rows
        )

    def summary(self) -> DataFrame:
        """Return each file's encoding, validation status and, where available, column metadata and record count."""
        return self.files.drop("file_name", "byte_count", "content")

    def refused(self) -> DataFrame:
        """Return the rejected files with their raw content, validation status and column names."""
        return self.files.filter(f"verdict != '{ACCEPTED}'").drop(
            "unnamed_columns", "has_acronym", "records"
        )

    def records(self) -> DataFrame:
        """Return the records of the accepted sheets in a common schema, numbered from 1 within each file.

        Null markers, cells missing from short rows and columns in the file's ``absent_cells`` become null. ``extra``
        maps the other named columns to their values. ``missing_columns`` lists the null columns present in the file.
        """
        return self.rows.filter("row_no IS NOT NULL").drop("file")

    def as_table(self) -> DataFrame:
        """Return the records as a code table for the table jobs."""
        return self.records().select(
            "file_id", "row_no", *CODE_COLUMNS, EXTRA, ABSENT_CELLS
        )

    def _of_accepted_files(self) -> DataFrame:
        return self.rows.filter(f"row_no IS NOT NULL OR file.verdict = '{ACCEPTED}'")

    def null_profile(self) -> DataFrame:
        """Count null values per accepted sheet and named column."""
        is_missing = F.expr(
            "row_no IS NOT NULL AND array_contains(missing_columns, column_name)"
        )
        return (
            self._of_accepted_files()
            .withColumn("column_name", F.explode_outer("column_names"))
            .groupBy("file_id", "column_name")
            .agg(
                F.count("row_no").alias("records"),
                F.count_if(is_missing).alias("null_cells"),
            )
            .withColumn(
                "file_null_cells",
                F.sum("null_cells").over(Window.partitionBy("file_id")),
            )
        )

    def retention(self) -> DataFrame:
        """Count input and retained records per accepted sheet and scheme."""
        retained_counts = [
            named_struct(
                job=F.lit(scheme.name), rows_after=F.count(f"{scheme.name}.label")
            )
            for scheme in SCHEMES
        ]
        return (
            apply_rules(self._of_accepted_files(), *SCHEMES)
            .groupBy("file_id")
            .agg(
                F.count("row_no").alias("rows_before"),
                F.array(*retained_counts).alias("kept"),
            )
            .select("file_id", "rows_before", F.inline("kept"))
            .select(
                "file_id",
                "job",
                "rows_before",
                F.expr("rows_before - rows_after AS rows_removed"),
                "rows_after",
                percent("rows_after", "rows_before").alias("retention_percent"),
            )
        )

    def labelled(self, scheme: LabellingScheme) -> DataFrame:
        """Return the records a scheme retains, with its label as their status. Call ``ruled(scheme)`` first."""
        return labelling.filter_labelled_rows(self.records(), scheme).drop(
            "missing_columns"
        )


def apply_rules(sheet_records: DataFrame, *schemes: LabellingScheme) -> DataFrame:
    """Add each scheme's rule results. A record is complete if every named column of its file is non-null."""
    return labelling.with_rule_results(
        sheet_records, schemes, incomplete="size(missing_columns) > 0"
    )


def _report_entries(scheme: LabellingScheme) -> Column:
    """Build a record's report entries from its rule results. Entries that don't apply have a null item."""

    def make_entry(section: str, item: Column) -> Column:
        return named_struct(job=F.lit(scheme.name), section=F.lit(section), item=item)

    reason = F.col(f"{scheme.name}.reason")
    is_retained = F.isnull(reason)
    record_entries = F.array(
        make_entry("retention", F.lit("read")),
        make_entry("retention", F.coalesce(reason, F.lit("kept"))),
        make_entry("classes", F.col(f"{scheme.name}.label")),
        make_entry(
            "acronym_matches", F.when(is_retained & scheme.detector.pa("acronym"), "PA")
        ),
        make_entry(
            "acronym_matches", F.when(is_retained & scheme.detector.st("acronym"), "ST")
        ),
        make_entry(
            "unrecognized_statuses",
            F.when(reason == labelling.UNRECOGNIZED_STATUS, trim(STATUS)),
        ),
    )
    return F.concat(
        record_entries,
        F.transform("missing_columns", lambda name: make_entry("missing_cells", name)),
    )


def labelling_report(rule_results: DataFrame, *schemes: LabellingScheme) -> DataFrame:
    """Summarize each scheme's rule results for sheet records in a single aggregation.

    The columns are ``job``, ``section``, ``item`` and ``row_count``. The sections are ``retention``, ``missing_cells``
    by column, ``classes``, ``acronym_matches`` and ``unrecognized_statuses`` by spelling. Zero counts are omitted.
    """
    return (
        rule_results.select(F.inline(F.concat(*map(_report_entries, schemes))))
        .dropna()
        .groupBy("job", "section", "item")
        .agg(F.count("*").alias("row_count"))
    )
