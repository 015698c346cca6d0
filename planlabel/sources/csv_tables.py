"""Read CSV files of any size into a single table of codes, record by record.

Spark's CSV reader applies the same encoding and header to all files, so an initial line scan detects both for each
file. Cells are then read by position as latin-1, which preserves every byte, and are decoded and mapped to columns
using their source file's encoding and header.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from planlabel.functions import csv_syntax
from planlabel.functions.common import complex_literal, evaluate_once
from planlabel.functions.text import null_if_marker, or_empty
from planlabel.operators.columns import normalize_columns
from planlabel.operators.numbering import top_n_rows_per_group
from planlabel.operators.sheets import header_names
from planlabel.schema import ABSENT_CELLS, CODE_COLUMNS, EXTRA, STATUS
from planlabel.sources.scratch import materialize
from planlabel.sources.tables import collect_lookup_table

CSV_FILE_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}
_MAX_HEADER_LINES = 100

# The reader's second escape character defaults to NUL, so override it with a character outside latin-1.
_RAW_CSV_OPTIONS = {
    "encoding": "ISO-8859-1",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": "\uffff",
}


def _with_header(files_df: DataFrame) -> DataFrame:
    """Replace each file's leading lines (``top``) with its ``header``, line ending and validation error (``fault``).

    ``whole_header`` is false if reading more lines could change the header.
    """
    records = csv_syntax.split_records(
        csv_syntax.decode(F.encode("top", "ISO-8859-1"), F.col("encoding"))
    )
    first_record = F.col("first_record")
    is_header_complete = ~or_empty(first_record).isin(
        "", "\r"
    ) & ~csv_syntax.has_unclosed_quote(F.array(first_record))
    column_names = F.array_compact("header")
    validation_error = (
        F.when(F.col("unclosed"), "malformed")
        .when(F.isnull("header"), "empty")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names),
            "duplicate_column",
        )
        .when(~F.array_contains(column_names, STATUS), "no_status")
    )
    return (
        files_df.withColumn("first_record", F.get(records, 0))
        .withColumns(
            {"header": header_names(first_record), "whole_header": is_header_complete}
        )
        .withColumns(
            {
                "fault": validation_error,
                "crlf": F.col("top").rlike(r"\A[^\n]*\r(?:\n|\z)"),
            }
        )
        .drop("top", "first_record")
    )


def _collect_distinct_layouts(files_df: DataFrame) -> list[Row]:
    """Collect the first file by name for each distinct combination of layout and validation result."""
    layouts_df = top_n_rows_per_group(
        files_df, 1, ["file"], ["header", "whole_header", "multi_line", "fault"]
    )
    return sorted(
        collect_lookup_table(layouts_df, "distinct headers"),
        key=lambda layout: layout.file,
    )


def _describe_files(spark: SparkSession, path: str) -> tuple[DataFrame, list[Row]]:
    """Return materialized metadata (``file``, ``encoding`` and the ``_with_header`` columns) and the distinct layouts.

    A second scan is needed only if a header follows a blank line or contains a line break.
    """
    raw_bytes = F.col("value").cast("binary")
    text_df = spark.read.options(**CSV_FILE_OPTIONS).text(path, lineSep="\n")
    lines_df = text_df.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.decode(raw_bytes, "ISO-8859-1").alias("line"),
    )
    has_odd_quotes = F.regexp_count("line", F.lit('"')) % 2 == 1
    unbalanced_line_count = F.count_if(has_odd_quotes)
    last_unbalanced_line = F.max(F.when(has_odd_quotes, F.struct("place", "line"))).line
    encoding = csv_syntax.choose_encoding(
        F.bool_and(csv_syntax.is_utf8(raw_bytes)),
        F.bool_and(csv_syntax.is_cp1252(raw_bytes)),
    )
    file_stats_df = lines_df.groupBy("file").agg(
        encoding.alias("encoding"),
        (unbalanced_line_count > 0).alias("multi_line"),
        (
            (unbalanced_line_count % 2 == 1)
            & csv_syntax.has_unclosed_quote(F.array(last_unbalanced_line))
        ).alias("unclosed"),
        F.min_by("line", "place").alias("top"),
    )
    files_df = materialize(_with_header(file_stats_df))
    layouts = _collect_distinct_layouts(files_df)
    if all(layout.whole_header for layout in layouts):
        return files_df, layouts

    leading_lines_df = top_n_rows_per_group(
        lines_df.filter("place.file_block_start = 0"),
        _MAX_HEADER_LINES,
        ["place"],
        ["file"],
    )
    leading_text_df = leading_lines_df.groupBy("file").agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(position, line))).line, '\n') AS top"
        )
    )
    files_df = materialize(_with_header(files_df.join(leading_text_df, "file")))
    return files_df, _collect_distinct_layouts(files_df)


def _decode_cell(cell: Column, place: Column) -> Column:
    """Decode a latin-1 cell using its file's encoding, stripping the carriage return left by a CRLF line ending."""
    is_line_end = F.col("crlf") & (place == F.col("last"))
    stripped = F.when(is_line_end, F.regexp_replace(cell, r"\r\z", "")).otherwise(cell)
    return csv_syntax.decode_bytes(F.encode(stripped, "ISO-8859-1"), F.col("encoding"))


def _read_records(
    spark: SparkSession, path: str, files_df: DataFrame, layouts: list[Row]
) -> DataFrame:
    """Read each record as an array of decoded ``cells``, joined with its file's ``header``.

    Spark can split a file across tasks unless a cell contains a line break. A single expression decodes all cells,
    because one per column would make the generated code too large for the JVM to compile.
    """
    width = max(len(layout.header) for layout in layouts) + 1
    multi_line = any(layout.multi_line for layout in layouts)
    column_names = [f"cell_{index}" for index in range(width)]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in column_names)
    ).options(**CSV_FILE_OPTIONS)
    raw_df = reader.csv(path, header=True, multiLine=multi_line, **_RAW_CSV_OPTIONS)
    last_index_expr = (
        "array_max(transform(cells, (cell, place) -> if(cell IS NULL, -1, place)))"
    )
    width_error_expr = "raise_error(concat(file, ' is unusable: a record has more cells than the header'))"
    cells = F.when(
        F.col("last") < F.size("header"), F.transform("cells", _decode_cell)
    ).otherwise(F.expr(width_error_expr))
    return (
        raw_df.select(
            F.col("_metadata.file_path").alias("file"),
            evaluate_once(F.array(*column_names)).alias("cells"),
        )
        .join(files_df, "file")
        .withColumn("last", evaluate_once(F.expr(last_index_expr)))
        .filter(r"NOT (last = 0 AND cells[0] <=> '\r')")
        .withColumn("cells", evaluate_once(cells))
    )


def _get_cell_by_name(name: Column) -> Column:
    return null_if_marker(
        F.get("cells", (F.array_position("header", name) - 1).cast("int"))
    )


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at or under ``path`` into a DataFrame with the columns common to all files.

    If the schemas differ, all six code columns are included, ``absent_cells`` lists those missing from a record's source
    file, and ``extra`` maps that file's additional columns to their values. An invalid file raises ``ValueError``, and a
    record with more cells than its header fails the job that reads it.
    """
    files_df, layouts = _describe_files(spark, path)
    if invalid_layout := next((layout for layout in layouts if layout.fault), None):
        raise ValueError(
            f"{invalid_layout.file} is unusable: {invalid_layout.fault}. Available columns: {invalid_layout.header}"
        )
    headers = sorted(
        [name for name in layout.header if name is not None] for layout in layouts
    )
    if not headers:
        raise ValueError(f"No CSV file at {path} has a header")

    common_names = [
        name for name in headers[0] if all(name in names for names in headers)
    ]
    columns = {name: _get_cell_by_name(F.lit(name)) for name in common_names}
    if "record_id" in columns:
        columns["record_id"] = columns["record_id"].cast("bigint")
    if any(len(names) > len(common_names) for names in headers):
        columns = {
            name: columns.get(name, _get_cell_by_name(F.lit(name)))
            for name in [*common_names, *CODE_COLUMNS]
            if name != EXTRA
        }
        extra_names = F.array_except(
            F.array_compact("header"), complex_literal(list(columns))
        )
        columns[EXTRA] = F.map_from_arrays(
            extra_names, F.transform(extra_names, _get_cell_by_name)
        )
        columns[ABSENT_CELLS] = F.array_except(complex_literal(CODE_COLUMNS), "header")
    records_df = _read_records(spark, path, files_df, layouts)
    return normalize_columns(
        records_df.select(*(column.alias(name) for name, column in columns.items()))
    )
