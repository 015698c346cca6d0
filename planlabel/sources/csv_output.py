"""Write codes as UTF-8 CSV files that round-trip losslessly."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from planlabel.functions.common import complex_literal
from planlabel.runtime import map_concurrently
from planlabel.schema import (
    ABSENT_CELLS,
    CODE_COLUMNS,
    EXTRA,
    HEADER_BY_COLUMN,
    SOURCE_COLUMNS,
)
from planlabel.sources.scratch import materialize, temporary_tables
from planlabel.sources.tables import MAX_LOOKUP_ROWS

# CSV files with quoted line breaks are not splittable, so keep them small for downstream readers.
RECORDS_PER_FILE = 50_000

_LOSSLESS_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_codes(codes_df: DataFrame, path: str) -> None:
    """Write codes as CSV to a new folder, using the canonical sheet headers."""
    writer = codes_df.withColumnsRenamed(HEADER_BY_COLUMN).write.option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.csv(path, header=True, **_LOSSLESS_CSV_OPTIONS)


@temporary_tables()
def write_sheet_records(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write sheet records to a new folder, preserving the exact named columns of each record's source file.

    A shared header would add empty values to records from other source files, causing the augmenter to drop
    them. One output file per source file would create too many small files. Instead, records are grouped by header,
    and each group is split into files based on its row count. ``source_file_id`` and
    ``source_row_no`` track lineage to the original source file, even across multiple jobs.
    """
    rows_df = _to_csv_rows(records)
    file_count = F.ceil(F.count("*") / records_per_file).alias("files")
    headers_df = materialize(rows_df.groupBy("column_count", "header").agg(file_count))
    layouts = (
        headers_df.groupBy("column_count", F.size("header").alias("width"))
        .count()
        .collect()
    )
    if not layouts:
        write_codes(records.select(*CODE_COLUMNS), path)

    def write_layout(layout: Row) -> None:
        column_count, width, header_count = layout
        predicate = f"column_count = {column_count} AND size(header) = {width}"
        sheets_df = _with_header_lines(
            rows_df.filter(predicate),
            headers_df.filter(predicate),
            broadcast=header_count <= MAX_LOOKUP_ROWS,
        )
        output_df = sheets_df.selectExpr(
            "sheet", *(f"cells[{index}]" for index in range(width))
        )
        output_df.write.partitionBy("sheet").csv(
            f"{path}/columns={column_count}-{width}", **_LOSSLESS_CSV_OPTIONS
        )

    map_concurrently(records.sparkSession, write_layout, layouts)


def _to_csv_rows(records: DataFrame) -> DataFrame:
    """Convert each sheet record to a ``cells`` array in output order and a matching ``header`` array."""

    def drop_missing_columns(values: Column) -> Column:
        return F.filter(
            values,
            lambda _, index: ~F.array_contains(
                ABSENT_CELLS, F.get(complex_literal(CODE_COLUMNS), index)
            ),
        )

    lineage = F.map_from_arrays(
        complex_literal(SOURCE_COLUMNS),
        F.expr("array(string(file_id), string(row_no))"),
    )
    extra_names = F.sort_array(
        F.array_union(F.map_keys(EXTRA), complex_literal(SOURCE_COLUMNS))
    )
    extra_values = F.transform(
        extra_names, lambda name: F.coalesce(F.col(EXTRA)[name], lineage[name])
    )
    return records.select(
        *("file_id", "row_no", "column_count"),
        F.concat(
            drop_missing_columns(
                complex_literal([HEADER_BY_COLUMN[column] for column in CODE_COLUMNS])
            ),
            extra_names,
        ).alias("header"),
        F.concat(drop_missing_columns(F.array(*CODE_COLUMNS)), extra_values).alias(
            "cells"
        ),
    )


def _with_header_lines(
    rows_df: DataFrame, headers_df: DataFrame, broadcast: bool
) -> DataFrame:
    """Assign each row a ``sheet`` partition key and prepend a header row to each output partition."""

    def build_sheet_expr(bucket_expr: str) -> str:
        return f"concat(left(sha1(to_json(header)), 16), '-', {bucket_expr}) AS sheet"

    buckets_df = headers_df.withColumn(
        "part", F.expr("explode(sequence(0, files - 1))")
    )
    header_rows_df = buckets_df.selectExpr(build_sheet_expr("part"), "header AS cells")
    joined_df = rows_df.join(
        F.broadcast(headers_df) if broadcast else headers_df, ["column_count", "header"]
    )
    data_rows_df = joined_df.selectExpr(
        build_sheet_expr("pmod(xxhash64(file_id, row_no), files)"),
        "file_id",
        "row_no",
        "cells",
    )
    partitioned_df = header_rows_df.unionByName(
        data_rows_df, allowMissingColumns=True
    ).repartition("sheet")
    return partitioned_df.sortWithinPartitions(
        "sheet", F.asc_nulls_first("file_id"), "row_no"
    )
