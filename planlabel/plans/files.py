"""Queries over the delivered CSV sheets in ``code_files``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlabel.functions.statuses import (
    AUGMENT_SCHEME,
    CLEAN_SCHEME,
    SCHEMES,
    LabellingScheme,
)
from planlabel.jobs import files, tables, training
from planlabel.operators.audits import look_alike_warnings
from planlabel.operators.sheets import Sheets, decode, labelling_report
from planlabel.schema import CODE_COLUMNS, EXTRA, STATUS
from planlabel.sources.deliveries import read_deliveries
from planlabel.sources.scratch import materialize, materialized, create_scratch_folder
from planlabel.sources.tables import read_table, table_path


def _read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return Sheets.parse(read_deliveries(spark, table_path(data_dir, "code_files")))


def _label_sheet_records(
    spark: SparkSession, data_dir: str, scheme: LabellingScheme
) -> DataFrame:
    result = files.label_files(
        spark,
        scheme,
        table_path(data_dir, "code_files"),
        create_scratch_folder(spark, scheme.name),
    )
    return result.records.select("file_id", "row_no", *CODE_COLUMNS)


def decode_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's encoding and its losslessly decoded text."""
    return decode(read_table(spark, data_dir, "code_files")).selectExpr(
        "file_id",
        "encoding",
        "bigint(length(content)) AS byte_count",
        "bigint(length(text)) AS char_count",
        "text",
    )


@materialized
def validate_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status, including any rejection reason. Rejected files are quarantined."""
    results = files.validate_files(
        spark,
        table_path(data_dir, "code_files"),
        create_scratch_folder(spark, "quarantine"),
    )
    return results.drop("encoding")


def read_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted sheets into a common schema, converting null markers to nulls."""
    records = files.read_files(spark, table_path(data_dir, "code_files")).records
    return records.select("file_id", "row_no", *CODE_COLUMNS, "extra")


def file_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values per column of each accepted sheet."""
    return _read_sheets(spark, data_dir).null_profile()


def file_retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the cleaner and the augmenter retain from each sheet."""
    return _read_sheets(spark, data_dir).retention()


def file_labelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file job's report: retention, missing cells, classes, matches and unrecognized statuses."""
    return labelling_report(
        _read_sheets(spark, data_dir).ruled(*SCHEMES).records(), *SCHEMES
    )


def clean_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaner on delivered CSV files, write cleaned CSV files and return the six-class records."""
    return _label_sheet_records(spark, data_dir, CLEAN_SCHEME)


def augment_code_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmenter on delivered CSV files, write training files and return the five-class records."""
    return _label_sheet_records(spark, data_dir, AUGMENT_SCHEME)


@materialized
def file_lookalike_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's look-alike acronyms that the cleaner still flags as PA or ST."""
    records = _read_sheets(spark, data_dir).records()
    return look_alike_warnings(
        materialize(records.select("file_id", "row_no", "acronym", STATUS))
    )


@materialized
def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sheets to one table and return the rows that the cleaner, augmenter and trainer each retain."""
    scratch_dir = create_scratch_folder(spark, "tables")
    codes_path = f"{scratch_dir}/codes"
    _read_sheets(spark, data_dir).as_table().write.parquet(codes_path)
    outputs = {
        "clean": tables.clean_table(spark, codes_path, f"{scratch_dir}/cleaned"),
        "augment": tables.augment_table(spark, codes_path, f"{scratch_dir}/augmented"),
        "train": training.load_training_set(spark, codes_path),
    }
    job_dfs = (
        df.select(F.lit(job).alias("job"), "file_id", "row_no", STATUS, EXTRA)
        for job, df in outputs.items()
    )
    return reduce(DataFrame.union, job_dfs)
