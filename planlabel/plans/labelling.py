"""Queries that label the consolidated code table ``raw_codes``."""

from pyspark.sql import DataFrame, SparkSession

from planlabel.functions.statuses import AUGMENT_SCHEME, CLEAN_SCHEME
from planlabel.jobs import tables
from planlabel.operators import audits, phrases, profiles
from planlabel.schema import CODE_COLUMNS, STATUS
from planlabel.sources.scratch import create_scratch_folder
from planlabel.sources.tables import read_repartitioned_table, read_table, table_path


def restriction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mentions of prior authorization or step therapy in each code's acronym and status."""
    return audits.restriction_flags(read_table(spark, data_dir, "raw_codes"))


def standardize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status with its row count and its class under the clean scheme."""
    statuses_df = profiles.classify_status_values(
        read_table(spark, data_dir, "raw_codes"), CLEAN_SCHEME
    )
    return statuses_df.select("status", "status_class", "row_count")


def base_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status with its row count and its base class under the augment scheme."""
    statuses_df = profiles.classify_status_values(
        read_table(spark, data_dir, "raw_codes"), AUGMENT_SCHEME
    )
    return statuses_df.selectExpr("status", "status_class AS base_class", "row_count")


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the codes with their six-class labels."""
    cleaned_df = tables.clean_table(
        spark,
        table_path(data_dir, "raw_codes"),
        create_scratch_folder(spark, "cleaned"),
    )
    return cleaned_df.select("record_id", *CODE_COLUMNS, "label_source")


def augment_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the codes with their five-class training labels."""
    augmented_df = tables.augment_table(
        spark,
        table_path(data_dir, "raw_codes"),
        create_scratch_folder(spark, "augmented"),
    )
    return augmented_df.select("record_id", *CODE_COLUMNS)


def clean_then_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clean and augment jobs in sequence and return both labels for each retained code."""
    labelled_df = tables.clean_then_augment(
        spark,
        table_path(data_dir, "raw_codes"),
        create_scratch_folder(spark, "chained"),
    )
    return labelled_df.select("record_id", "acronym", "cleaned_status", STATUS)


def rejected_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by either labelling job and return their rejection reasons."""
    quarantine_dir = create_scratch_folder(spark, "quarantine")
    rejected_df = tables.quarantine_rejections(
        spark, table_path(data_dir, "raw_codes"), quarantine_dir
    )
    return rejected_df.select(
        "record_id", "job", "reason", "missing_columns", "status_preview"
    )


def export_codes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned codes to CSV and return the data read back from the files."""
    return tables.export_cleaned_csv(
        spark, table_path(data_dir, "raw_codes"), create_scratch_folder(spark, "export")
    )


def merge_current_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly loads into a table and return the latest status per payer, state and acronym."""
    return tables.merge_monthly_loads(
        spark,
        table_path(data_dir, "raw_codes"),
        create_scratch_folder(spark, "current"),
    )


def custom_phrase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``rule_phrases`` matched in each code's text columns, grouped by flag."""
    codes_df = read_repartitioned_table(spark, data_dir, "raw_codes")
    return phrases.phrase_flags(codes_df, read_table(spark, data_dir, "rule_phrases"))
