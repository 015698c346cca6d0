"""Queries that profile ``raw_codes`` and audit the labelling rules on it."""

from pyspark.sql import DataFrame, SparkSession

from planlabel.operators import audits, labelling, profiles
from planlabel.schema import CODE_COLUMNS, TRAINING_CLASSES
from planlabel.sources.tables import read_table


def _read_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_codes")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and null marker strings per text column."""
    return profiles.null_profile(
        _read_raw_codes(spark, data_dir), [*CODE_COLUMNS, "unnamed_6"]
    )


def first_seen_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 distinct statuses in source order, with a count of the remaining values."""
    return profiles.get_first_status_values(
        profiles.count_status_values(_read_raw_codes(spark, data_dir)), 20
    )


def unrecognized_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each status that matches no cleaning rule, with its row count and first record ID."""
    return profiles.find_unrecognized_statuses(_read_raw_codes(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and percentage per class under both labelling schemes."""
    return profiles.class_distribution(_read_raw_codes(spark, data_dir))


def label_scheme_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the labels that the clean and augment jobs assign to the same rows."""
    return profiles.scheme_crosstab(_read_raw_codes(spark, data_dir))


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained rows, and dropped rows by reason, per month and labelling job."""
    return profiles.monthly_retention(_read_raw_codes(spark, data_dir))


def payer_class_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payer's labelled codes include all five training classes."""
    return profiles.class_completeness(
        labelling.augment(_read_raw_codes(spark, data_dir)),
        "payer_name",
        TRAINING_CLASSES,
    )


def payer_state_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution per payer and state, alongside the statewide distribution."""
    return profiles.payer_state_class_distribution(
        labelling.clean(_read_raw_codes(spark, data_dir))
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the three PA and ST detectors for each distinct acronym."""
    return audits.compare_detectors(_read_raw_codes(spark, data_dir))


def acronym_refinement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the generic condition labels that the clean job refines using the acronym, per month."""
    return audits.refinement_counts(_read_raw_codes(spark, data_dir))


def acronym_override_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that the augment job overrides using the acronym, per month and base class."""
    return audits.override_counts(_read_raw_codes(spark, data_dir))


def false_positive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the clean job for false positives on acronyms that resemble PA or ST."""
    return audits.false_positive_audit(_read_raw_codes(spark, data_dir))


def rule_match_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few rows for each cleaning rule outcome."""
    return audits.rule_match_samples(_read_raw_codes(spark, data_dir))
