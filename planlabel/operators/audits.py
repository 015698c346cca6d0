"""Audits of how the acronym rules affect a code table."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import truncate_to_month, named_struct
from planlabel.functions.detectors import (
    STRICT_DETECTOR,
    TOKEN_DETECTOR,
    WORD_DETECTOR,
    RestrictionDetector,
)
from planlabel.functions.statuses import AUGMENT_SCHEME, CLEAN_SCHEME
from planlabel.functions.text import is_null_marker, or_empty, truncate_text, trim
from planlabel.operators.labelling import apply_rules
from planlabel.operators.numbering import top_n_rows_per_group
from planlabel.schema import CONDITION, STATUS

# Codes that look like PA or ST but mean something else.
LOOK_ALIKE_ACRONYMS = ("PA2", "PA3", "ST1", "ST2", "PAST", "PART", "STEP", "DST")


def _with_acronym_flags(codes: DataFrame, detector: RestrictionDetector) -> DataFrame:
    return codes.withColumns(
        {"pa": detector.pa("acronym"), "st": detector.st("acronym")}
    )


def _conditional_counts(**conditions: str) -> list[Column]:
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def restriction_flags(
    codes: DataFrame, detector: RestrictionDetector = WORD_DETECTOR
) -> DataFrame:
    """Flag PA and ST matches in each code's acronym and status. Null markers never match either."""
    return codes.select(
        "record_id",
        detector.pa("acronym").alias("acronym_pa"),
        detector.st("acronym").alias("acronym_st"),
        detector.pa(STATUS).alias("status_pa"),
        detector.st(STATUS).alias("status_st"),
    )


def compare_detectors(
    codes: DataFrame,
    detectors: Sequence[RestrictionDetector] = (
        WORD_DETECTOR,
        TOKEN_DETECTOR,
        STRICT_DETECTOR,
    ),
) -> DataFrame:
    """Return each detector's flags for every distinct acronym, and whether the detectors ``disagree``."""
    flags = {}
    for detector in detectors:
        flags[f"{detector.name}_pa"] = detector.pa("acronym")
        flags[f"{detector.name}_st"] = detector.st("acronym")
    flag_pairs = F.array(
        *(F.array(f"{det.name}_pa", f"{det.name}_st") for det in detectors)
    )
    return (
        codes.filter(~is_null_marker("acronym"))
        .groupBy("acronym")
        .agg(F.count("*").alias("row_count"))
        .withColumns(flags)
        .withColumn("disagree", F.size(F.array_distinct(flag_pairs)) > 1)
    )


def refinement_counts(codes: DataFrame) -> DataFrame:
    """Count PA and ST acronym matches per month, and the resulting refinements of the cleaner's generic class."""
    return (
        _with_acronym_flags(
            apply_rules(codes, CLEAN_SCHEME).dropna(subset=STATUS), WORD_DETECTOR
        )
        .withColumn("generic", F.col("clean.status_class") == CONDITION)
        .groupBy(truncate_to_month("received_at").alias("month"))
        .agg(
            *_conditional_counts(
                pa_rows="pa",
                st_rows="st",
                both_rows="pa AND st",
                generic_rows="generic",
                to_both="generic AND pa AND st",
                to_pa="generic AND pa AND NOT st",
                to_st="generic AND st AND NOT pa",
                still_generic="generic AND NOT pa AND NOT st",
            )
        )
    )


def override_counts(codes: DataFrame) -> DataFrame:
    """Count the augmenter's acronym matches and their outcomes per month and base class."""
    return (
        _with_acronym_flags(
            apply_rules(codes, AUGMENT_SCHEME).filter("augment.reason IS NULL"),
            TOKEN_DETECTOR,
        )
        .groupBy(
            truncate_to_month("received_at").alias("month"),
            F.col("augment.status_class").alias("base_class"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *_conditional_counts(
                pa_matched="pa",
                st_matched="st",
                both_matched="pa AND st",
                final_pa="pa AND NOT st",
                unchanged="NOT pa AND NOT st",
            ),
        )
    )


def _find_look_alikes(codes: DataFrame, look_alikes: Sequence[str]) -> DataFrame:
    is_look_alike = F.upper("acronym").rlike("|".join(map(re.escape, look_alikes)))
    return _with_acronym_flags(
        codes.filter(~is_null_marker(STATUS) & is_look_alike), WORD_DETECTOR
    )


def _sample_flagged_rows(
    look_alike_df: DataFrame, sample_size: int, order_col: str, *group_cols: str
) -> DataFrame:
    flags_df = look_alike_df.selectExpr(
        *group_cols,
        order_col,
        "acronym",
        "stack(2, 'PA', pa, 'ST', st) AS (flag, raised)",
    )
    return (
        top_n_rows_per_group(
            flags_df.filter("raised"), sample_size, [order_col], [*group_cols, "flag"]
        )
        .groupBy(*group_cols, "flag")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, acronym))).acronym AS samples"
            )
        )
    )


def _count_look_alikes(look_alike_df: DataFrame, *group_cols: str) -> DataFrame:
    totals = look_alike_df.groupBy(*group_cols).agg(
        F.count("*").alias("suspect_rows"), *_conditional_counts(pa="pa", st="st")
    )
    return totals.selectExpr(
        *group_cols,
        "suspect_rows",
        "stack(2, 'PA', pa, 'ST', st) AS (flag, flagged_rows)",
    )


def false_positive_audit(
    codes: DataFrame,
    look_alikes: Sequence[str] = LOOK_ALIKE_ACRONYMS,
    sample_size: int = 3,
) -> DataFrame:
    """Count the look-alike acronyms matched by the cleaner's detector per flag, with the first matches as samples."""
    look_alike_df = _find_look_alikes(codes, look_alikes)
    return (
        _count_look_alikes(look_alike_df)
        .join(
            _sample_flagged_rows(look_alike_df, sample_size, "record_id"),
            "flag",
            "left",
        )
        .selectExpr(
            "flag",
            "suspect_rows",
            "flagged_rows",
            "coalesce(samples, array()) AS samples",
        )
    )


def look_alike_warnings(
    sheet_records: DataFrame,
    look_alikes: Sequence[str] = LOOK_ALIKE_ACRONYMS,
    sample_size: int = 3,
) -> DataFrame:
    """Compute ``false_positive_audit`` per input file, omitting flags with no matches."""
    look_alike_df = _find_look_alikes(sheet_records, look_alikes)
    samples_df = _sample_flagged_rows(look_alike_df, sample_size, "row_no", "file_id")
    return _count_look_alikes(look_alike_df, "file_id").join(
        samples_df, ["file_id", "flag"]
    )


class _SampleSpec(NamedTuple):
    name: str
    qualifies: Column
    status: Column
    rows: int
    width: int

    def entry(self) -> Column:
        return named_struct(
            sample_name=F.lit(self.name),
            qualifies=self.qualifies,
            status=self.status,
            rows=F.lit(self.rows),
            width=F.lit(self.width),
        )


def rule_match_samples(codes: DataFrame) -> DataFrame:
    """Return the first rows of each cleaner outcome for manual review of the rules."""
    label = F.col("clean.label")
    base_status = F.coalesce("clean.status_class", trim(STATUS))
    specs = [
        _SampleSpec("pa", WORD_DETECTOR.pa("acronym"), base_status, rows=5, width=60),
        _SampleSpec("st", WORD_DETECTOR.st("acronym"), base_status, rows=5, width=60),
        _SampleSpec("required", label.contains("Required"), label, rows=10, width=50),
        _SampleSpec("cleaned", label.isNotNull(), label, rows=10, width=60),
    ]
    matched_df = (
        apply_rules(codes, CLEAN_SCHEME)
        .dropna(subset=STATUS)
        .select(
            "record_id", "acronym", F.inline(F.array(*(spec.entry() for spec in specs)))
        )
        .filter("qualifies")
    )
    max_sample_size = max(spec.rows for spec in specs)
    return (
        top_n_rows_per_group(
            matched_df, max_sample_size, ["record_id"], ["sample_name"]
        )
        .filter("position <= rows")
        .select(
            "sample_name",
            "position",
            "record_id",
            "status",
            truncate_text(or_empty("acronym"), "width").alias("acronym_preview"),
        )
    )
