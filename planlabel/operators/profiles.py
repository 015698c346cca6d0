"""Data-quality profiles of a code table. Each profile scans the table once and shuffles only partial counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planlabel.functions.common import truncate_to_month, percent, named_struct
from planlabel.functions.statuses import CLEAN_SCHEME, SCHEMES, LabellingScheme
from planlabel.functions.text import is_null_marker, fill_unknown, trim
from planlabel.operators.labelling import (
    MISSING_CELL,
    MISSING_STATUS,
    UNRECOGNIZED_STATUS,
    apply_rules,
)
from planlabel.operators.numbering import top_n_rows
from planlabel.schema import STATUS
from planlabel.sources.tables import create_local_dataframe

DROPPED = "dropped"


def null_profile(codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls and null markers in each of the given string columns."""
    counts = [
        named_struct(
            column_name=F.lit(name),
            row_count=F.count("*"),
            null_cells=F.count_if(F.isnull(name)),
            marker_cells=F.count_if(is_null_marker(name)),
        )
        for name in columns
    ]
    missing_count = F.expr("null_cells + marker_cells")
    return (
        codes.agg(F.array(*counts).alias("columns"))
        .select(F.inline("columns"))
        .withColumns(
            {
                "missing_cells": missing_count,
                "missing_percent": percent(missing_count, "row_count"),
            }
        )
    )


def count_status_values(codes: DataFrame) -> DataFrame:
    """Return the row count and first record ID for each trimmed, non-missing ``status`` value."""
    return (
        codes.filter(~is_null_marker(STATUS))
        .groupBy(trim(STATUS).alias("status"))
        .agg(
            F.count("*").alias("row_count"), F.min("record_id").alias("first_record_id")
        )
    )


def classify_status_values(codes: DataFrame, scheme: LabellingScheme) -> DataFrame:
    """Return ``count_status_values`` with the scheme's ``status_class``. Rules run once per distinct value."""
    return count_status_values(codes).withColumn(
        "status_class", scheme.classify(F.lower("status"))
    )


def get_first_status_values(status_counts_df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` distinct status values in sheet order, with the number omitted in ``more_values``."""
    total = status_counts_df.agg(F.count("first_record_id")).scalar()
    first_values_df = top_n_rows(
        status_counts_df.select("status", "first_record_id"), n, ["first_record_id"]
    )
    return first_values_df.withColumn("more_values", F.greatest(total - n, F.lit(0)))


def find_unrecognized_statuses(
    codes: DataFrame, scheme: LabellingScheme = CLEAN_SCHEME
) -> DataFrame:
    """Return the status values that match none of the scheme's rules."""
    return (
        classify_status_values(codes, scheme)
        .filter("status_class IS NULL")
        .drop("status_class")
    )


def class_distribution(codes: DataFrame) -> DataFrame:
    """Compute the row count, percentage and size rank of each class in both schemes, including empty classes."""
    labels = F.array(
        *(
            named_struct(job=F.lit(scheme.name), coverage_status=f"{scheme.name}.label")
            for scheme in SCHEMES
        )
    )
    labelled_df = (
        apply_rules(codes, *SCHEMES)
        .select(F.inline(labels), F.lit(1).alias("rows"))
        .dropna()
    )
    all_classes_df = create_local_dataframe(
        codes.sparkSession,
        [(scheme.name, name, 0) for scheme in SCHEMES for name in scheme.classes],
        "job string, coverage_status string, rows int",
    )
    job_window = Window.partitionBy("job")
    metrics = {
        "percent": percent("row_count", F.sum("row_count").over(job_window)),
        "size_rank": F.row_number().over(
            job_window.orderBy(F.desc("row_count"), STATUS)
        ),
    }
    counts_df = (
        labelled_df.unionByName(all_classes_df)
        .groupBy("job", STATUS)
        .agg(F.sum("rows").alias("row_count"))
    )
    return counts_df.withColumns(metrics)


def scheme_crosstab(codes: DataFrame) -> DataFrame:
    """Return the row count and first record ID for each pair of clean and augment labels."""
    return (
        apply_rules(codes, *SCHEMES)
        .groupBy(
            F.coalesce("clean.label", F.lit(DROPPED)).alias("cleaned_status"),
            F.coalesce("augment.label", F.lit(DROPPED)).alias("augmented_status"),
        )
        .agg(
            F.count("*").alias("row_count"), F.min("record_id").alias("first_record_id")
        )
    )


def monthly_retention(codes: DataFrame) -> DataFrame:
    """Count retained rows and rejections by reason for each scheme and month received."""
    scheme_counts = [
        named_struct(
            job=F.lit(scheme.name),
            rows_before=F.count("*"),
            removed_missing=F.count_if(
                F.col(f"{scheme.name}.reason").isin(MISSING_STATUS, MISSING_CELL)
            ),
            removed_unrecognized=F.count_if(
                F.col(f"{scheme.name}.reason") == UNRECOGNIZED_STATUS
            ),
            rows_after=F.count_if(F.isnull(f"{scheme.name}.reason")),
        )
        for scheme in SCHEMES
    ]
    return (
        apply_rules(codes, *SCHEMES)
        .groupBy(truncate_to_month("received_at").alias("month"))
        .agg(F.array(*scheme_counts).alias("accounts"))
        .select("month", F.inline("accounts"))
        .withColumn("retention_percent", percent("rows_after", "rows_before"))
    )


def class_completeness(
    labelled_df: DataFrame, group_col: str, classes: Sequence[str]
) -> DataFrame:
    """Report whether each group contains all ``classes`` and list any that are missing."""
    status = F.col(STATUS)
    absent_classes = F.array_compact(
        F.array(*(F.when(F.count_if(status == name) == 0, name) for name in classes))
    )
    return (
        labelled_df.groupBy(group_col)
        .agg(F.count("*").alias("row_count"), absent_classes.alias("absent_classes"))
        .selectExpr(
            group_col,
            "row_count",
            f"{len(classes)} - size(absent_classes) AS class_count",
            "size(absent_classes) = 0 AS complete",
            "absent_classes",
        )
    )


def payer_state_class_distribution(labelled_df: DataFrame) -> DataFrame:
    """Compute class percentages for each payer and state, alongside the statewide percentages.

    Both windows run on aggregated counts, so each partition has one row per class regardless of payer or state size.
    """
    counts_df = labelled_df.groupBy(
        fill_unknown("payer_name").alias("payer_name"),
        fill_unknown("state_name").alias("state_name"),
        STATUS,
    ).agg(F.count("*").alias("row_count"))
    state_total = F.sum("rows").over(Window.partitionBy("state_name"))
    state_distribution_df = (
        counts_df.groupBy("state_name", STATUS)
        .agg(F.sum("row_count").alias("rows"))
        .select(
            "state_name", STATUS, percent("rows", state_total).alias("state_percent")
        )
    )
    payer_total = F.sum("row_count").over(
        Window.partitionBy("payer_name", "state_name")
    )
    return (
        counts_df.withColumn("percent", percent("row_count", payer_total))
        .join(state_distribution_df, ["state_name", STATUS])
        .select(
            "payer_name", "state_name", STATUS, "row_count", "percent", "state_percent"
        )
    )
