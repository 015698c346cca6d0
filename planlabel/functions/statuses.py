"""Two rule sets for mapping a free-text status and an acronym to a class label."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from planlabel import schema
from planlabel.functions.detectors import (
    TOKEN_DETECTOR,
    WORD_DETECTOR,
    RestrictionDetector,
)
from planlabel.functions.text import or_empty, trim

# Lowercase statuses, matched exactly, that mean covered or not covered.
YES_STATUSES = ("yes", "y", "part b covered", "part b\ncovered")
NO_STATUSES = ("no", "n", "not applicable", "n/a", "non-covered")


def _is_covered(status: Column) -> Column:
    conditional_or_negated = status.contains("condition") | status.contains("not")
    return status.isin(*YES_STATUSES) | (
        status.startswith("covered") & ~conditional_or_negated
    )


def _is_not_covered(status: Column) -> Column:
    return status.contains("not covered") | status.isin(*NO_STATUSES)


def _classify_restriction(text: Column) -> Column:
    """Return the cleaner's class for the restrictions mentioned in the text, or null if there are none."""
    has_step_therapy = WORD_DETECTOR.st(text)
    pa_class = F.when(has_step_therapy, schema.CONDITION_PA_ST).otherwise(
        schema.CONDITION_PA
    )
    return F.when(WORD_DETECTOR.pa(text), pa_class).when(
        has_step_therapy, schema.CONDITION_ST
    )


def standard_class(status: Column) -> Column:
    """Map a trimmed, lowercase status to one of the cleaner's six classes, or null if unrecognized.

    An explicit restriction takes precedence over all other rules, even if the text also says "not covered".
    """
    is_conditional = status.contains("covered with condition") | status.contains(
        "coverage with condition"
    )
    fallback_class = (
        F.when(is_conditional, schema.CONDITION)
        .when(_is_covered(status), schema.COVERED)
        .when(_is_not_covered(status), schema.NOT_COVERED)
    )
    return F.coalesce(_classify_restriction(status), fallback_class)


def refine_by_acronym(status_class: Column, acronym: Column) -> Column:
    """Refine the generic "Covered with Condition" class using any restrictions found in the acronym."""
    refined_class = F.when(
        status_class == schema.CONDITION, _classify_restriction(acronym)
    )
    return F.coalesce(refined_class, status_class)


def base_class(status: Column) -> Column:
    """Map a trimmed, lowercase status to one of the augmenter's three base classes, or null if unrecognized."""
    return (
        F.when(_is_not_covered(status), schema.NOT_COVERED)
        .when(status.contains("condition"), schema.CONDITIONS)
        .when(_is_covered(status), schema.COVERED)
    )


def override_by_acronym(status_class: Column, acronym: Column) -> Column:
    """Override the base class if the acronym matches PA or ST. ST takes precedence when both match."""
    return (
        F.when(TOKEN_DETECTOR.st(acronym), schema.CONDITIONS_ST)
        .when(TOKEN_DETECTOR.pa(acronym), schema.CONDITIONS_PA)
        .otherwise(status_class)
    )


@dataclass(frozen=True)
class LabellingScheme:
    """Rules for labelling codes: classify the status, then adjust the class based on the acronym."""

    name: str
    classes: tuple[str, ...]
    classify: Callable[[Column], Column]
    apply_acronym: Callable[[Column, Column], Column]
    detector: RestrictionDetector
    tidy_acronym: Callable[[str], Column]
    needs_every_cell: bool


CLEAN_SCHEME = LabellingScheme(
    name="clean",
    classes=schema.CLEANED_CLASSES,
    classify=standard_class,
    apply_acronym=refine_by_acronym,
    detector=WORD_DETECTOR,
    tidy_acronym=or_empty,
    needs_every_cell=False,
)
AUGMENT_SCHEME = LabellingScheme(
    name="augment",
    classes=schema.TRAINING_CLASSES,
    classify=base_class,
    apply_acronym=override_by_acronym,
    detector=TOKEN_DETECTOR,
    tidy_acronym=trim,
    needs_every_cell=True,
)
SCHEMES = (CLEAN_SCHEME, AUGMENT_SCHEME)
