"""Rule-based labelling. All transformations are row-wise, so they need no shuffle and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planlabel.functions.common import (
    evaluate_once,
    quote_identifier,
    named_struct,
    reusable,
)
from planlabel.functions.statuses import (
    AUGMENT_SCHEME,
    CLEAN_SCHEME,
    SCHEMES,
    LabellingScheme,
)
from planlabel.functions.text import is_null_marker, null_if_marker, trim
from planlabel.operators.columns import is_unnamed
from planlabel.schema import (
    ABSENT_CELLS,
    METADATA_COLUMNS,
    CODE_COLUMNS,
    EXTRA,
    INPUT_COLUMNS,
    STATUS,
    TRAINING_CLASSES,
)

MISSING_STATUS = "missing_status"
MISSING_CELL = "missing_cell"
UNRECOGNIZED_STATUS = "unrecognized_status"
STATUS_PREVIEW_WIDTH = 70


def has_extra_map(codes: DataFrame) -> bool:
    """Return whether the table has the ``EXTRA`` map, which holds extra columns from sheets with different schemas."""
    return (EXTRA, "map<string,string>") in codes.dtypes


def _get_sheet_column_types(codes: DataFrame) -> dict[str, str]:
    """Return the data types of the ``CODE_COLUMNS`` present in the table, followed by any extra named columns."""
    excluded = {
        *METADATA_COLUMNS,
        ABSENT_CELLS,
        EXTRA if has_extra_map(codes) else None,
    }
    types = dict(codes.dtypes)
    return {
        name: types[name]
        for name in (*CODE_COLUMNS, *types)
        if name in types.keys() - excluded and not is_unnamed(name)
    }


@reusable
def _normalize_null(cell: str) -> Column:
    return null_if_marker(quote_identifier(cell))


def normalize_nulls(codes: DataFrame) -> DataFrame:
    """Replace null markers with nulls in the sheet's string columns."""
    string_columns = [
        name
        for name, dtype in _get_sheet_column_types(codes).items()
        if dtype == "string"
    ]
    return codes.withColumns({name: _normalize_null(name) for name in string_columns})


def add_missing_columns(codes: DataFrame) -> DataFrame:
    """Add any missing ``CODE_COLUMNS`` as null string columns."""
    return codes.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in CODE_COLUMNS
            if name not in codes.columns
        }
    )


def missing_cells(codes: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate: it exists in the row's sheet but is null. Expects normalized nulls."""
    conditions = {
        name: f"{quote_identifier(name)} IS NULL"
        for name in _get_sheet_column_types(codes)
    }
    if ABSENT_CELLS in codes.columns:
        conditions |= {
            name: f"({name} IS NULL AND NOT array_contains({ABSENT_CELLS}, '{name}'))"
            for name in CODE_COLUMNS
        }
    return conditions


def null_extra_names() -> Column:
    """Return the keys with null values in a row's ``EXTRA`` map."""
    return F.map_keys(F.map_filter(EXTRA, lambda _, value: F.isnull(value)))


def null_column_names(codes: DataFrame) -> Column:
    """Return the names of a row's null columns: ``CODE_COLUMNS`` in sheet order, then extra columns."""
    names = F.array_compact(
        F.array(
            *(
                F.when(F.expr(is_null), name)
                for name, is_null in missing_cells(codes).items()
            )
        )
    )
    return F.concat(names, null_extra_names()) if has_extra_map(codes) else names


@reusable
def _rules(
    scheme: LabellingScheme, acronym: str, incomplete: str
) -> tuple[Column, Column]:
    """Build the expressions that derive ``_class`` from the normalized ``_status``, and the rule result from both."""
    status = F.col("_status")
    status_class = F.col("_class")
    reason = F.when(F.isnull(status), MISSING_STATUS)
    if scheme.needs_every_cell:
        reason = reason.when(F.expr(incomplete), MISSING_CELL)
    reason = reason.when(F.isnull(status_class), UNRECOGNIZED_STATUS)
    label = F.when(
        F.isnull(reason), scheme.apply_acronym(status_class, F.expr(acronym))
    )
    return scheme.classify(status), evaluate_once(
        named_struct(status_class=status_class, label=label, reason=reason)
    )


def _incomplete_row_condition(codes: DataFrame) -> str:
    extra_conditions = (
        [f"exists(map_values({EXTRA}), cell -> cell IS NULL)"]
        if has_extra_map(codes)
        else []
    )
    return " OR ".join([*missing_cells(codes).values(), *extra_conditions])


def with_rule_results(
    records: DataFrame, schemes: tuple[LabellingScheme, ...], incomplete: str
) -> DataFrame:
    """Add one result struct per scheme, named after the scheme. Expects normalized nulls.

    ``status_class`` is derived from the status alone, and ``label`` is the final class. When the scheme
    rejects a row, ``label`` is null and ``reason`` holds the rejection reason. ``incomplete`` is a SQL
    predicate that matches rows with missing values.
    """
    acronym = "acronym" if "acronym" in records.columns else "''"
    records = records.withColumn("_status", F.lower(trim(STATUS)))
    for scheme in schemes:
        status_class, rule_result = _rules(scheme, acronym, incomplete)
        records = records.withColumn("_class", status_class).withColumn(
            scheme.name, rule_result
        )
    return records.drop("_status", "_class")


def apply_rules(codes: DataFrame, *schemes: LabellingScheme) -> DataFrame:
    """Normalize nulls and apply ``with_rule_results``. Null checks include extra columns and skip absent ones."""
    return with_rule_results(
        normalize_nulls(codes), schemes, _incomplete_row_condition(codes)
    )


def filter_labelled_rows(results_df: DataFrame, scheme: LabellingScheme) -> DataFrame:
    """Return the rows a scheme accepts, with its label as their status. Absent acronyms are not filled in."""
    updates = {STATUS: F.col(f"{scheme.name}.label")}
    if ABSENT_CELLS in results_df.columns:
        updates["acronym"] = F.when(
            ~F.array_contains(ABSENT_CELLS, "acronym"), scheme.tidy_acronym("acronym")
        )
    elif "acronym" in results_df.columns:
        updates["acronym"] = scheme.tidy_acronym("acronym")
    return (
        results_df.filter(f"{scheme.name}.label IS NOT NULL")
        .withColumns(updates)
        .drop(scheme.name)
    )


def clean(codes: DataFrame) -> DataFrame:
    """Label codes with the six classes, dropping those with a missing or unrecognized status.

    ``label_source`` indicates whether the class came from the ``status`` or was refined by the ``acronym``.
    """
    source = F.expr("if(clean.label = clean.status_class, 'status', 'acronym')")
    return filter_labelled_rows(
        apply_rules(codes, CLEAN_SCHEME).withColumn("label_source", source),
        CLEAN_SCHEME,
    )


def augment(codes: DataFrame) -> DataFrame:
    """Label codes with the five training classes, dropping those with a missing value or no base class."""
    return filter_labelled_rows(apply_rules(codes, AUGMENT_SCHEME), AUGMENT_SCHEME)


def rejections(codes: DataFrame) -> DataFrame:
    """Return one row per code and ``job`` that rejects it, with the reason and the raw input values."""
    results_df = apply_rules(codes.withColumn("_typed", F.struct("*")), *SCHEMES)
    reasons = F.array(
        *(
            named_struct(job=F.lit(scheme.name), reason=f"{scheme.name}.reason")
            for scheme in SCHEMES
        )
    )
    return results_df.select(
        "_typed.*",
        F.inline(reasons),
        null_column_names(codes).alias("missing_columns"),
        F.substring(trim(STATUS), 1, STATUS_PREVIEW_WIDTH).alias("status_preview"),
    ).filter("reason IS NOT NULL")


def is_training_record(labelled_df: DataFrame) -> Column:
    """Check that all code and extra columns are set and the status is exactly a training class. Treat null as false."""
    if not set(INPUT_COLUMNS) <= set(labelled_df.columns):
        return F.lit(False)
    is_valid = F.col(STATUS).isin(*TRAINING_CLASSES)
    for name, dtype in _get_sheet_column_types(labelled_df).items():
        is_valid &= (
            ~is_null_marker(quote_identifier(name))
            if dtype == "string"
            else F.isnotnull(quote_identifier(name))
        )
    return (
        is_valid & (F.size(null_extra_names()) == 0)
        if has_extra_map(labelled_df)
        else is_valid
    )


def filter_training_records(labelled_df: DataFrame) -> DataFrame:
    """Return the labelled codes that are valid for training, with their values unchanged."""
    return add_missing_columns(labelled_df.filter(is_training_record(labelled_df)))
