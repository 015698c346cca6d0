"""Example-based tests for the labelling rules."""

import pytest
from pyspark.sql import functions as F

from planlabel import schema
from planlabel.functions.detectors import (
    STRICT_DETECTOR,
    TOKEN_DETECTOR,
    WORD_DETECTOR,
    RestrictionDetector,
    word_pattern,
)
from planlabel.functions.text import clean_acronym, null_if_marker, truncate_text, trim
from planlabel.operators import labelling
from planlabel.operators.columns import normalize_columns
from planlabel.sources.tables import create_local_dataframe

# Input text -> expected flags from the word, token and strict detectors.
DETECTIONS = {
    "PA": ("PA", "PA", "PA"),
    "b/d pa\n": ("PA", "PA", "PA"),
    "PA-2": ("PA", "PA", ""),
    "PA_x": ("", "PA", "PA"),
    "éPA": ("", "PA", "PA"),
    "𝐀PA": ("", "PA", "PA"),
    "😀PA": ("PA", "PA", "PA"),
    "PA٣": ("", "", "PA"),
    "Prior Auth": ("PA", "", "PA"),
    "prior approval needed": ("PA", "", "PA"),
    "PA\nST": ("PA ST", "PA ST", "PA ST"),
    "QL;st.": ("ST", "ST", "ST"),
    "DST": ("", "ST", ""),
    "ST_1": ("", "ST", ""),
    "step-therapy": ("ST", "", "ST"),
    **dict.fromkeys(
        [
            "PA2",
            "PAST",
            "SPA",
            "STEP",
            "1st",
            "prior auths",
            "Prior  Auth",
            "ＰＡ",
            "",
            None,
        ],
        ("", "", ""),
    ),
}

# (status, acronym, expected label from clean, expected label from augment)
LABELS = [
    ("Yes", "QL", schema.COVERED, schema.COVERED),
    ("Part B\nCovered", "QL", schema.COVERED, schema.COVERED),
    ("Covered (see notes)", "QL", None, None),
    ("Covered", "PA", schema.COVERED, schema.CONDITIONS_PA),
    ("Not Covered", "DST", schema.NOT_COVERED, schema.CONDITIONS_ST),
    ("not covered without PA", "QL", schema.CONDITION_PA, schema.NOT_COVERED),
    ("Covered with Condition", "PA; ST", schema.CONDITION_PA_ST, schema.CONDITIONS_ST),
    ("Covered with Condition", "DST", schema.CONDITION, schema.CONDITIONS_ST),
    ("Covered with Condition", "NA", schema.CONDITION, None),
    ("step therapy applies", "PA", schema.CONDITION_ST, None),
    ("conditional", "QL", None, schema.CONDITIONS),
    (" n/a", "QL", schema.NOT_COVERED, schema.NOT_COVERED),
    ("n/a", "PA", None, None),
    ("NAN", "PA", None, None),
]


def apply_to_texts(spark, expression, texts) -> dict:
    return dict(
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def findings(detector: RestrictionDetector):
    return F.concat_ws(
        " ", F.when(detector.pa("text"), "PA"), F.when(detector.st("text"), "ST")
    )


def test_detectors(spark):
    actual = apply_to_texts(
        spark,
        F.struct(*map(findings, (WORD_DETECTOR, TOKEN_DETECTOR, STRICT_DETECTOR))),
        DETECTIONS,
    )
    assert {text: tuple(flags) for text, flags in actual.items()} == DETECTIONS


def test_custom_detector_matches_phrases_literally(spark):
    detector = RestrictionDetector(
        "own", word_pattern(["p.a. (form)"]), word_pattern(["try*first"])
    )
    expected = {
        "P.A. (form) due": "PA",
        "pxax form": "",
        "Try*First": "ST",
        "tryyfirst": "",
    }
    assert apply_to_texts(spark, findings(detector), expected) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (
            lambda: trim("text"),
            {
                "\u00a0\t a \n b\u3000\r": "a \n b",
                "\u200ba": "\u200ba",
                " ": "",
                None: None,
            },
        ),
        (
            lambda: null_if_marker("text"),
            {"N/A": None, "": None, " n/a": " n/a", "NAN": "NAN", None: None},
        ),
        (lambda: clean_acronym("text"), {" maß\n": "MASS"}),
        (lambda: truncate_text("text", F.lit(3)), {"abc": "abc", "ab😀d": "ab😀..."}),
    ],
)
def test_text_functions(spark, expression, expected):
    assert apply_to_texts(spark, expression(), expected) == expected


@pytest.fixture
def examples(spark):
    rows = [
        (record_id, status, acronym)
        for record_id, (status, acronym, *_) in enumerate(LABELS)
    ]
    return create_local_dataframe(
        spark, rows, "record_id int, coverage_status string, acronym string"
    )


@pytest.mark.parametrize(
    ("job", "column"), [(labelling.clean, 2), (labelling.augment, 3)]
)
def test_labels(examples, job, column):
    labels = dict(job(examples).select("record_id", schema.STATUS).collect())
    assert labels == {
        record_id: example[column]
        for record_id, example in enumerate(LABELS)
        if example[column]
    }


def test_clean_is_idempotent(examples):
    cleaned_df = labelling.clean(examples).drop("label_source")
    assert sorted(labelling.clean(cleaned_df).drop("label_source").collect()) == sorted(
        cleaned_df.collect()
    )


def test_labels_by_status_when_acronym_column_is_missing(spark):
    codes_df = create_local_dataframe(
        spark,
        [("Covered with Condition", "kept")],
        "coverage_status string, note string",
    )
    assert labelling.clean(codes_df).collect() == [(schema.CONDITION, "kept", "status")]
    assert labelling.augment(codes_df).collect() == [(schema.CONDITIONS, "kept")]


def make_df_with_columns(spark, *names):
    return spark.range(1).select(*(F.lit("x") for _ in names)).toDF(*names)


def test_normalize_columns_trims_renames_and_drops(spark):
    codes_df = make_df_with_columns(
        spark,
        " COVERAGE STATUS ",
        "ACRONYMS",
        "Unnamed: 2",
        "_c3",
        "unnamed_6",
        " ",
        "List No.",
    )
    assert normalize_columns(codes_df).columns == [
        "coverage_status",
        "acronym",
        "List No.",
    ]


@pytest.mark.parametrize(
    "names", [("Acronym", "Status"), ("Coverage Status", "coverage status")]
)
def test_missing_or_duplicate_status_column_error_lists_available_columns(spark, names):
    with pytest.raises(ValueError, match=f"Available columns.*{names[0]}.*{names[1]}"):
        normalize_columns(make_df_with_columns(spark, *names))
