"""Column names, header aliases, null markers and class labels for code sheets."""

STATUS = "coverage_status"
INPUT_COLUMNS = ("payer_name", "state_name", "acronym", "expansion", "explanation")
CODE_COLUMNS = (*INPUT_COLUMNS, STATUS)

# Ingestion metadata. These are not sheet columns, so a null in them never causes a record to be dropped.
METADATA_COLUMNS = ("record_id", "issued_at", "received_at")
# Lineage columns: the source file and row of each output record.
SOURCE_COLUMNS = ("source_file_id", "source_row_no")
# Used when sheets with different schemas share a table: a map of the extra columns in a record's source sheet, and an
# array naming which of the six code columns that sheet is missing.
EXTRA = "extra"
ABSENT_CELLS = "absent_cells"

# Case-sensitive header aliases for each column. The first alias is used for output.
HEADER_ALIASES = {
    "payer_name": ("PAYER NAME",),
    "state_name": ("STATE NAME",),
    "acronym": ("Acronym", "ACRONYM", "acronym", "Acronyms", "ACRONYMS"),
    "expansion": ("EXPANSION",),
    "explanation": ("Explanation", "EXPLANATION", "explanation"),
    "coverage_status": (
        "Coverage Status",
        "COVERAGE STATUS",
        "Coverage status",
        "coverage status",
    ),
}
COLUMN_BY_HEADER = {
    header: column for column, headers in HEADER_ALIASES.items() for header in headers
}
HEADER_BY_COLUMN = {column: headers[0] for column, headers in HEADER_ALIASES.items()}

# Strings that spreadsheet tools use for missing values. Matching is exact and happens before trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# PA is prior authorization and ST is step therapy. Both labelling schemes share these two classes.
COVERED = "Covered"
NOT_COVERED = "Not Covered"

# The six classes assigned by the cleaner.
CONDITION = "Covered with Condition"
CONDITION_PA = "Covered with Condition (PA Required)"
CONDITION_ST = "Covered with Condition (ST Required)"
CONDITION_PA_ST = "Covered with Condition (PA & ST Required)"
CLEANED_CLASSES = (
    COVERED,
    CONDITION,
    CONDITION_PA,
    CONDITION_ST,
    CONDITION_PA_ST,
    NOT_COVERED,
)

# The five classes assigned by the augmenter and used for training, in class (code point) order.
CONDITIONS = "Coverage with Conditions"
CONDITIONS_PA = "Coverage with Conditions(PA Required)"
CONDITIONS_ST = "Coverage with Conditions(ST Required)"
TRAINING_CLASSES = (CONDITIONS, CONDITIONS_PA, CONDITIONS_ST, COVERED, NOT_COVERED)
