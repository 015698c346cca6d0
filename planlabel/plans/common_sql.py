"""Shared SQL fragments for the DuckDB reference queries.

The rules are reimplemented rather than imported, so that a library bug can't affect both sides of a comparison.
"""

CODE_COLUMNS = (
    "payer_name, state_name, acronym, expansion, explanation, coverage_status"
)
NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""
FIVE_CLASSES = """['Coverage with Conditions', 'Coverage with Conditions(PA Required)',
    'Coverage with Conditions(ST Required)', 'Covered', 'Not Covered']"""
SIX_CLASSES = """['Covered', 'Covered with Condition', 'Covered with Condition (PA Required)',
    'Covered with Condition (ST Required)', 'Covered with Condition (PA & ST Required)', 'Not Covered']"""
PHRASES = {
    "pa": "prior authorization|prior auth|authorization required|must be approved|approval needed",
    "st": "step therapy|step-therapy",
}


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def upper_sql(expr: str) -> str:
    """Return SQL for Unicode uppercasing, which differs from DuckDB's ``upper`` for the sharp s."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def mentions_restriction_sql(restriction: str, expr: str) -> str:
    """Return SQL for the cleaner's ``pa`` or ``st`` restriction detector."""
    return rf"regexp_matches(coalesce({expr}, ''), '(^|[^\pL\pN_])(?i:{restriction}|{PHRASES[restriction]})($|[^\pL\pN_])')"


def contains_token_sql(token_pattern: str, expr: str) -> str:
    """Return SQL for the augmenter's token detector."""
    return rf"regexp_matches(coalesce({expr}, ''), '(^|[^A-Za-z0-9])(?i:{token_pattern})($|[^A-Za-z\p{{Nd}}])')"


def normalize_nulls_sql(table: str) -> str:
    """Return SQL that replaces null markers with nulls in a table's six code columns."""
    replacements = ", ".join(
        f"if({name} IN {NULL_MARKERS}, NULL, {name}) AS {name}"
        for name in CODE_COLUMNS.split(", ")
    )
    return f"SELECT * REPLACE ({replacements}) FROM {table}"


def term_occurrences_sql(source: str, key: str) -> str:
    """Return SQL that yields one (``key``, ``term``) row per unigram or bigram occurrence in ``source``."""
    return rf"""
    WITH listed AS (
        SELECT {key}, regexp_extract_all(lower(concat_ws(' ', expansion, explanation)), '[\pL\pN_]{{2,}}') AS words
        FROM {source}
    ), placed AS (
        SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed
    ), paired AS (
        SELECT {key}, word, lead(word) OVER (PARTITION BY {key} ORDER BY place) AS next_word
        FROM placed ANTI JOIN stop_words USING (word)
    )
    SELECT {key}, word AS term FROM paired
    UNION ALL
    SELECT {key}, word || ' ' || next_word FROM paired WHERE next_word IS NOT NULL
    """


CLEAN_ACRONYM = upper_sql(trim_sql("acronym"))

RULED_CODES_CTE = f"""
cells AS (
    SELECT *, {trim_sql("coverage_status")} AS status, lower(status) AS low,
        date_trunc('month', received_at)::DATE AS month
    FROM ({normalize_nulls_sql("raw_codes")})
), facts AS (
    SELECT *,
        {mentions_restriction_sql("pa", "low")} AS status_pa, {mentions_restriction_sql("st", "low")} AS status_st,
        {mentions_restriction_sql("pa", "acronym")} AS pa, {mentions_restriction_sql("st", "acronym")} AS st,
        {contains_token_sql("pa", "acronym")} AS token_pa, {contains_token_sql("st|dst", "acronym")} AS token_st,
        low IN ('yes', 'y', 'part b covered', 'part b' || chr(10) || 'covered')
            OR (low LIKE 'covered%' AND low NOT LIKE '%condition%' AND low NOT LIKE '%not%') AS grants,
        low LIKE '%not covered%' OR low IN ('no', 'n', 'not applicable', 'n/a', 'non-covered') AS denies,
        list_count([{CODE_COLUMNS}]) = 6 AS complete
    FROM cells
), classified AS (
    SELECT *,
        CASE
            WHEN status_pa AND status_st THEN 'Covered with Condition (PA & ST Required)'
            WHEN status_pa THEN 'Covered with Condition (PA Required)'
            WHEN status_st THEN 'Covered with Condition (ST Required)'
            WHEN regexp_matches(low, 'cover(ed|age) with condition') THEN 'Covered with Condition'
            WHEN grants THEN 'Covered'
            WHEN denies THEN 'Not Covered'
        END AS status_class,
        CASE
            WHEN denies THEN 'Not Covered'
            WHEN low LIKE '%condition%' THEN 'Coverage with Conditions'
            WHEN grants THEN 'Covered'
        END AS base_class
    FROM facts
), ruled AS (
    SELECT *,
        status_class || CASE
            WHEN status_class != 'Covered with Condition' THEN ''
            WHEN pa AND st THEN ' (PA & ST Required)'
            WHEN pa THEN ' (PA Required)'
            WHEN st THEN ' (ST Required)'
            ELSE ''
        END AS cleaned_status,
        CASE
            WHEN NOT complete OR base_class IS NULL THEN NULL
            WHEN token_st THEN 'Coverage with Conditions(ST Required)'
            WHEN token_pa THEN 'Coverage with Conditions(PA Required)'
            ELSE base_class
        END AS augmented_status
    FROM classified
)"""

TRAINING_SET_CTE = f"""
training AS (
    FROM ({normalize_nulls_sql("labelled_codes")})
    WHERE list_count([{CODE_COLUMNS}]) = 6 AND coverage_status IN {FIVE_CLASSES}
)"""
