"""DuckDB SQL equivalents of the queries in ``planlabel.plans.profiles``."""

from planlabel.plans.common_sql import (
    CODE_COLUMNS,
    FIVE_CLASSES,
    NULL_MARKERS,
    PHRASES,
    RULED_CODES_CTE,
    SIX_CLASSES,
    upper_sql,
)


def null_profile_sql(table: str, columns: str) -> str:
    """Build SQL that counts nulls and null markers in the given text columns of a table."""
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_cells,
            count(*) FILTER ({column} IN {NULL_MARKERS}) AS marker_cells FROM {table}"""
        for column in columns.split(", ")
    )
    return f"""
    SELECT *, null_cells + marker_cells AS missing_cells,
        100 * missing_cells / nullif(row_count, 0) AS missing_percent
    FROM ({counts_sql})
    """


def _strict_match_sql(flag: str) -> str:
    phrase_pattern = f"(?i:{PHRASES[flag]})($|[^A-Za-z0-9])"
    token_pattern = f"(?i:{flag})($|[^A-Za-z0-9]($|[^0-9]))"
    return (
        f"regexp_matches(acronym, '(^|[^A-Za-z0-9])({phrase_pattern}|{token_pattern})')"
    )


NULL_PROFILE = null_profile_sql("raw_codes", f"{CODE_COLUMNS}, unnamed_6")

FIRST_SEEN_STATUSES = f"""
WITH {RULED_CODES_CTE}
SELECT row_number() OVER (ORDER BY min(record_id))::INT AS position, status,
    min(record_id) AS first_record_id, greatest(count(*) OVER () - 20, 0) AS more_values
FROM cells WHERE status IS NOT NULL GROUP BY status
QUALIFY position <= 20
"""

UNRECOGNIZED_STATUSES = f"""
WITH {RULED_CODES_CTE}
SELECT status, count(*) AS row_count, min(record_id) AS first_record_id
FROM ruled WHERE status IS NOT NULL AND status_class IS NULL GROUP BY ALL
"""

CLASS_DISTRIBUTION = f"""
WITH {RULED_CODES_CTE}, counts AS (
    SELECT 'clean' AS job, name, count(record_id) AS row_count
    FROM unnest({SIX_CLASSES}) classes(name) LEFT JOIN ruled ON cleaned_status = name GROUP BY ALL
    UNION ALL
    SELECT 'augment', name, count(record_id)
    FROM unnest({FIVE_CLASSES}) classes(name) LEFT JOIN ruled ON augmented_status = name GROUP BY ALL
)
SELECT job, name AS coverage_status, row_count,
    100 * row_count / nullif(sum(row_count) OVER (PARTITION BY job), 0) AS percent,
    row_number() OVER (PARTITION BY job ORDER BY row_count DESC, name)::INT AS size_rank
FROM counts
"""

LABEL_SCHEME_CROSSTAB = f"""
WITH {RULED_CODES_CTE}
SELECT coalesce(cleaned_status, 'dropped') AS cleaned_status,
    coalesce(augmented_status, 'dropped') AS augmented_status,
    count(*) AS row_count, min(record_id) AS first_record_id
FROM ruled GROUP BY ALL
"""

MONTHLY_RETENTION = f"""
WITH {RULED_CODES_CTE}, outcomes AS (
    SELECT month, 'clean' AS job, status IS NULL AS lacking, cleaned_status AS label FROM ruled
    UNION ALL
    SELECT month, 'augment', NOT complete, augmented_status FROM ruled
)
SELECT month, job, count(*) AS rows_before, count(*) FILTER (lacking) AS removed_missing,
    count(*) FILTER (NOT lacking AND label IS NULL) AS removed_unrecognized, count(label) AS rows_after,
    100 * count(label) / count(*) AS retention_percent
FROM outcomes GROUP BY ALL
"""

PAYER_CLASS_COMPLETENESS = f"""
WITH {RULED_CODES_CTE}, payers AS (
    SELECT payer_name, count(*) AS row_count, list(DISTINCT augmented_status) AS present
    FROM ruled WHERE augmented_status IS NOT NULL GROUP BY ALL
)
SELECT payer_name, row_count, len(present)::INT AS class_count, len(present) = 5 AS complete,
    [name FOR name IN {FIVE_CLASSES} IF NOT list_contains(present, name)] AS absent_classes
FROM payers
"""

PAYER_STATE_CLASS_MIX = f"""
WITH {RULED_CODES_CTE}, counts AS (
    SELECT coalesce(payer_name, 'UNKNOWN') AS payer_name, coalesce(state_name, 'UNKNOWN') AS state_name,
        cleaned_status AS coverage_status, count(*) AS row_count
    FROM ruled WHERE cleaned_status IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY payer_name, state_name) AS percent,
    100 * sum(row_count) OVER (PARTITION BY state_name, coverage_status)
        / sum(row_count) OVER (PARTITION BY state_name) AS state_percent
FROM counts
"""

COMPARE_DETECTORS = f"""
WITH {RULED_CODES_CTE}, flags AS (
    SELECT acronym, count(*) AS row_count, pa AS word_pa, st AS word_st, token_pa, token_st,
        {_strict_match_sql("pa")} AS strict_pa, {_strict_match_sql("st")} AS strict_st
    FROM ruled WHERE acronym IS NOT NULL GROUP BY ALL
)
SELECT *, word_pa != token_pa OR word_pa != strict_pa OR word_st != token_st OR word_st != strict_st AS disagree
FROM flags
"""

ACRONYM_REFINEMENT_COUNTS = f"""
WITH {RULED_CODES_CTE}
SELECT month, count(*) FILTER (pa) AS pa_rows, count(*) FILTER (st) AS st_rows,
    count(*) FILTER (pa AND st) AS both_rows, count(*) FILTER (generic) AS generic_rows,
    count(*) FILTER (generic AND cleaned_status LIKE '%(PA & ST%') AS to_both,
    count(*) FILTER (generic AND cleaned_status LIKE '%(PA Required)') AS to_pa,
    count(*) FILTER (generic AND cleaned_status LIKE '%(ST Required)') AS to_st,
    count(*) FILTER (cleaned_status = 'Covered with Condition') AS still_generic
FROM (SELECT *, status_class = 'Covered with Condition' AS generic FROM ruled WHERE status IS NOT NULL)
GROUP BY ALL
"""

ACRONYM_OVERRIDE_COUNTS = f"""
WITH {RULED_CODES_CTE}
SELECT month, base_class, count(*) AS row_count, count(*) FILTER (token_pa) AS pa_matched,
    count(*) FILTER (token_st) AS st_matched, count(*) FILTER (token_pa AND token_st) AS both_matched,
    count(*) FILTER (augmented_status LIKE '%(PA Required)') AS final_pa,
    count(*) FILTER (augmented_status = base_class) AS unchanged
FROM ruled WHERE augmented_status IS NOT NULL GROUP BY ALL
"""

FALSE_POSITIVE_AUDIT = f"""
WITH {RULED_CODES_CTE}, suspects AS (
    FROM ruled
    WHERE status IS NOT NULL AND regexp_matches({upper_sql("acronym")}, 'PA2|PA3|ST1|ST2|PAST|PART|STEP|DST')
)
SELECT 'PA' AS flag, count(*) AS suspect_rows, count(*) FILTER (pa) AS flagged_rows,
    coalesce((list(acronym ORDER BY record_id) FILTER (pa))[:3], []) AS samples
FROM suspects
UNION ALL
SELECT 'ST', count(*), count(*) FILTER (st), coalesce((list(acronym ORDER BY record_id) FILTER (st))[:3], [])
FROM suspects
"""

RULE_MATCH_SAMPLES = f"""
WITH {RULED_CODES_CTE}, members AS (
    SELECT 'pa' AS sample_name, record_id, coalesce(status_class, status) AS status, acronym
    FROM ruled WHERE pa AND status IS NOT NULL
    UNION ALL
    SELECT 'st', record_id, coalesce(status_class, status), acronym FROM ruled WHERE st AND status IS NOT NULL
    UNION ALL
    SELECT 'required', record_id, cleaned_status, acronym FROM ruled WHERE cleaned_status LIKE '%Required%'
    UNION ALL
    SELECT 'cleaned', record_id, cleaned_status, acronym FROM ruled WHERE cleaned_status IS NOT NULL
)
SELECT sample_name, row_number() OVER (PARTITION BY sample_name ORDER BY record_id)::INT AS position,
    record_id, status,
    if(length(acronym) > width, left(acronym, width) || '...', coalesce(acronym, '')) AS acronym_preview
FROM (SELECT *, if(sample_name = 'required', 50, 60) AS width FROM members)
QUALIFY position <= if(sample_name IN ('pa', 'st'), 5, 10)
"""
